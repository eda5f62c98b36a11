"""Join the listing stream to the interest rate stream to compute loan payments.

Spark's stream-stream join cannot retract emitted rows, and a rate may arrive arbitrarily long
after its listings. Joined rows are therefore upserted into a table so they can be corrected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions.finance import loan_payment, rate_or_default
from brickyield.functions.times import day_of, hour_start
from brickyield.operators.picks import last_per_key
from brickyield.operators.sets import build_period_filter, union_all
from brickyield.registry import query
from brickyield.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from brickyield.sources import topics
from brickyield.sources.brokers import Subscription
from brickyield.sources.tables import read_table
from brickyield.streaming.replay import create_replay_broker
from brickyield.streaming.runner import StreamJob

_MESSAGE_METADATA_SCHEMA = build_schema(
    day=DATE, hour_start=TIMESTAMP_NTZ, msg_partition=INT, msg_offset=LONG
)
_RATE_SCHEMA = build_schema(_MESSAGE_METADATA_SCHEMA, taux_nominal_20ans=DOUBLE)
_LISTING_SCHEMA = build_schema(_MESSAGE_METADATA_SCHEMA, id=STRING, price=DOUBLE)
_FINANCED_SCHEMA = build_schema(
    _LISTING_SCHEMA, rate_offset=LONG, taux_nominal_20ans=DOUBLE, mensualite=DOUBLE
)


def join_hourly_rates(
    listing_messages: DataFrame,
    rate_messages: DataFrame,
    job: StreamJob,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Join each priced listing to the latest rate sent in its clock hour; return all stored rows.

    Each increment writes its new listings and recomputes existing ones in hours with a new rate.
    """
    hourly_rates = job.table("hourly_rates", _RATE_SCHEMA, ["hour_start"])
    output_table = job.table(
        "financed_listings", _FINANCED_SCHEMA, topics.MESSAGE_ORDER, cluster_by=["day"]
    )

    def process_increment(increment: DataFrame, increment_id: int) -> None:
        is_rate = col("taux_nominal_20ans").isNotNull()
        new_rates = increment.filter(is_rate).select(*_RATE_SCHEMA.names)
        # Also filter by day: Parquet predicate pushdown supports dates but not TIMESTAMP_NTZ.
        in_updated_hours = build_period_filter(new_rates, "day") & build_period_filter(
            new_rates, "hour_start"
        )
        candidate_rates = new_rates.unionByName(
            hourly_rates.read(increment_id - 1, where=in_updated_hours)
        )
        hourly_rates.commit(
            last_per_key(candidate_rates, ["hour_start"], topics.MESSAGE_ORDER),
            increment_id,
        )

        upserts = union_all(
            [
                increment.filter(~is_rate),
                output_table.read(increment_id - 1, where=in_updated_hours),
            ]
        )
        output_table.commit(
            _with_loan_payment(
                upserts.select(*_LISTING_SCHEMA.names), hourly_rates.read(), terms
            ),
            increment_id,
        )

    listings = topics.LISTINGS.decode(listing_messages, "id", "price").filter(
        col("price") > 0
    )
    rates = topics.RATES.decode(rate_messages, "taux_nominal_20ans")
    events = union_all([listings, rates.dropna(subset="taux_nominal_20ans")])
    period_cols = {
        "day": day_of(col("sent_at")),
        "hour_start": hour_start(col("sent_at")),
    }
    events_with_periods = events.withColumns(period_cols).select(
        *_LISTING_SCHEMA.names, "topic", "taux_nominal_20ans"
    )
    job.for_each_increment(events_with_periods, process_increment, topics.LOG_ORDER)
    return output_table.read().drop(*period_cols)


def _with_loan_payment(
    listings: DataFrame, hourly_rates: DataFrame, terms: InvestmentAssumptions
) -> DataFrame:
    rate_offset = col("msg_offset").alias("rate_offset")
    rates = hourly_rates.select("hour_start", rate_offset, "taux_nominal_20ans")
    rate_pct = rate_or_default(col("taux_nominal_20ans"), terms)
    payment = loan_payment(col("price"), rate_pct, terms)
    joined = listings.join(rates, "hour_start", "left")
    return joined.withColumns({"taux_nominal_20ans": rate_pct, "mensualite": payment})


@query
def stream_listing_rate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each streamed listing's loan payment at the rate published in the same hour."""
    topic_names = [topics.LISTINGS.name, topics.RATES.name]
    broker, job = create_replay_broker(
        read_table(spark, data_dir, "topic_messages"), topic_names
    )
    return join_hourly_rates(
        *(broker.subscribe(Subscription([name])) for name in topic_names), job
    )
