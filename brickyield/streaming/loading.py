"""Continuous validation, enrichment and loading of the listings topic."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from brickyield import schemas
from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions import listing
from brickyield.functions.finance import rate_or_default
from brickyield.functions.times import hour_start
from brickyield.operators.joins import as_of_join
from brickyield.operators.json_records import decode_json
from brickyield.operators.picks import first_per_key
from brickyield.plans.enrichment import enrich
from brickyield.plans.loading import with_fact_columns
from brickyield.plans.rates import rate_history
from brickyield.registry import query
from brickyield.session import run_concurrently
from brickyield.sources import topics
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table
from brickyield.streaming.replay import replay_topics
from brickyield.streaming.runner import StreamJob
from brickyield.warehouse.tables import create_working_copy

_ENRICHED_SCHEMA = schemas.build_schema(
    schemas.MESSAGE_POSITION, schemas.ENRICHED, sent_at=schemas.TIMESTAMP_NTZ
)
_REJECTED_SCHEMA = schemas.build_schema(schemas.MESSAGE, reason=schemas.STRING)


class StreamLoader:
    """Loads the first valid message for each listing ID into a fact table.

    IDs are deduplicated against the table itself, so they never expire and need no stream state.

    Attributes:
        enriched: All valid messages, enriched with risks and financial metrics.
        set_aside: Dead-letter table of messages that fail decoding, validation or key checks,
            with the raw payload and rejection reason.
    """

    def __init__(
        self,
        job: StreamJob,
        facts: ParquetTable,
        terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
    ) -> None:
        self.job = job
        self.facts = facts
        self.terms = terms
        self.enriched = job.table("enriched", _ENRICHED_SCHEMA)
        self.set_aside = job.table("set_aside", _REJECTED_SCHEMA)

    def run(
        self, messages: DataFrame, table_reader: Callable[[str], DataFrame]
    ) -> None:
        """Consume the stream, enriching each listing with the interest rate as of its `sent_at`.

        `table_reader` reloads `rate_feed` and `ref_georisques` for every increment, so a
        long-running job picks up their updates.
        """

        def process_increment(increment: DataFrame, increment_id: int) -> None:
            is_valid = col("reason").isNull()
            run_concurrently(
                increment.sparkSession,
                lambda: self.set_aside.commit(
                    increment.filter(~is_valid), increment_id
                ),
                lambda: self._enrich(
                    increment.filter(is_valid), table_reader, increment_id
                ),
            )
            self._insert(self.enriched.changes(increment_id))

        validated = _decode_and_validate(messages)
        self.job.for_each_increment(
            validated, process_increment, topics.MESSAGE_ORDER, ["msg_partition"]
        )

    def _enrich(
        self,
        valid_df: DataFrame,
        table_reader: Callable[[str], DataFrame],
        increment_id: int,
    ) -> None:
        rates = rate_history(table_reader("rate_feed"), "run_ts")
        listings_with_rates = as_of_join(valid_df, rates, col("sent_at"), "run_ts")
        rate_pct = rate_or_default(col("taux_nominal_20ans"), self.terms)
        enriched = enrich(
            listings_with_rates,
            table_reader("ref_georisques"),
            rate_pct,
            terms=self.terms,
        )
        self.enriched.commit(enriched, increment_id)

    def _insert(self, enriched: DataFrame) -> None:
        fact_rows = with_fact_columns(enriched, hour_start(col("sent_at")))
        candidates = fact_rows.select(*topics.MESSAGE_ORDER, *schemas.LOADED_FACT.names)
        self.facts.insert_new(
            first_per_key(candidates, ["listing_id"], topics.MESSAGE_ORDER)
        )


def _decode_and_validate(messages: DataFrame) -> DataFrame:
    """Decode listing messages and add a rejection `reason`, which is null for valid records."""
    listing_messages = messages.filter(col("topic") == topics.LISTINGS.name)
    decoded = decode_json(
        listing_messages, topics.decode_utf8(col("msg_value")), schemas.LISTING
    )
    decode_error = when(~col("is_record"), "unreadable")
    reason = coalesce(
        decode_error, listing.rejection_reason(), listing.key_rejection_reason()
    )
    return decoded.withColumn("reason", reason)


@query
def stream_enrich_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings topic into a copy of the fact table and return the inserted rows."""
    table_reader = partial(read_table, spark, data_dir)
    facts, (messages, job) = run_concurrently(
        spark,
        lambda: create_working_copy(spark, data_dir, "fact_listings"),
        lambda: replay_topics(table_reader("topic_messages"), [topics.LISTINGS.name]),
    )
    StreamLoader(job, facts).run(messages, table_reader)
    return facts.appended().select(*schemas.LOADED_FACT.names)
