"""Streaming alerts on incoming listings. A row that arrives out of `seq` order fails the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions.finance import loan_payment, monthly_cashflow
from brickyield.functions.numbers import is_positive
from brickyield.operators.joins import filter_new_rows, lookup_join
from brickyield.operators.ordered import OrderedGroups, before
from brickyield.operators.picks import first_per_key
from brickyield.operators.sets import union_all
from brickyield.registry import query
from brickyield.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from brickyield.selections import advert_rows
from brickyield.sources.tables import read_table, read_tables
from brickyield.streaming.replay import replay
from brickyield.streaming.runner import StreamJob

MIN_RENT_OBSERVATIONS = 3

_ADVERT_COLUMNS = ("seq", "run_ts", "id", "code_insee", "surface", "price")
_PRICE_HISTORY_SCHEMA = build_schema(
    listing_id=STRING, opening=build_schema(seq=LONG, price=DOUBLE), low=DOUBLE
)
_PRICE_DROP_SCHEMA = build_schema(
    seq=LONG,
    listing_id=STRING,
    run_ts=TIMESTAMP_NTZ,
    price=DOUBLE,
    first_price=DOUBLE,
    previous_low=DOUBLE,
)


def rent_levels(facts_df: DataFrame, properties_df: DataFrame) -> DataFrame:
    """Compute monthly `rent_per_m2` for communes with enough observations of rent and area."""
    rents_df = (
        facts_df.filter(
            is_positive(col("loyer_estime")) & col("code_insee").isNotNull()
        )
        .groupBy("code_insee", "property_id")
        .agg(count("*").alias("n"), F.sum("loyer_estime").alias("rent"))
    )
    joined_df = rents_df.join(
        properties_df.filter(is_positive(col("surface"))), "property_id"
    )
    rent_per_m2 = F.sum("rent") / F.sum(col("n") * col("surface"))
    communes_df = joined_df.groupBy("code_insee").agg(
        F.sum("n").alias("n"), rent_per_m2.alias("rent_per_m2")
    )
    return communes_df.filter(col("n") >= MIN_RENT_OBSERVATIONS).drop("n")


def alert_on_opportunities(
    listings_df: DataFrame,
    rent_levels_df: DataFrame,
    job: StreamJob,
    assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Write one alert per listing when its cash flow is first positive, and return all alerts."""
    rent = col("surface") * col("rent_per_m2")
    payment = loan_payment(col("price"), lit(assumptions.default_rate_pct), assumptions)
    cashflow_df = lookup_join(
        advert_rows(listings_df), rent_levels_df, ["code_insee"], "inner"
    ).select(
        "listing_id",
        "seq",
        "code_insee",
        "price",
        rent.alias("loyer_estime"),
        monthly_cashflow(rent, payment, assumptions).alias("cashflow"),
    )
    alerts_table = job.table("alerts", cashflow_df.schema, bucket_by=["listing_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = first_per_key(batch_df, ["listing_id"], ["seq"])
        alerts_table.commit(
            filter_new_rows(earliest_df, alerts_table.read(), ["listing_id"]), batch_id
        )

    job.for_each_increment(
        cashflow_df.filter(col("cashflow") > 0),
        process_batch,
        ["seq"],
        rising_within=[],
    )
    return alerts_table.read()


def alert_on_price_drops(listings_df: DataFrame, job: StreamJob) -> DataFrame:
    """Write an alert for each new low at least 5% below a listing's first price; return all alerts.

    The state per listing is its first and lowest price. It never expires, so it is stored in a
    table and unioned with each micro-batch as one extra row that sorts before the listing's
    new rows.
    """
    history_table = job.table(
        "price_history", _PRICE_HISTORY_SCHEMA, ["listing_id"], bucket_by=["listing_id"]
    )
    alerts_table = job.table("alerts", _PRICE_DROP_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = history_table.read(as_of=batch_id - 1, keys_of=batch_df)
        combined_df = union_all([batch_df, state_df])
        annotated_df = OrderedGroups.measure(
            batch_df, ["listing_id"], ["seq"]
        ).annotate(
            combined_df,
            first=before(F.min, col("opening")),
            previous_low=before(F.min, col("low")),
        )
        price = col("price")
        first_price = col("first.price")
        price_drops_df = annotated_df.filter(
            (price < col("previous_low")) & (20 * price <= 19 * first_price)
        )
        alerts_table.commit(
            price_drops_df.withColumn("first_price", first_price), batch_id
        )

        state_aggs = (F.min(name).alias(name) for name in ("opening", "low"))
        history_table.commit(
            combined_df.groupBy("listing_id").agg(*state_aggs), batch_id
        )

    opening = struct("seq", "price").alias("opening")
    low = col("price").alias("low")
    observations_df = advert_rows(listings_df).select(
        "listing_id", "seq", "run_ts", "price", opening, low
    )
    job.for_each_increment(observations_df, process_batch, ["seq"], rising_within=[])
    return alerts_table.read()


@query
def stream_opportunity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per incoming listing with positive estimated cash flow at local rents."""
    rent_levels_df = rent_levels(
        *read_tables(spark, data_dir, "fact_listings", "dim_properties")
    )
    listings_df, job = replay(
        read_table(spark, data_dir, "listings").select(*_ADVERT_COLUMNS), "seq"
    )
    return alert_on_opportunities(listings_df, rent_levels_df, job)


@query
def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each new low at least 5% below a listing's first price."""
    listings_df, job = replay(
        read_table(spark, data_dir, "listings").select(*_ADVERT_COLUMNS), "seq"
    )
    return alert_on_price_drops(listings_df, job)
