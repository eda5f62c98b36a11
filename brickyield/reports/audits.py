"""Warehouse audits: integrity checks, load gaps and reconciliation with the listings topic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from brickyield.functions import listing
from brickyield.functions.finance import investment_score
from brickyield.functions.times import HOUR_SECONDS, seconds_between
from brickyield.operators.sets import union_all
from brickyield.registry import query
from brickyield.reports.dashboard import hourly_volume
from brickyield.schemas import FACT_MEASURES
from brickyield.sources import topics
from brickyield.sources.tables import read_table, read_tables


def run_integrity_checks(
    facts: DataFrame,
    locations: DataFrame,
    properties: DataFrame,
    risks: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Return checked and failed counts for each constraint the warehouse does not enforce."""
    rates_per_day = rates.dropna(subset="date_valeur").groupBy("date_valeur").count()
    return union_all(
        [
            _commune_checks(facts, locations, risks),
            _property_checks(facts, properties),
            _measure_checks(facts),
            _count_failures(
                rates_per_day, repeated_rate_day=(lit(1), col("count") > 1)
            ),
        ]
    )


def _commune_checks(
    facts: DataFrame, locations: DataFrame, risks: DataFrame
) -> DataFrame:
    communes = (
        _fact_counts(facts, "code_insee")
        .join(
            locations.select("code_insee", lit(1).alias("location")),
            "code_insee",
            "left",
        )
        .join(risks.select("code_insee", lit(1).alias("risk")), "code_insee", "left")
    )
    return _count_failures(
        communes,
        unknown_location=(col("n_facts"), col("location").isNull()),
        unknown_risk=(col("n_facts"), col("risk").isNull()),
    )


def _property_checks(facts: DataFrame, properties: DataFrame) -> DataFrame:
    dimension_keys = properties.select("property_id", lit(1).alias("n_stored"))
    return _count_failures(
        _fact_counts(facts, "property_id").join(dimension_keys, "property_id", "full"),
        unknown_property=(col("n_facts"), col("n_stored").isNull()),
        unused_property=(col("n_stored"), col("n_facts").isNull()),
    )


def _measure_checks(facts: DataFrame) -> DataFrame:
    def all_not_null(*cols: str) -> Column:
        return sum(map(col, cols)).isNotNull()

    is_scored = all_not_null("cashflow", "rentabilite_brute", "score_investissement")
    expected_score = investment_score(col("cashflow"), col("rentabilite_brute"))
    return _count_failures(
        facts,
        missing_measure=(lit(1), ~all_not_null(*FACT_MEASURES)),
        wrong_score=(
            is_scored.cast("int"),
            col("score_investissement") != expected_score,
        ),
    )


def _fact_counts(facts: DataFrame, key: str) -> DataFrame:
    return facts.dropna(subset=key).groupBy(key).agg(count("*").alias("n_facts"))


def _count_failures(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Run checks in one pass. Each check is a (row weight, failure condition) pair."""
    results = (
        struct(
            lit(name).alias("check_name"),
            F.sum(weight).alias("n_checked"),
            F.sum(when(is_failed, weight)).alias("n_failed"),
        )
        for name, (weight, is_failed) in checks.items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results")).fillna(0)


def reconcile_prices(messages: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the first published price with the stored price for each listing id."""
    records = topics.LISTINGS.decode(messages, "id", "price").filter(listing.has_uuid())
    published = records.groupBy(listing.listing_id().alias("listing_id")).agg(
        count("*").alias("n_messages"),
        min_by("price", struct(*topics.MESSAGE_ORDER)).alias("topic_price"),
    )
    stored_price = col("prix_acquisition").alias("stored_price")
    stored = facts.select("listing_id", stored_price, lit(True).alias("is_stored"))
    outcome = (
        when(col("is_stored").isNull(), "not_loaded")
        .when(col("n_messages").isNull(), "not_published")
        .when(col("topic_price").eqNullSafe(col("stored_price")), "matched")
        .otherwise("price_differs")
    )
    reconciled = published.join(stored, "listing_id", "full").withColumn(
        "outcome", outcome
    )
    return reconciled.drop("is_stored").fillna({"n_messages": 0})


def find_load_gaps(facts: DataFrame) -> DataFrame:
    """Return the ranges of hours without facts between the first and last loaded hour."""
    hourly_counts = hourly_volume(facts).dropna(subset="hour_start")
    # The unpartitioned window stays small: at most one row per calendar hour.
    previous_hour = lag("hour_start").over(Window.orderBy("hour_start"))
    intervals = hourly_counts.withColumn(
        "gap_start", previous_hour + expr("INTERVAL 1 HOUR")
    )
    gap_hours = seconds_between(col("gap_start"), col("hour_start")) / HOUR_SECONDS
    return intervals.filter(gap_hours > 0).select(
        "gap_start",
        col("hour_start").alias("gap_end"),
        gap_hours.cast("long").alias("n_hours"),
        col("nb_annonces").alias("n_facts_after"),
    )


@query
def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned keys, missing measures, incorrect scores and duplicate rate dates."""
    table_names = (
        "fact_listings",
        "dim_location",
        "dim_properties",
        "ref_georisques",
        "ref_taux",
    )
    return run_integrity_checks(*read_tables(spark, data_dir, *table_names))


@query
def reconcile_topic_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published listings with facts, flagging missing rows and price mismatches."""
    return reconcile_prices(
        *read_tables(spark, data_dir, "topic_messages", "fact_listings")
    )


@query
def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of hours with no loaded facts, for backfilling."""
    return find_load_gaps(read_table(spark, data_dir, "fact_listings"))
