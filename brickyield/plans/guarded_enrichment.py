"""Fallback enrichment that reads directly from the feeds, with input validation.

It differs from the enrichment of staged files in three ways: a run without a rate fails
instead of using the default, only the latest risk record per run and commune is used, and
metrics are rounded only once.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.errors import DataQualityError
from brickyield.functions.numbers import is_positive
from brickyield.functions.times import day_of
from brickyield.operators.picks import last_per_key
from brickyield.operators.sets import sum_metrics, union_all
from brickyield.plans.enrichment import RoundingMode, enrich
from brickyield.plans.feeds import Feeds
from brickyield.plans.rates import last_rate_per_run
from brickyield.registry import query
from brickyield.schemas import INVESTMENT_METRICS, HAZARDS
from brickyield.sources.scratch import materialize

log = logging.getLogger(__name__)

_RUN_AND_COMMUNE = ("run_ts", "code_insee")


def validate_runs(feeds: Feeds, strict: bool = False) -> DataFrame:
    """Count each run's inputs and add a `verdict`: 'ok', or the reason it cannot be enriched.

    Raises:
        DataQualityError: In strict mode, for the earliest run that is not 'ok'.
    """
    input_df = union_all(
        [
            feeds.listings.select(
                "run_ts", is_positive(col("price")).alias("is_priced")
            ),
            feeds.risks.select("run_ts", lit(True).alias("is_risk")),
            last_rate_per_run(feeds.rates),
        ]
    )
    counts = input_df.groupBy("run_ts").agg(
        count("is_priced").alias("n_listings"),
        count_if("is_priced").alias("n_priced"),
        count("is_risk").alias("n_risks"),
        F.max("taux_nominal_20ans").alias("taux_nominal_20ans"),
    )
    failure_reasons = (
        when(condition, reason) for reason, condition in _failure_conditions().items()
    )
    runs = counts.withColumn("verdict", coalesce(*failure_reasons, lit("ok")))
    if strict and (
        failed_run := runs.filter(col("verdict") != "ok").orderBy("run_ts").first()
    ):
        raise DataQualityError(
            f"The run of {failed_run.run_ts} cannot be enriched: {failed_run.verdict}"
        )
    return runs


def risk_coverage(feeds: Feeds) -> DataFrame:
    """Count each run's priced listings, and its listings (priced or not) without a risk record."""
    commune_counts = feeds.listings.groupBy(*_RUN_AND_COMMUNE).agg(
        count("*").alias("n_listings"),
        count_if(is_positive(col("price"))).alias("n_priced"),
    )
    covered_communes = (
        feeds.risks.select(*_RUN_AND_COMMUNE)
        .distinct()
        .withColumn("covered", lit(True))
    )
    n_without_risks = F.sum(when(col("covered"), 0).otherwise(col("n_listings")))
    return (
        commune_counts.join(covered_communes, list(_RUN_AND_COMMUNE), "left")
        .groupBy("run_ts")
        .agg(
            F.sum("n_listings").alias("n_listings"),
            F.sum("n_priced").alias("n_enriched"),
            n_without_risks.alias("n_without_risks"),
            (n_without_risks / F.sum("n_listings")).alias("share_without_risks"),
        )
    )


def enrich_runs(
    feeds: Feeds,
    strict: bool = False,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> tuple[DataFrame, DataFrame]:
    """Enrich listings with the risks and rate from the same run.

    Returns:
        The enriched listings, excluding failed runs, and one report row per run with its
        validation result and risk coverage.

    Raises:
        DataQualityError: In strict mode, if any run fails validation.
    """
    coverage = risk_coverage(feeds).drop("n_listings")
    report = materialize(validate_runs(feeds, strict).join(coverage, "run_ts", "left"))
    is_ok = col("verdict") == "ok"
    counts = sum_metrics(
        report,
        **{
            f"runs_with_{reason}": col("verdict") == reason
            for reason in _failure_conditions()
        },
        enriched=when(is_ok, col("n_enriched")),
        without_risks=when(is_ok, col("n_without_risks")),
    )
    log.info("Enriched runs: %s", counts)

    rates = report.filter(is_ok).select("run_ts", "taux_nominal_20ans")
    risks = materialize(last_per_key(feeds.risks, _RUN_AND_COMMUNE, ["seq"]))
    listings_with_rate = feeds.listings.join(rates, "run_ts")
    enriched_df = enrich(
        listings_with_rate,
        risks,
        col("taux_nominal_20ans"),
        _RUN_AND_COMMUNE,
        RoundingMode.AT_THE_END,
        terms,
    )
    return enriched_df.withColumn("batch_date", day_of(col("run_ts"))), report


def _failure_conditions() -> dict[str, Column]:
    """Map failure reasons to conditions, in order of precedence. Missing risks do not fail a run."""
    return {
        "no_listings": col("n_listings") == 0,
        "no_rate": col("taux_nominal_20ans").isNull(),
        "no_surviving_rows": col("n_priced") == 0,
    }


@query
def run_input_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has listings, a rate and at least one positive price."""
    return validate_runs(Feeds.read(spark, data_dir))


@query
def risk_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per run, the listings that can be enriched and those that lack risk data."""
    return risk_coverage(Feeds.read(spark, data_dir))


@query
def enrich_final_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every run that passes validation, rounding the metrics only at the end."""
    enriched_df, _ = enrich_runs(Feeds.read(spark, data_dir))
    listing_cols = ("seq", "id", "code_insee", "price", "batch_date")
    return enriched_df.select(
        *listing_cols, *HAZARDS.names, "risques_complets", *INVESTMENT_METRICS.names
    )
