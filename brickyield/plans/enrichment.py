"""Enriching listings with commune risks and investment metrics."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions import finance
from brickyield.functions.hazards import risk_columns_with_defaults
from brickyield.functions.numbers import cents_half_up, cents_nearest, is_positive
from brickyield.plans.rates import latest_rate
from brickyield.registry import query
from brickyield.schemas import INVESTMENT_METRICS, HAZARDS
from brickyield.sources.tables import read_tables

PREVIEW_ROWS = 5


class RoundingMode(Enum):
    """When metrics are rounded to cents. The two modes can differ by a cent."""

    EACH_STEP = "each_step"
    AT_THE_END = "at_the_end"


def with_risks(
    listings: DataFrame, risks: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join the risk records; `risques_complets` flags whether a match was found.

    Unknown risks default to no risk. Multiple matches duplicate the listing, so deduplicate
    `risks` first to get one row per listing.
    """
    risk_lookup = risks.select(
        *join_keys, *HAZARDS.names, lit(True).alias("risques_complets")
    )
    coverage = {"risques_complets": col("risques_complets").isNotNull()}
    return listings.join(risk_lookup, list(join_keys), "left").withColumns(
        risk_columns_with_defaults() | coverage
    )


def with_investment_metrics(
    listings: DataFrame,
    rate_pct: Column,
    rounding: RoundingMode = RoundingMode.EACH_STEP,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Add the loan payment, rent, cashflow, gross yield and score derived from `price`."""
    price = col("price")
    rent = col("loyer_estime")
    round_each_step = rounding is RoundingMode.EACH_STEP
    payment_func = finance.factored_payment if round_each_step else finance.loan_payment
    base_metrics = {
        "mensualite": payment_func(price, col("_rate_pct"), terms),
        "loyer_estime": finance.estimated_rent(price, terms),
    }
    derived_metrics = {
        "cashflow": finance.monthly_cashflow(rent, col("mensualite"), terms),
        "rentabilite_brute": finance.gross_yield(rent, price),
    }

    df = listings.withColumn("_rate_pct", rate_pct)
    for metrics in (base_metrics, derived_metrics):
        df = df.withColumns(metrics)
        if round_each_step:
            df = df.withColumns({name: cents_half_up(col(name)) for name in metrics})
    score = finance.investment_score(col("cashflow"), col("rentabilite_brute"), terms)
    df = df.withColumn("score_investissement", score).drop("_rate_pct")
    if round_each_step:
        return df
    return df.withColumns(
        {name: cents_nearest(col(name)) for name in base_metrics | derived_metrics}
    )


def enrich(
    listings: DataFrame,
    risks: DataFrame,
    rate_pct: Column,
    risk_keys: Sequence[str] = ("code_insee",),
    rounding: RoundingMode = RoundingMode.EACH_STEP,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Keep listings with a positive price and add risks and metrics. Supports streaming."""
    priced_df = listings.filter(is_positive(col("price")))
    return with_investment_metrics(
        with_risks(priced_df, risks, risk_keys), rate_pct, rounding, terms
    )


def preview(enriched_df: DataFrame) -> DataFrame:
    """Return the main metrics of a few enriched listings for a spot check."""
    metric_cols = (
        "loyer_estime",
        "cashflow",
        "rentabilite_brute",
        "score_investissement",
    )
    return enriched_df.select("id", "ville", "price", *metric_cols).limit(PREVIEW_ROWS)


@query
def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all listings with the reference commune risks and the last loan rate received."""
    listings, risks, rates = read_tables(
        spark, data_dir, "listings", "ref_georisques", "rate_feed"
    )
    listing_cols = ("seq", "id", "code_insee", "ville", "price")
    enriched_df = enrich(listings, risks, latest_rate(rates))
    return enriched_df.select(
        *listing_cols, *HAZARDS.names, "risques_complets", *INVESTMENT_METRICS.names
    )
