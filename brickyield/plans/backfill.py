"""Point-in-time enrichment with the rates and risks in effect when each listing was collected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions.finance import annuity_factor, rate_or_default
from brickyield.functions.hazards import risk_columns_with_defaults
from brickyield.functions.numbers import is_positive
from brickyield.functions.times import day_of
from brickyield.operators.joins import as_of_join
from brickyield.operators.ordered import OrderedGroups, before
from brickyield.operators.sets import union_all
from brickyield.plans.rates import rate_history
from brickyield.registry import query
from brickyield.schemas import HAZARDS
from brickyield.sources.tables import read_tables


def with_rate_as_of_run(
    listings: DataFrame,
    rate_feed: DataFrame,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Add each priced listing's loan payment at the latest rate dated on or before its run date."""
    priced_df = listings.filter(is_positive(col("price")))
    dated_df = priced_df.withColumn("run_date", day_of(col("run_ts")))
    daily_rates = rate_history(rate_feed, "date_valeur")
    rate_pct = col("taux_nominal_20ans")
    return (
        as_of_join(dated_df, daily_rates, col("run_date"), since="date_valeur")
        .withColumn("taux_nominal_20ans", rate_or_default(rate_pct, terms))
        .withColumn("annuity_factor", annuity_factor(rate_pct, terms.loan_months))
        .withColumn("mensualite", col("price") * col("annuity_factor"))
    )


def with_risks_as_of_run(
    listings: DataFrame, risk_feed: DataFrame, reference_risks: DataFrame
) -> DataFrame:
    """Add the latest risk record for each listing's commune, from the same run or an earlier one.

    Falls back to the reference risks, then to no risk; `origin` records the source. Listings
    and risk records are unioned into one timeline per commune to avoid a many-to-many join.
    """
    latest_record = F.max(
        struct("run_ts", "seq", struct(*HAZARDS.names).alias("hazards"))
    )
    updates = (
        risk_feed.dropna(subset="code_insee")
        .groupBy("code_insee", "run_ts")
        .agg(latest_record.alias("update"))
    )
    # Updates have a null `seq` in the timeline, so they sort before the listings of their run.
    commune_groups = OrderedGroups.measure(listings, ["code_insee"], ["run_ts", "seq"])
    timeline = commune_groups.annotate(
        union_all([listings, updates]), fed=before(F.max, col("update"))
    )

    reference_df = reference_risks.select(
        "code_insee", struct(*HAZARDS.names).alias("stored")
    )
    enriched_df = timeline.filter(col("update").isNull()).join(
        reference_df, "code_insee", "left"
    )
    origin = (
        when(col("fed").isNotNull(), "feed")
        .when(col("stored").isNotNull(), "reference")
        .otherwise("none")
    )
    hazards = coalesce("fed.hazards", "stored")
    return enriched_df.select(
        *listings.columns,
        origin.alias("origin"),
        col("fed.run_ts").alias("known_at"),
        *(hazards[name].alias(name) for name in HAZARDS.names),
    ).withColumns(risk_columns_with_defaults())


@query
def rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's loan payment at the rate in effect on the day it was collected."""
    payments = with_rate_as_of_run(
        *read_tables(spark, data_dir, "listings", "rate_feed")
    )
    return payments.select(
        "seq",
        "run_date",
        "date_valeur",
        "taux_nominal_20ans",
        "annuity_factor",
        "mensualite",
    )


@query
def listings_with_risk_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's commune risks as of collection time, ignoring later updates."""
    tables = read_tables(spark, data_dir, "listings", "risk_feed", "ref_georisques")
    enriched_df = with_risks_as_of_run(*tables)
    return enriched_df.select("seq", "code_insee", "origin", "known_at", *HAZARDS.names)
