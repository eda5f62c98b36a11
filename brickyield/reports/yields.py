"""Yield reports that compare investments in more detail than the three-tier score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    nanvl,
    try_divide,
    when,
)

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions import finance
from brickyield.functions.numbers import is_finite, is_positive
from brickyield.operators.joins import lookup_join
from brickyield.operators.ordered import OrderedGroups, before
from brickyield.operators.ranks import quantile, value_distribution
from brickyield.operators.sets import union_all
from brickyield.registry import query
from brickyield.selections import valid_listings, with_department
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import read_table, read_tables

MIN_LOCAL_FACTS = 5

_YIELD = "rentabilite_brute"


def with_local_scores(
    listings: DataFrame,
    facts: DataFrame,
    locations: DataFrame,
    assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Score valid listings using their commune's median yield, falling back to the department's.

    An area needs at least `MIN_LOCAL_FACTS` stored yields. If neither qualifies, the default
    yield applies; `basis` records which one was used.
    """
    medians = materialize(_area_medians(facts, locations))
    enriched = with_department(valid_listings(listings), locations)
    for area in ("code_insee", "departement"):
        area_yields = medians.dropna(subset=area).select(
            area, col("median").alias(f"{area}_yield")
        )
        enriched = enriched.join(area_yields, area, "left")

    commune_yield = col("code_insee_yield")
    department_yield = col("departement_yield")
    basis = when(commune_yield.isNotNull(), "commune").when(
        department_yield.isNotNull(), "departement"
    )
    yield_pct = coalesce(
        commune_yield, department_yield, lit(assumptions.rent_yield * 100)
    )
    rent = finance.rent_at_yield(col("price"), yield_pct)
    payment = finance.loan_payment(
        col("price"), lit(assumptions.default_rate_pct), assumptions
    )
    cashflow = finance.monthly_cashflow(rent, payment, assumptions)
    return enriched.select(
        *listings.columns,
        basis.otherwise("default").alias("basis"),
        yield_pct.alias(_YIELD),
        rent.alias("loyer_estime"),
        cashflow.alias("cashflow"),
        finance.investment_score(cashflow, yield_pct, assumptions).alias(
            "score_investissement"
        ),
    )


def _area_medians(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the lower median yield per commune and per department.

    Commune rows have a null `departement`; department rows have a null `code_insee`.
    """
    areas = ["code_insee", "departement"]
    located = with_department(facts.filter(is_finite(col(_YIELD))), locations)
    yields = union_all(
        located.select(area, _YIELD).dropna(subset=area) for area in areas
    )
    return (
        value_distribution(yields, areas, _YIELD)
        .filter(col("n_total") >= MIN_LOCAL_FACTS)
        .groupBy(*areas)
        .agg(quantile(_YIELD, 0.5).alias("median"))
    )


def with_yield_ranks(facts: DataFrame) -> DataFrame:
    """Rank the facts that have a finite yield, nationally and within their commune.

    Ranks are computed on the distinct yields and joined back to avoid sorting the facts.
    """
    valid_facts = ranked = facts.filter(is_finite(col(_YIELD)))
    cumulative_count = col("n_below") + col("n_equal")
    for scope, keys in (("national", []), ("commune", ["code_insee"])):
        ranks = value_distribution(valid_facts, keys, _YIELD).select(
            *keys,
            _YIELD,
            (col("n_total") - cumulative_count + 1).alias(f"{scope}_rank"),
            (100 * cumulative_count / col("n_total")).alias(f"{scope}_percentile"),
        )
        ranked = lookup_join(ranked, ranks, [*keys, _YIELD])
    return ranked


def pareto_optimal_facts(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the facts on each department's Pareto frontier of low price and high rent."""
    price_col = "prix_acquisition"
    rent_col = "loyer_estime"
    valid_facts = facts.filter(is_positive(col(price_col)) & is_positive(col(rent_col)))
    located = with_department(valid_facts, locations).dropna(subset="departement")
    max_rents = materialize(
        located.groupBy("departement", price_col).agg(F.max(rent_col).alias(rent_col))
    )
    by_price = OrderedGroups.measure(max_rents, ["departement"], [price_col])
    with_running_max = by_price.annotate(
        max_rents, cheaper_rent=before(F.max, col(rent_col))
    )
    frontier = with_running_max.filter(
        col(rent_col) > coalesce("cheaper_rent", lit(0.0))
    )
    return lookup_join(
        located, frontier, ["departement", price_col, rent_col], "left_semi"
    )


def segment_cube(
    facts: DataFrame, locations: DataFrame, properties: DataFrame
) -> DataFrame:
    """Build a cube of counts and means by market tightness, property type and energy class.

    Facts are pre-aggregated before the join to the property dimension, and again before the
    cube expands each row into eight grouping sets.
    """
    partial_aggs = {
        "n_facts": count("*"),
        "n_positive": count_if(nanvl("cashflow", lit(0.0)) > 0),
        "n_prices": count("prix_acquisition"),
        "total_price": F.sum("prix_acquisition"),
        "n_yields": count(_YIELD),
        "total_yield": F.sum(_YIELD),
    }
    dimensions = ("zone_tendu", "type_bien", "dpe_class")
    segment_totals = (
        facts.join(locations, "code_insee", "left")
        .groupBy("zone_tendu", "property_id")
        .agg(*(expr.alias(name) for name, expr in partial_aggs.items()))
        .join(properties, "property_id", "left")
        .groupBy(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in partial_aggs))
    )
    metrics = {
        "nb_annonces": F.sum("n_facts"),
        "n_positive": F.sum("n_positive"),
        "prix_moyen": try_divide(F.sum("total_price"), F.sum("n_prices")),
        "rentabilite_moyenne": try_divide(F.sum("total_yield"), F.sum("n_yields")),
    }
    cube = segment_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_mask"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return cube.select("total_mask", *dimensions, *metrics)


@query
def rescore_with_local_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new listings using local median yields, so that scores differentiate them."""
    tables = read_tables(spark, data_dir, "listings", "fact_listings", "dim_location")
    metric_cols = (_YIELD, "loyer_estime", "cashflow", "score_investissement")
    return with_local_scores(*tables).select("seq", "basis", *metric_cols)


@query
def yield_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank and percentile of each stored yield, nationally and in its commune."""
    rank_cols = (
        "national_rank",
        "national_percentile",
        "commune_rank",
        "commune_percentile",
    )
    ranked = with_yield_ranks(read_table(spark, data_dir, "fact_listings"))
    return ranked.select("listing_id", _YIELD, *rank_cols)


@query
def opportunity_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored listings with the highest rent at each budget, per department."""
    frontier = pareto_optimal_facts(
        *read_tables(spark, data_dir, "fact_listings", "dim_location")
    )
    return frontier.select(
        "listing_id", "departement", "prix_acquisition", "loyer_estime"
    )


@query
def yield_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price, yield and cashflow cube by market tightness, property type and DPE class."""
    table_names = ("fact_listings", "dim_location", "dim_properties")
    return segment_cube(*read_tables(spark, data_dir, *table_names))
