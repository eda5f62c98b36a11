"""Dashboard panel queries over the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    row_number,
)

from brickyield.functions.times import hour_start
from brickyield.operators.ordered import OrderedGroups, before
from brickyield.operators.picks import top_per_key
from brickyield.registry import query
from brickyield.schemas import FACT_MEASURES
from brickyield.selections import with_city_label
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import read_table, read_tables

TOP_COUNT = 10


def cities_by_volume(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the fact count and mean price per commune code, ranked by descending count."""
    communes = facts.groupBy("code_insee").agg(
        count("*").alias("nb_annonces"), avg("prix_acquisition").alias("prix_moyen")
    )
    # Communes with equal counts share a block; n facts yield at most sqrt(2n) distinct counts.
    count_desc = -col("nb_annonces")
    code = col("code_insee")
    ranking = OrderedGroups(
        [], [count_desc, code.isNull(), code], lit(True), count_desc
    )
    ranked = ranking.annotate(materialize(communes), n_ahead=before(F.sum, lit(1)))
    rank = (coalesce("n_ahead", lit(0)) + 1).cast("int").alias("rank_no")
    labelled = with_city_label(ranked, locations)
    return labelled.select(
        "code_insee", "ville", "nb_annonces", "prix_moyen", rank
    ).sort("rank_no")


def hourly_volume(facts: DataFrame) -> DataFrame:
    """Count facts by load hour, omitting hours with no facts."""
    by_hour = facts.groupBy(hour_start(col("date_creation")).alias("hour_start"))
    return by_hour.agg(count("*").alias("nb_annonces"))


def batch_metrics(facts: DataFrame) -> DataFrame:
    """Return the mean cashflow, yield and score per load timestamp."""
    return facts.groupBy("date_creation").agg(
        avg("cashflow").alias("cashflow_moyen"),
        avg("rentabilite_brute").alias("rentabilite_moyenne"),
        avg("score_investissement").alias("score_moyen"),
    )


def summary_metrics(facts: DataFrame) -> DataFrame:
    """Return a single row with the fact count and mean gross yield."""
    return facts.agg(
        count("*").alias("nb_annonces"),
        avg("rentabilite_brute").alias("rentabilite_moyenne"),
    )


def top_facts(facts: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the top `limit` facts by score, with their `rank_no`."""
    top_rows = facts.orderBy(*_ranking_order()).limit(limit)
    return top_rows.withColumn(
        "rank_no", row_number().over(Window.orderBy(*_ranking_order()))
    )


def top_facts_per_commune(facts: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the top `limit` facts by score in each commune, with their `rank_no` within it."""
    return top_per_key(
        facts.dropna(subset="code_insee"), ["code_insee"], _ranking_order(), limit
    )


def with_dimensions(
    facts: DataFrame, locations: DataFrame, properties: DataFrame
) -> DataFrame:
    """Left join facts to the location and property dimensions."""
    with_location = facts.join(locations, "code_insee", "left")
    # Replace null property ids with unique, non-matching join keys to avoid skew.
    join_key = coalesce("property_id", concat(lit("none:"), "listing_id"))
    property_dim = properties.withColumnRenamed("property_id", "home")
    joined = (
        with_location.withColumn("home", join_key)
        .join(property_dim, "home", "left")
        .drop("home")
    )
    return joined.withColumn("ville", coalesce("ville", "code_insee"))


def _ranking_order() -> list[Column]:
    """Order by score, breaking ties by cashflow and then id, as scores have only three values."""
    return [desc("score_investissement"), desc("cashflow"), asc("listing_id")]


@query
def city_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and mean price per city, ordered by descending count."""
    return cities_by_volume(
        *read_tables(spark, data_dir, "fact_listings", "dim_location")
    )


@query
def listings_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of the number of listings loaded per hour."""
    series = hourly_volume(read_table(spark, data_dir, "fact_listings"))
    return series.orderBy(asc_nulls_last("hour_start"))


@query
def indicator_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of mean cashflow, yield and score per loaded batch."""
    series = batch_metrics(read_table(spark, data_dir, "fact_listings"))
    return series.orderBy(asc_nulls_last("date_creation"))


@query
def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of stored listings and their mean gross yield."""
    return summary_metrics(read_table(spark, data_dir, "fact_listings"))


@query
def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring stored listings."""
    metric_cols = (
        "prix_acquisition",
        "loyer_estime",
        "cashflow",
        "score_investissement",
    )
    top_listings = top_facts(read_table(spark, data_dir, "fact_listings"))
    return top_listings.select("listing_id", "rank_no", *metric_cols)


@query
def top_opportunities_per_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring stored listings in each commune."""
    facts, locations = read_tables(spark, data_dir, "fact_listings", "dim_location")
    metric_cols = ("prix_acquisition", "cashflow", "score_investissement")
    top_listings = with_city_label(top_facts_per_commune(facts), locations)
    return top_listings.select(
        "code_insee", "rank_no", "ville", "listing_id", *metric_cols
    )


@query
def listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema for drilling down from a panel to its listings."""
    tables = read_tables(
        spark, data_dir, "fact_listings", "dim_location", "dim_properties"
    )
    location_cols = ("code_insee", "ville", "departement", "zone_tendu")
    property_cols = ("type_bien", "surface", "nb_pieces", "dpe_class")
    return with_dimensions(*tables).select(
        "listing_id", *location_cols, *property_cols, *FACT_MEASURES
    )
