"""Approximate market statistics, computed in a single pass with fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_date,
    when,
)

from brickyield.functions import listing
from brickyield.functions.times import day_of
from brickyield.registry import query
from brickyield.selections import valid_listings, with_department
from brickyield.sources.tables import read_table, read_tables

PERCENTILES = (10, 25, 50, 75, 90)

# Sketches are sized for a rank error of 0.05%, a standard error of 0.8% on distinct counts, and
# a commune count error within 0.1% of the daily row count.
_QUANTILE_ACCURACY = 2000
_HLL_LOG2_BUCKETS = 14
_TRACKED_COMMUNES = 3000


def price_percentiles(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate percentiles of the price per square metre, per department and nationally."""
    probabilities = [pct / 100 for pct in PERCENTILES]
    area_stats = (
        with_department(valid_listings(listings), locations)
        .rollup("departement")
        .agg(
            when(grouping_id() == 0, "departement")
            .otherwise("national")
            .alias("geo_level"),
            count("*").alias("nb_annonces"),
            percentile_approx(
                listing.price_per_m2(), probabilities, _QUANTILE_ACCURACY
            ).alias("bands"),
        )
    )
    percentiles = explode(map_from_arrays(lit(list(PERCENTILES)), "bands")).alias(
        "pct", "prix_m2"
    )
    return area_stats.select("*", percentiles).select(
        "geo_level", "departement", "pct", "nb_annonces", "prix_m2"
    )


def approx_distinct_adverts(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate distinct adverts per department and day with HyperLogLog.

    The trailing seven-day count is estimated from the union of the daily sketches.
    """
    daily_sketches = (
        with_department(listings.filter(listing.has_uuid()), locations)
        .groupBy("departement", day_of(col("run_ts")).alias("date_jour"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(listing.listing_id(), _HLL_LOG2_BUCKETS).alias("adverts"),
        )
    )
    week_window = (
        Window.partitionBy("departement")
        .orderBy(unix_date("date_jour"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.withColumns(
        {
            "distinct_day": hll_sketch_estimate("adverts"),
            "distinct_7d": hll_sketch_estimate(
                hll_union_agg("adverts").over(week_window)
            ),
        }
    ).drop("adverts")


def heavy_hitter_communes(listings: DataFrame, min_share: float = 0.0175) -> DataFrame:
    """Return the communes whose estimated share of a day's rows is at least `min_share`.

    The default includes every commune with a share of at least 2% and none below 1.5%.
    """
    top_k_expr = (
        f"approx_top_k(code_insee, {int(1 / min_share) + 1}, {_TRACKED_COMMUNES})"
    )
    daily_top_k = (
        listings.dropna(subset="code_insee")
        .groupBy(day_of(col("run_ts")).alias("date_jour"))
        .agg(count("*").alias("n_day"), expr(top_k_expr).alias("communes"))
    )
    communes = daily_top_k.select(
        "*", inline("communes").alias("code_insee", "estimated_count")
    )
    heavy_hitters = communes.filter(col("estimated_count") >= min_share * col("n_day"))
    return heavy_hitters.select("date_jour", "code_insee", "n_day", "estimated_count")


@query
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per department and nationally."""
    return price_percentiles(*read_tables(spark, data_dir, "listings", "dim_location"))


@query
def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct advert counts per department."""
    return approx_distinct_adverts(
        *read_tables(spark, data_dir, "listings", "dim_location")
    )


@query
def approx_busiest_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's most frequent communes (the feed's hot keys) with approximate counts."""
    return heavy_hitter_communes(read_table(spark, data_dir, "listings"))
