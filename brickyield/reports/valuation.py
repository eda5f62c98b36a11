"""Valuation reports that compare asking prices with the local market."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from brickyield.functions.listing import price_per_m2
from brickyield.functions.times import SECOND_MICROS, WEEK_SECONDS, epoch_micros
from brickyield.operators.joins import lookup_join
from brickyield.operators.picks import last_per_key, top_per_key
from brickyield.operators.ranks import quantile, value_distribution
from brickyield.registry import query
from brickyield.selections import advert_rows, located_listings
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import read_table

_MARKET_KEY = ("code_insee", "nb_pieces")
_MARKET_SURFACE_KEY = (*_MARKET_KEY, "surface")


def value_from_comparables(listings: DataFrame, k: int = 5) -> DataFrame:
    """Estimate each advert's price from its `k` nearest neighbours by surface area.

    Comparables have the same commune and room count, and ties go to the newer advert. Adverts
    with the same surface share their comparables, excluding themselves, so building one
    candidate list per surface avoids a pairwise self-join.
    """
    records = advert_rows(listings).select(
        "listing_id", "seq", "price", *_MARKET_SURFACE_KEY
    )
    adverts = materialize(last_per_key(records, ["listing_id"], ["seq"]))
    with_candidates = lookup_join(
        adverts, _nearest_candidates(adverts, k + 1), _MARKET_SURFACE_KEY
    )

    neighbours = F.filter(
        "shortlist", lambda candidate: candidate["listing_id"] != col("listing_id")
    )
    with_comparables = with_candidates.withColumn(
        "comparables", F.slice(neighbours, 1, k)
    )
    n_comparables = array_size("comparables")
    total = aggregate("comparables.prix_m2", lit(0.0), lambda acc, price: acc + price)
    return with_comparables.select(
        "listing_id",
        "price",
        coalesce(n_comparables, lit(0)).alias("n_comparables"),
        get("comparables", 0)["listing_id"].alias("nearest_id"),
        (col("surface") * try_divide(total, n_comparables)).alias("estimated_price"),
    )


def _nearest_candidates(adverts: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest adverts per market and surface, ordered by distance, then recency.

    Only the latest `k` adverts of that surface and of each neighbouring surface can qualify.
    The quality rules allow fewer than 500 distinct surfaces, which bounds the window partition.
    """
    latest = top_per_key(
        adverts.dropna(subset=_MARKET_KEY), _MARKET_SURFACE_KEY, [desc("seq")], k
    )
    advert = struct("surface", "seq", "listing_id", price_per_m2().alias("prix_m2"))
    by_surface = latest.groupBy(*_MARKET_SURFACE_KEY).agg(
        collect_list(advert).alias("adverts")
    )

    def to_sortable_struct(candidate: Column) -> Column:
        return struct(
            F.abs(candidate["surface"] - col("surface")).alias("distance"),
            (-candidate["seq"]).alias("age"),
            candidate["listing_id"].alias("listing_id"),
            candidate["prix_m2"].alias("prix_m2"),
        )

    surface_window = (
        Window.partitionBy(*_MARKET_KEY).orderBy("surface").rowsBetween(1 - k, k - 1)
    )
    candidates = by_surface.withColumn(
        "nearby", flatten(collect_list("adverts").over(surface_window))
    )
    top_k = F.slice(sort_array(transform("nearby", to_sortable_struct)), 1, k)
    return candidates.select(*_MARKET_SURFACE_KEY, top_k.alias("shortlist"))


def find_below_market_listings(
    listings: DataFrame, max_ratio: float = 0.8, min_peers: int = 10
) -> DataFrame:
    """Return listings priced below `max_ratio` times their commune's mean per square metre.

    The mean covers the 168 hours before the listing's run and requires `min_peers` listings.
    """
    located = located_listings(listings)
    keys = ["code_insee", "run_ts"]
    run_totals = located.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("prix_m2").alias("total")
    )
    lookback_window = (
        Window.partitionBy("code_insee")
        .orderBy(epoch_micros(col("run_ts")))
        .rangeBetween(-WEEK_SECONDS * SECOND_MICROS, -1)
    )
    n_peers = F.sum("n").over(lookback_window)
    mean_price = F.sum("total").over(lookback_window) / n_peers
    market_stats = run_totals.select(
        *keys, n_peers.alias("n_peers"), mean_price.alias("market_prix_m2")
    )
    joined = lookup_join(
        located, market_stats.filter(col("n_peers") >= min_peers), keys, "inner"
    )
    with_ratio = joined.withColumn(
        "price_ratio", try_divide("prix_m2", "market_prix_m2")
    )
    return with_ratio.filter(col("price_ratio") < max_ratio)


def find_iqr_outliers(
    listings: DataFrame, iqr_multiplier: float = 1.5, min_listings: int = 20
) -> DataFrame:
    """Return listings priced more than `iqr_multiplier` IQRs outside their commune's quartiles."""
    located = located_listings(listings)
    quartiles = (
        value_distribution(located, ["code_insee"], "prix_m2")
        .filter(col("n_total") >= min_listings)
        .groupBy("code_insee")
        .agg(
            quantile("prix_m2", 0.25).alias("q1"), quantile("prix_m2", 0.75).alias("q3")
        )
    )
    price = col("prix_m2")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = when(price < q1 - margin, "low").when(price > q3 + margin, "high")
    with_quartiles = lookup_join(located, quartiles, ["code_insee"], "inner")
    return with_quartiles.withColumn("side", side).dropna(subset="side")


@query
def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each advert's price from its five closest comparables in the same commune."""
    return value_from_comparables(read_table(spark, data_dir, "listings"))


@query
def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings priced more than 20% below their commune's mean for the prior seven days."""
    metric_cols = ("prix_m2", "n_peers", "market_prix_m2", "price_ratio")
    underpriced = find_below_market_listings(read_table(spark, data_dir, "listings"))
    return underpriced.select("seq", "id", "code_insee", *metric_cols)


@query
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid listings whose price per square metre is an outlier for their commune."""
    outliers = find_iqr_outliers(read_table(spark, data_dir, "listings"))
    return outliers.select("seq", "code_insee", "prix_m2", "q1", "q3", "side")
