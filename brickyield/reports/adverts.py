"""Listing lifecycle reports: price changes, time on market and relistings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trim,
    when,
)

from brickyield.functions.listing import fingerprint
from brickyield.functions.times import DAY_SECONDS, WEEK_SECONDS, seconds_between
from brickyield.operators.components import connected_components
from brickyield.operators.joins import lookup_join
from brickyield.operators.ordered import OrderedGroups, before
from brickyield.registry import query
from brickyield.selections import advert_rows
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import read_table


def price_changes(listings: DataFrame) -> DataFrame:
    """Return the rows where an advert's price differs from its previous valid observation."""
    prices = advert_rows(listings).select("listing_id", "seq", "run_ts", "price")
    groups = OrderedGroups.measure(prices, ["listing_id"], ["seq"])
    observation = struct("seq", "price")
    history = groups.annotate(
        prices, first=before(F.min, observation), last=before(F.max, observation)
    )
    changes = materialize(history.filter(col("price") != col("last.price")))
    return groups.annotate(changes, n_earlier=before(F.sum, lit(1))).select(
        "listing_id",
        (coalesce("n_earlier", lit(0)) + 1).cast("int").alias("change_no"),
        "seq",
        "run_ts",
        col("last.price").alias("previous_price"),
        "price",
        (col("price") / col("first.price")).alias("ratio_to_first"),
    )


def sessionize_adverts(
    listings: DataFrame, max_gap_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Group each advert's observations into sessions, split at gaps over `max_gap_seconds`.

    Rows are pre-aggregated per advert and run, so the run count bounds each window partition.
    """
    run_prices = (
        advert_rows(listings)
        .groupBy("listing_id", "run_ts")
        .agg(
            min_by("price", "seq").alias("opening"),
            max_by("price", "seq").alias("closing"),
        )
    )
    window = Window.partitionBy("listing_id").orderBy("run_ts")
    gap = seconds_between(lag("run_ts").over(window), col("run_ts"))
    flagged = run_prices.withColumn(
        "starts", when(gap <= max_gap_seconds, 0).otherwise(1)
    )
    sessionized = flagged.withColumn(
        "spell_no", F.sum("starts").over(window).cast("int")
    )
    return sessionized.groupBy("listing_id", "spell_no").agg(
        F.min("run_ts").alias("first_seen"),
        F.max("run_ts").alias("last_seen"),
        min_by("opening", "run_ts").alias("first_price"),
        max_by("closing", "run_ts").alias("last_price"),
        count("*").alias("n_runs"),
        (seconds_between(F.min("run_ts"), F.max("run_ts")) / DAY_SECONDS).alias(
            "days_listed"
        ),
    )


def assign_property_ids(listings: DataFrame) -> DataFrame:
    """Assign the same `property_id` to adverts that match directly or transitively.

    Two adverts match if any pair of their rows has the same commune, surface and
    description. The `property_id` is the `listing_id` of the first advert received.
    """
    is_matchable = col("code_insee").isNotNull() & (trim("description") != "")
    match_key = when(
        is_matchable, fingerprint("code_insee", "surface", "description")
    ).alias("home")
    first_seq = F.min("seq").alias("seq")
    advert_keys = materialize(
        advert_rows(listings).groupBy("listing_id", match_key).agg(first_seq)
    )
    adverts = advert_keys.groupBy("listing_id").agg(first_seq)

    components = connected_components(_build_edges(advert_keys)).withColumnRenamed(
        "node", "listing_id"
    )
    nodes = materialize(adverts.join(components, "listing_id", "left"))
    matched = nodes.dropna(subset="component")
    unmatched = nodes.filter(col("component").isNull())
    properties = matched.groupBy("component").agg(
        min_by("listing_id", "seq").alias("property_id"), count("*").alias("n_adverts")
    )
    singleton_cols = {"property_id": col("listing_id"), "n_adverts": lit(1)}
    resolved = lookup_join(matched, properties, ["component"], "inner")
    all_adverts = resolved.unionByName(unmatched.withColumns(singleton_cols))
    return all_adverts.select("listing_id", "property_id", "n_adverts")


def _build_edges(advert_keys: DataFrame) -> DataFrame:
    """Link adverts sharing a match key to one hub, so edges grow linearly, not quadratically."""
    matchable = advert_keys.dropna(subset="home")
    hub = F.min("listing_id").alias("neighbour")
    shared_keys = (
        matchable.groupBy("home").agg(hub, count("*").alias("n")).filter(col("n") > 1)
    )
    edges = lookup_join(matchable, shared_keys, ["home"], "inner")
    return edges.select(col("listing_id").alias("node"), "neighbour")


@query
def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advert price changes, which the insert-only fact table does not capture."""
    return price_changes(read_table(spark, data_dir, "listings"))


@query
def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's periods on the market, with their duration and first and last price."""
    return sessionize_adverts(read_table(spark, data_dir, "listings"))


@query
def relisted_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relisted adverts for the same property under one property id."""
    return assign_property_ids(read_table(spark, data_dir, "listings"))
