"""Market price reports by location, time, energy class and description keyword."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from brickyield.functions import listing
from brickyield.functions.times import day_of, week_start
from brickyield.operators.fixed_effects import fit_day_effects
from brickyield.operators.joins import lookup_join
from brickyield.operators.picks import last_per_key
from brickyield.operators.ranks import mean, median, value_distribution
from brickyield.registry import query
from brickyield.selections import (
    advert_rows,
    located_listings,
    valid_listings,
    with_department,
)
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import read_table, read_tables

MIN_WORD_LENGTH = 4

_AREAS = ("departement", "code_insee")
_GEO_LEVELS = {"commune": _AREAS, "departement": ("departement",), "national": ()}


def weekly_rollup(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute weekly count, mean and exact median price per square metre at each geographic level.

    Adverts are deduplicated within each week, keeping the latest record.
    """
    observations = advert_rows(listings).select(
        week_start(col("run_ts")).alias("week_start"),
        "listing_id",
        "seq",
        "code_insee",
        listing.price_per_m2().alias("prix_m2"),
    )
    adverts = last_per_key(observations, ["week_start", "listing_id"], ["seq"])
    prices = materialize(with_department(adverts, locations).drop("listing_id", "seq"))

    levels = array(
        *(
            _geo_grouping_key(level, group_cols)
            for level, group_cols in _GEO_LEVELS.items()
        )
    )
    by_level = prices.select("week_start", inline(levels), "prix_m2")
    keys = ["week_start", "geo_level", *_AREAS]
    return (
        value_distribution(by_level, keys, "prix_m2")
        .groupBy(*keys)
        .agg(
            F.sum("n_equal").alias("nb_annonces"),
            mean("prix_m2").alias("prix_m2_moyen"),
            median("prix_m2").alias("prix_m2_median"),
        )
    )


def _geo_grouping_key(level: str, group_cols: tuple[str, ...]) -> Column:
    null_area = lit(None).cast("string")
    areas = (
        col(name) if name in group_cols else null_area.alias(name) for name in _AREAS
    )
    return struct(lit(level).alias("geo_level"), *areas)


def rolling_seven_day_prices(listings: DataFrame) -> DataFrame:
    """Compute each commune's trailing seven-day mean price per square metre.

    Missing dates between a commune's first and last listing are filled in.
    """
    daily_totals = (
        located_listings(listings)
        .groupBy("code_insee", day_of(col("run_ts")).alias("listed_on"))
        .agg(count("*").alias("n"), F.sum("prix_m2").alias("total"))
    )
    commune_window = Window.partitionBy("code_insee")
    next_listed_on = lead("listed_on").over(commune_window.orderBy("listed_on"))
    date_range = sequence("listed_on", coalesce(next_listed_on - 1, "listed_on"))
    date_spine = daily_totals.withColumn("span", date_range).withColumn(
        "date_jour", explode("span")
    )

    def zero_fill(name: str) -> Column:
        return when(col("date_jour") == col("listed_on"), col(name)).otherwise(0)

    date_window = commune_window.orderBy("date_jour")
    week_window = date_window.rowsBetween(-6, 0)
    week_count = F.sum(zero_fill("n")).over(week_window)
    series = date_spine.select(
        "code_insee",
        "date_jour",
        zero_fill("n").alias("nb_annonces"),
        week_count.alias("nb_annonces_7d"),
        try_divide(F.sum(zero_fill("total")).over(week_window), week_count).alias(
            "prix_m2_7d"
        ),
    )
    prior_week_price = lag("prix_m2_7d", 7).over(date_window)
    return series.withColumn("week_ratio", try_divide("prix_m2_7d", prior_week_price))


def prices_by_energy_class(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Pivot the mean price per square metre by energy class, with one row per department."""
    located = with_department(valid_listings(listings), locations)
    class_stats = located.groupBy(
        "departement", listing.energy_class().alias("letter")
    ).agg(count("*").alias("n"), avg(listing.price_per_m2()).alias("prix_m2"))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    energy_class = col("letter")
    class_prices = (
        F.max(when(energy_class == name, col("prix_m2"))).alias(
            f"prix_m2_{name.lower()}"
        )
        for name in listing.ENERGY_CLASSES
    )
    worst_class_count = count_where(energy_class.isin(*listing.WORST_ENERGY_CLASSES))
    return class_stats.groupBy("departement").agg(
        F.sum("n").alias("nb_annonces"),
        count_where(energy_class.isNull()).alias("n_unclassified"),
        *class_prices,
        try_divide(worst_class_count, count_where(energy_class.isNotNull())).alias(
            "share_f_g"
        ),
    )


def word_premiums(listings: DataFrame, min_listings: int = 20) -> DataFrame:
    """Compute the mean listing-to-commune price ratio for each frequent description word."""
    located = located_listings(listings)
    commune_prices = located.groupBy("code_insee").agg(
        avg("prix_m2").alias("commune_prix_m2")
    )
    listing_words = lookup_join(
        located, commune_prices, ["code_insee"], "inner"
    ).select(
        try_divide("prix_m2", "commune_prix_m2").alias("relative_price"),
        explode(listing.description_words(MIN_WORD_LENGTH)).alias("word"),
    )
    word_stats = listing_words.groupBy("word").agg(
        count("*").alias("nb_annonces"), avg("relative_price").alias("price_ratio")
    )
    return word_stats.filter(col("nb_annonces") >= min_listings)


def price_index(listings: DataFrame) -> DataFrame:
    """Compute a daily price index (first day = 100) with commune fixed effects."""
    observations = located_listings(listings).select(
        "code_insee",
        day_of(col("run_ts")).alias("date_jour"),
        listing.log_price_per_m2().alias("log_price"),
    )
    return fit_day_effects(observations, "code_insee", "date_jour", "log_price").select(
        "date_jour",
        col("n_rows").alias("nb_annonces"),
        (100 * exp("effect")).alias("price_index"),
    )


@query
def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly market statistics at commune, department and national level."""
    return weekly_rollup(*read_tables(spark, data_dir, "listings", "dim_location"))


@query
def market_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's gap-filled seven-day mean price and week-over-week ratio."""
    return rolling_seven_day_prices(read_table(spark, data_dir, "listings"))


@query
def energy_class_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price per square metre by department and energy class, with the share of F and G."""
    return prices_by_energy_class(
        *read_tables(spark, data_dir, "listings", "dim_location")
    )


@query
def description_word_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the local price premium or discount associated with frequent description words."""
    return word_premiums(read_table(spark, data_dir, "listings"))


@query
def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily national price index, adjusted for changes in the mix of communes."""
    return price_index(read_table(spark, data_dir, "listings"))
