"""Anomaly scoring for listings.

Each signal measures one aspect of a listing, such as its price relative to its commune. A
histogram of each signal is built from the valid listings, and a listing's score combines the
rarity of its bins, following the histogram-based outlier score of Goldstein and Dengel (2012).
The method is unsupervised, and the largest term explains the score.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    length,
    lit,
    log,
    log1p,
    lower,
    percentile_approx,
    regexp_extract_all,
    rint,
    sqrt,
    struct,
    transform,
    trim,
    when,
)

from brickyield.functions.listing import description_words, is_valid, log_price_per_m2
from brickyield.functions.numbers import clamp, is_finite
from brickyield.models.price import MarketLevels, commune_features
from brickyield.operators.joins import lookup_join
from brickyield.registry import query
from brickyield.selections import valid_listings
from brickyield.sources.scratch import materialize, materialized
from brickyield.sources.tables import repartition_to_cores, read_tables

ANOMALY_FRACTION = 0.01

_MAX_ABS_BIN = 30
# A wrong price misleads an investor more than any other equally rare anomaly.
_WEIGHTS = {"price_for_commune": 2.0}
_MIN_WORD_LENGTH = 4
_MIN_WORD_SHARE = 0.005
_SURFACE_PATTERN = r"([0-9]+)(?:[.,][0-9]+)?\h*m[²2]"
_OUTPUT_COLUMNS = ("seq", "id", "code_insee", "surface", "nb_pieces", "price")


def anomaly_scores(
    listings: DataFrame,
    locations: DataFrame,
    anomaly_fraction: float = ANOMALY_FRACTION,
) -> DataFrame:
    """Compute an anomaly score for every listing, including invalid ones.

    `anomaly_score` is the L2 norm of the per-signal rarity scores, so one extreme signal
    outweighs many mild ones. It is 0 for a fully typical listing, and missing fields contribute
    0. `main_signal` names the largest contributor. `is_suspect` flags approximately the top
    `anomaly_fraction` of valid listings by score. Invalid listings, identified by `is_valid`,
    are not flagged because the quality rules already reject them.
    """
    levels = MarketLevels.fit(valid_listings(listings), commune_features(locations))
    official_names = locations.select("code_insee", col("ville").alias("official_name"))
    with_rare_share = repartition_to_cores(listings).join(
        _rare_word_shares(listings), "seq", "left"
    )
    enriched = levels.attach(with_rare_share).join(official_names, "code_insee", "left")
    signals = _binned_signals()
    output_cols = [*_OUTPUT_COLUMNS, "is_valid"]
    binned = enriched.withColumns({**signals, "is_valid": is_valid()}).select(
        *output_cols, *signals
    )
    binned = materialize(binned)
    valid = binned.filter("is_valid")

    rarities = _rarity_scores(valid, list(signals))
    score = sqrt(sum(rarity**2 for rarity in rarities.values()))
    signal_structs = (
        struct(rarity, lit(name).alias("signal")) for name, rarity in rarities.items()
    )
    (threshold,) = valid.agg(percentile_approx(score, 1 - anomaly_fraction)).first()
    return binned.select(
        *output_cols,
        score.alias("anomaly_score"),
        when(score > 0, greatest(*signal_structs)["signal"]).alias("main_signal"),
        (col("is_valid") & (score > lit(threshold))).alias("is_suspect"),
    )


def _binned_signals() -> dict[str, Column]:
    def abs_log_ratio(stated_surface: Column) -> Column:
        return F.abs(log(stated_surface.try_cast("double")) - log("surface"))

    stated_surfaces = regexp_extract_all("description", lit(_SURFACE_PATTERN))
    has_name_mismatch = lower(trim("ville")) != lower("official_name")
    return {
        "price_for_commune": _bin(log_price_per_m2() - col("level"), 0.25),
        "size": _bin(log("surface"), 0.5),
        "surface_per_room": _bin(log("surface") - log("nb_pieces"), 0.35),
        "surface_in_text": _bin(
            array_min(transform(stated_surfaces, abs_log_ratio)), 0.25
        ),
        "commune_name": _bin(has_name_mismatch.cast("double"), 1.0),
        "text_length": _bin(log1p(length("description")), 0.5),
        "wording": _bin(col("rare_share"), 0.2),
    }


def _bin(value: Column, width: float) -> Column:
    bin_index = clamp(rint(value / width), -_MAX_ABS_BIN, _MAX_ABS_BIN)
    return when(is_finite(value), bin_index).cast("int")


def _rare_word_shares(listings: DataFrame) -> DataFrame:
    """Return `rare_share` per `seq` with words: the fraction that are rare in valid listings."""
    words = description_words(_MIN_WORD_LENGTH).alias("words")
    tokenized = repartition_to_cores(listings).select(
        "seq", is_valid().alias("is_valid"), words
    )
    with materialized(tokenized) as documents:
        occurrences = documents.withColumn("word", explode("words"))
        word_counts = occurrences.filter("is_valid").groupBy("word").count()
        common_words = word_counts.filter(
            col("count") >= _MIN_WORD_SHARE * word_counts.agg(F.max("count")).scalar()
        )
        rare_share = avg(isnull("count").cast("int")).alias("rare_share")
        return materialize(
            lookup_join(occurrences, common_words, ["word"])
            .groupBy("seq")
            .agg(rare_share)
        )


def _rarity_scores(binned: DataFrame, signals: list[str]) -> dict[str, Column]:
    """Return, per signal, the weighted log ratio of the largest bin count to the row's bin count.

    A signal has at most 61 bins, so its histogram is small enough to inline as a literal.
    """
    counts = (
        binned.unpivot([], signals, "signal", "bin")
        .dropna()
        .groupBy("signal", "bin")
        .count()
    )
    histograms = {name: [1] * (2 * _MAX_ABS_BIN + 1) for name in signals}
    for signal, bin_index, count in counts.collect():
        histograms[signal][bin_index + _MAX_ABS_BIN] = count

    def compute_rarity(name: str, histogram: list[int]) -> Column:
        bin_count = get(lit(histogram), col(name) + _MAX_ABS_BIN)
        return _WEIGHTS.get(name, 1.0) * coalesce(
            log(max(histogram) / bin_count), lit(0.0)
        )

    return {
        name: compute_rarity(name, histogram) for name, histogram in histograms.items()
    }


@query
def suspicious_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listing for unusual combinations of price, size, rooms, location and text."""
    return anomaly_scores(*read_tables(spark, data_dir, "listings", "dim_location"))
