"""Market segmentation of communes using k-means."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, stddev_pop

from brickyield.functions.listing import WORST_ENERGY_CLASSES, energy_class
from brickyield.operators.ranks import median, value_distribution
from brickyield.registry import query
from brickyield.selections import located_listings
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import read_table

log = logging.getLogger(__name__)

MIN_LISTINGS = 5
PROFILE_FEATURES = ("prix_m2_median", "surface_moyenne", "share_f_g")

_MAX_KMEANS_RUNS = 8
_TARGET_UNEXPLAINED_VARIANCE_RATIO = 0.48


def commune_profiles(listings: DataFrame) -> DataFrame:
    """Compute median price, mean surface and F/G-rated share per commune with enough listings."""
    located = located_listings(listings)
    is_energy_inefficient = energy_class().isin(*WORST_ENERGY_CLASSES)
    means = located.groupBy("code_insee").agg(
        F.count("*").alias("nb_annonces"),
        avg("surface").alias("surface_moyenne"),
        (count_if(is_energy_inefficient) / F.count("*")).alias("share_f_g"),
    )
    prices = value_distribution(located, ["code_insee"], "prix_m2")
    medians = prices.groupBy("code_insee").agg(
        median("prix_m2").alias("prix_m2_median")
    )
    profiles = means.filter(col("nb_annonces") >= MIN_LISTINGS).join(
        medians, "code_insee"
    )
    return profiles.select("code_insee", "nb_annonces", *PROFILE_FEATURES)


def with_segments(profiles: DataFrame, count: int = 5) -> DataFrame:
    """Add each commune's `segment`, clustering on non-constant features scaled to unit variance.

    Logs the unexplained variance ratio, as a warning if it exceeds 48% after all k-means
    restarts.
    """
    profiles = materialize(profiles)
    n_communes, *stddevs = profiles.agg(
        F.count("*"), *map(stddev_pop, PROFILE_FEATURES)
    ).first()
    scaled_features = {
        f"scaled_{name}": col(name) / stddev
        for name, stddev in zip(PROFILE_FEATURES, stddevs)
        if stddev
    }
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    features_df = assembler.transform(profiles.withColumns(scaled_features))
    total_sum_of_squares = n_communes * len(scaled_features)
    model = _fit_best_kmeans(
        features_df, count, _TARGET_UNEXPLAINED_VARIANCE_RATIO * total_sum_of_squares
    )
    unexplained_ratio = model.summary.trainingCost / total_sum_of_squares
    log_level = (
        logging.INFO
        if unexplained_ratio <= _TARGET_UNEXPLAINED_VARIANCE_RATIO
        else logging.WARNING
    )
    log.log(
        log_level,
        "Segments leave %.0f%% of the variance unexplained",
        100 * unexplained_ratio,
    )
    return model.transform(features_df).select(*profiles.columns, "segment")


def _fit_best_kmeans(
    features_df: DataFrame, count: int, target_cost: float
) -> KMeansModel:
    """Return the lowest-cost k-means model over several seeds, to avoid poor local optima.

    Stops early once a run reaches `target_cost`.
    """
    models = []
    for seed in range(_MAX_KMEANS_RUNS):
        models.append(
            KMeans(k=count, seed=seed, tol=0.01, predictionCol="segment").fit(
                features_df
            )
        )
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


@query
def commune_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into five market segments by price, property size and energy performance."""
    return with_segments(commune_profiles(read_table(spark, data_dir, "listings")))
