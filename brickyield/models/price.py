"""Asking price model.

Log price per square metre is modelled as a commune level plus a property premium. Communes with
few listings are shrunk towards their department's level, and departments towards the national
level. The premium is a ridge regression on the listing's words and attributes.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    lit,
    percentile_approx,
)

from brickyield.functions.listing import energy_class, log_price_per_m2
from brickyield.functions.numbers import clamp
from brickyield.models import features
from brickyield.registry import query
from brickyield.schemas import HAZARDS
from brickyield.selections import valid_listings
from brickyield.sources.scratch import materialize, materialized
from brickyield.sources.tables import repartition_to_cores, read_tables

log = logging.getLogger(__name__)

FALLBACK_PRICE_PER_M2 = 3000.0

_PRIOR_WEIGHT = 1.0
_MAX_LOG_DISTANCE_FROM_MEDIAN = 1.6
_MAX_LOG_PREMIUM = 0.6
# The penalty does not scale with the number of listings, so rare words still contribute.
_RIDGE_PENALTY = 1.0


def commune_features(locations: DataFrame, risks: DataFrame | None = None) -> DataFrame:
    """Return each commune's department, with its market tightness and risks as `traits` tokens."""
    feature_cols = ["zone_tendu"]
    if risks is not None:
        locations, feature_cols = (
            locations.join(risks, "code_insee", "full"),
            feature_cols + HAZARDS.names,
        )
    tokens = features.attribute_tokens(**{name: col(name) for name in feature_cols})
    return locations.select("code_insee", "departement", tokens.alias("traits"))


@dataclass(frozen=True)
class MarketLevels:
    """Typical log price per square metre, per commune and nationally.

    Attributes:
        communes: The `level` and `traits` of each `code_insee`.
        national: The median over all listings, used as the fallback for unknown communes.
        n_listings: The number of training listings.
    """

    communes: DataFrame
    national: float
    n_listings: int

    @classmethod
    def fit(cls, listings: DataFrame, communes: DataFrame) -> "MarketLevels":
        """Fit on valid listings, clipping outlier prices to limit their influence."""
        log_price = log_price_per_m2()
        max_deviation = _MAX_LOG_DISTANCE_FROM_MEDIAN
        # Rounding keeps the approximate median from depending on the input partitioning.
        rounded_median = F.round(percentile_approx(log_price, 0.5), 2)
        count, median = listings.agg(F.count("*"), rounded_median).first()
        national = median if count else math.log(FALLBACK_PRICE_PER_M2)
        clipped_log_price = clamp(
            log_price, national - max_deviation, national + max_deviation
        )
        commune_stats = (
            listings.dropna(subset="code_insee")
            .groupBy("code_insee")
            .agg(F.count("*").alias("n"), F.sum(clipped_log_price).alias("total"))
            .join(communes, "code_insee", "full")
            .fillna(0)
        )
        department_priors = commune_stats.groupBy("departement").agg(
            _smoothed_mean(F.sum("total"), F.sum("n"), lit(national)).alias("prior")
        )
        level = _smoothed_mean(col("total"), col("n"), coalesce("prior", lit(national)))
        levels = commune_stats.join(
            department_priors, "departement", "left"
        ).withColumn("level", level)
        return cls(
            materialize(levels.select("code_insee", "level", "traits")), national, count
        )

    def attach(self, listings: DataFrame) -> DataFrame:
        """Add the `level` and the `traits` of each listing's commune."""
        return listings.join(self.communes, "code_insee", "left").fillna(
            {"level": self.national}
        )


@dataclass(frozen=True)
class PriceModel:
    """Market levels, and the regression that predicts a property's `premium` over them."""

    levels: MarketLevels
    regression: PipelineModel

    @classmethod
    def fit(cls, listings: DataFrame, communes: DataFrame) -> "PriceModel":
        """Fit on valid listings and the output of `commune_features`."""
        levels = MarketLevels.fit(listings, communes)
        if not levels.n_listings:
            zero_premium = SQLTransformer(
                statement="SELECT *, 0D AS premium FROM __THIS__"
            )
            return cls(levels, PipelineModel([zero_premium]))

        premium = clamp(
            log_price_per_m2() - col("level"), -_MAX_LOG_PREMIUM, _MAX_LOG_PREMIUM
        )
        examples = levels.attach(repartition_to_cores(listings)).select(
            _feature_tokens(), premium.alias("label")
        )
        # Spark solves the normal equations for small feature counts and uses L-BFGS otherwise.
        ridge = LinearRegression(
            predictionCol="premium",
            regParam=_RIDGE_PENALTY / levels.n_listings,
            standardization=False,
        )
        with materialized(examples) as train_df:
            return cls(
                levels,
                Pipeline(stages=[features.token_vectorizer(), ridge]).fit(train_df),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by `save`."""
        national, n_listings = spark.read.parquet(f"{path}/national").first()
        levels = MarketLevels(
            spark.read.parquet(f"{path}/communes"), national, n_listings
        )
        return cls(levels, PipelineModel.load(f"{path}/regression"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        levels = self.levels
        national = levels.communes.sparkSession.range(1, numPartitions=1).select(
            lit(levels.national).alias("level"),
            lit(levels.n_listings).alias("n_listings"),
        )
        national.write.parquet(f"{path}/national")
        levels.communes.write.parquet(f"{path}/communes")
        self.regression.save(f"{path}/regression")

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_price` to valid listings without using their actual prices."""
        scored = self.regression.transform(
            self.levels.attach(listings).select("*", _feature_tokens())
        )
        predicted_price = col("surface") * exp(col("level") + col("premium"))
        return scored.select(
            *listings.columns, predicted_price.alias("predicted_price")
        )


def predict_later_prices(
    listings: DataFrame,
    communes: DataFrame,
    holdout_start: date = features.HOLDOUT_START,
) -> tuple[DataFrame, dict[str, float | None]]:
    """Train on valid listings before `holdout_start` and predict those on or after it.

    Returns:
        `seq`, `price` and `predicted_price`, and the median relative errors of the model and of
        a baseline that uses only the national median price per square metre.
    """
    valid = valid_listings(listings)
    is_training = features.is_collected_before(holdout_start)
    model = PriceModel.fit(valid.filter(is_training), communes)
    scored_holdout = model.predict(repartition_to_cores(valid.filter(~is_training)))
    predictions = materialize(
        scored_holdout.select("seq", "surface", "price", "predicted_price")
    )
    prediction_cols = {
        "model": col("predicted_price"),
        "baseline": col("surface") * math.exp(model.levels.national),
    }
    errors = (
        percentile_approx(F.abs(pred / col("price") - 1), 0.5).alias(name)
        for name, pred in prediction_cols.items()
    )
    return predictions.drop("surface"), predictions.agg(*errors).first().asDict()


def _smoothed_mean(total: Column, count: Column, prior: Column) -> Column:
    return (total + _PRIOR_WEIGHT * prior) / (count + _PRIOR_WEIGHT)


def _feature_tokens() -> Column:
    commune_tokens = coalesce("traits", array())
    return concat(features.listing_tokens(energy=energy_class()), commune_tokens).alias(
        "tokens"
    )


@query
def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier listings and predict asking prices for the holdout period."""
    table_names = ("listings", "dim_location", "ref_georisques")
    listings, locations, risks = read_tables(spark, data_dir, *table_names)
    predictions, errors = predict_later_prices(
        listings, commune_features(locations, risks)
    )
    log.info("Median relative error on held-out prices: %s", errors)
    return predictions
