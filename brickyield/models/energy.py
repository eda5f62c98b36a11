"""Prediction of a property's energy class from its listing."""

import logging
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, get, lit

from brickyield.functions.listing import energy_class
from brickyield.models import features
from brickyield.registry import query
from brickyield.selections import valid_listings
from brickyield.sources.scratch import materialize, materialized
from brickyield.sources.tables import repartition_to_cores, read_table

log = logging.getLogger(__name__)

FALLBACK_CLASS = "D"


def predict_energy_classes(
    listings: DataFrame, holdout_start: date = features.HOLDOUT_START
) -> tuple[DataFrame, dict[str, float | None]]:
    """Train on labelled valid listings before `holdout_start` and predict the other valid ones.

    Returns:
        `seq`, `known_class` and `predicted_class`, and the holdout accuracy of the model and
        of a baseline that always predicts the most frequent training class.
    """
    known_class = col("known_class")
    is_training = known_class.isNotNull() & features.is_collected_before(holdout_start)
    valid = repartition_to_cores(valid_listings(listings)).withColumn(
        "known_class", energy_class()
    )
    tokenized = valid.select(
        "seq", "run_ts", known_class, features.listing_tokens().alias("tokens")
    )
    with materialized(tokenized) as dataset:
        class_counts = (
            dataset.filter(is_training).groupBy(known_class).count().collect()
        )
        classes = [
            class_name
            for class_name, _ in sorted(class_counts, key=lambda row: (-row[1], row[0]))
        ]
        classified = _classify(
            dataset.filter(~is_training), dataset.filter(is_training), classes
        )
        predictions = materialize(
            classified.select("seq", known_class, "predicted_class")
        )

    prediction_cols = {
        "model": col("predicted_class"),
        "baseline": get(lit(classes), 0),
    }
    accuracies = (
        avg((pred == known_class).cast("int")).alias(name)
        for name, pred in prediction_cols.items()
    )
    return predictions, predictions.agg(*accuracies).first().asDict()


def _classify(df: DataFrame, train_df: DataFrame, classes: list[str]) -> DataFrame:
    """Add `predicted_class` using naive Bayes, which trains in one pass without caching."""
    if not classes:
        return df.withColumn("predicted_class", lit(FALLBACK_CLASS))
    label = array_position(lit(classes), col("known_class")) - 1
    pipeline = Pipeline(stages=[features.token_vectorizer(), NaiveBayes()])
    scored = pipeline.fit(train_df.withColumn("label", label)).transform(df)
    predicted_class = get(lit(classes), col("prediction").cast("int"))
    return scored.withColumn("predicted_class", predicted_class)


@query
def energy_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the energy class of holdout and unlabelled listings."""
    predictions, accuracy = predict_energy_classes(
        read_table(spark, data_dir, "listings")
    )
    log.info("Accuracy on held-out energy classes: %s", accuracy)
    return predictions
