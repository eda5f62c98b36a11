"""Tests that models outperform their baselines on holdout data without data leakage."""

import math
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from brickyield.functions.listing import is_valid
from brickyield.models import anomalies, energy, features, forecast, price, segments
from brickyield.sources.tables import read_table
from tests.builders import COMMUNE, at, listing, collect_sorted

pytestmark = pytest.mark.whole_data

MINIMAL_LISTING = {
    "seq": -1,
    "run_ts": at(0),
    "surface": 40,
    "price": 1e5,
    "code_insee": "unseen",
}


@pytest.fixture(scope="module")
def listings(spark, data_dir, tables):
    return read_table(spark, data_dir, "listings").union(
        tables("listings", MINIMAL_LISTING)
    )


@pytest.fixture(scope="module")
def locations(spark, data_dir):
    return read_table(spark, data_dir, "dim_location")


def overwrite_holdout_values(listings, column, value):
    is_training = features.is_collected_before(features.HOLDOUT_START)
    return listings.withColumn(column, when(is_training, col(column)).otherwise(value))


def test_price_model(listings, locations):
    communes = price.commune_features(locations)
    predictions, errors = price.predict_later_prices(listings, communes)
    prices_by_seq = dict(collect_sorted(predictions, "seq", "predicted_price"))
    relative_errors = [
        abs(row.predicted_price / row.price - 1) for row in predictions.collect()
    ]
    assert errors["model"] == pytest.approx(np.median(relative_errors), rel=0.01)
    assert errors["model"] <= 0.5 * errors["baseline"]
    assert -1 in prices_by_seq
    assert all(0 < value < math.inf for value in prices_by_seq.values())

    masked_predictions, _ = price.predict_later_prices(
        overwrite_holdout_values(listings, "price", 1.0), communes
    )
    masked_prices_by_seq = dict(
        collect_sorted(masked_predictions, "seq", "predicted_price")
    )
    assert {seq: masked_prices_by_seq[seq] for seq in prices_by_seq} == pytest.approx(
        prices_by_seq
    )


def test_energy_model(listings):
    predictions, accuracy = energy.predict_energy_classes(listings)
    classes_by_seq = dict(collect_sorted(predictions, "seq", "predicted_class"))
    assert accuracy["model"] >= accuracy["baseline"] + 0.2
    assert -1 in classes_by_seq
    assert set(classes_by_seq.values()) <= set("ABCDEFG")

    masked_predictions, _ = energy.predict_energy_classes(
        overwrite_holdout_values(listings, "dpe", "A")
    )
    assert (
        dict(collect_sorted(masked_predictions, "seq", "predicted_class"))
        == classes_by_seq
    )


def test_energy_model_trains_on_subset_of_classes(tables):
    training_samples = [("g ", "vieux convecteurs")] * 3 + [("C", "pompe neuve")] * 2
    rows = [
        listing(1, run_ts=at(-999), dpe=dpe, description=text)
        for dpe, text in training_samples
    ]
    rows += [
        listing(2, description=text) for text in ("pompe neuve", "vieux convecteurs")
    ]
    predictions, _ = energy.predict_energy_classes(tables("listings", *rows))
    assert collect_sorted(predictions, "seq", "predicted_class") == [(6, "C"), (7, "G")]


def test_models_learn_rare_predictive_words_in_large_vocabulary(tables):
    common_words = [
        "".join(letters) for letters in product(ascii_lowercase[:18], repeat=3)
    ]
    training_samples = [
        (" ".join(common_words[n % 20 :: 20]), "CG"[n // 20 % 2], 2e5)
        for n in range(240)
    ]
    training_samples += [("pompe", "C", 3e5), ("convecteurs", "G", 1.4e5)] * 8
    rows = [
        listing(1, run_ts=at(-999), description=t, dpe=d, price=p)
        for t, d, p in training_samples
    ]
    listings = tables(
        "listings",
        *(listing(2, description=t) for t, *_ in training_samples[-2:]),
        *rows,
    )
    assert len(common_words) > 5000

    class_predictions, _ = energy.predict_energy_classes(listings)
    assert collect_sorted(class_predictions, "seq", "predicted_class") == [
        (1, "C"),
        (2, "G"),
    ]
    price_predictions, _ = price.predict_later_prices(
        listings, price.commune_features(tables("dim_location"))
    )
    prices_by_seq = dict(collect_sorted(price_predictions, "seq", "predicted_price"))
    assert prices_by_seq[1] > 2.25e5 and prices_by_seq[2] < 1.8e5


def test_segmentation_warns_on_low_explained_variance(tables, caplog):
    schema = ", ".join(f"{name} double" for name in segments.PROFILE_FEATURES)
    segments.with_segments(
        tables.of(schema, *product((0.0, 1.0), repeat=3)).coalesce(1), count=2
    )
    assert "% of the variance unexplained" in caplog.text


def test_segments_are_compact(spark, data_dir):
    communes = segments.commune_segments(spark, data_dir).toPandas()
    raw_features = communes[list(segments.PROFILE_FEATURES)]
    scaled = (raw_features - raw_features.mean()) / raw_features.std()
    centroids = scaled.groupby(communes["segment"]).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(scaled)), communes["segment"]]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * (scaled.to_numpy() ** 2).sum()


def test_identical_communes_share_one_segment(tables):
    rows = [listing(n, code_insee=code) for code in "ab" for n in range(5)] + [
        listing(9)
    ]
    communes = segments.with_segments(
        segments.commune_profiles(tables("listings", *rows))
    )
    assert collect_sorted(communes, "code_insee", "segment") == [("a", 0), ("b", 0)]


def test_forecast(listings, locations):
    counts = forecast.daily_counts(listings, locations)
    start = features.HOLDOUT_START
    backtest_df, errors = forecast.backtest(counts, start)
    assert errors["model"] <= 0.85 * errors["baseline"]

    forecast_df = forecast.forecast_week(counts.where(col("date_jour") < start), start)
    assert collect_sorted(forecast_df, "forecast_count") == pytest.approx(
        collect_sorted(backtest_df, "forecast_count")
    )


def test_weekly_seasonality_uses_full_history(tables):
    # The only Sunday observations are more than a year old.
    history = [("01", at(-24 * age).date(), 100) for age in range(1, 400) if age % 7]
    history += [("01", at(-24 * 7 * weeks).date(), 10) for weeks in (55, 56)]
    counts = tables.of("departement string, date_jour date, n long", *history)
    forecast_df = forecast.forecast_week(counts, at(0).date())
    forecast_counts = [
        count for _, count in collect_sorted(forecast_df, "date_jour", "forecast_count")
    ]
    assert forecast_counts == pytest.approx([10] + [100] * 6)


def test_injected_tenfold_prices_score_above_most_normal_listings(listings, locations):
    is_injected = is_valid() & (col("seq") % 211 == 0) & (col("price") <= 5e5)
    injected_seqs = collect_sorted(listings.where(is_injected), "seq")
    inflated_df = listings.withColumn(
        "price", col("price") * when(is_injected, 10).otherwise(1)
    )
    scores = (
        anomalies.anomaly_scores(inflated_df, locations).toPandas().set_index("seq")
    )

    normal_scores = scores[scores.is_valid].drop(injected_seqs).anomaly_score
    assert len(injected_seqs) >= 20
    assert (
        scores.anomaly_score[injected_seqs] > normal_scores.quantile(0.97)
    ).mean() >= 0.9
    assert not scores[~scores.is_valid].is_suspect.any()


def test_injected_anomalies_are_flagged_with_expected_main_signal(tables):
    def make_listing(number, **overrides):
        surface = 45 + number % 10
        text = f"Appartement calme de {surface} m², proche des écoles"
        defaults = {
            "surface": surface,
            "price": 4000.0 * surface,
            "ville": "Ici",
            "description": text,
        }
        return listing(number, **defaults | overrides)

    # All listings are synthetic, including the one that looks fraudulent.
    anomaly_cases = {
        "price_for_commune": {"price": 2e4},
        "surface_per_room": {"nb_pieces": 30},
        "commune_name": {"ville": "Ailleurs"},
        "surface_in_text": {
            "description": "Appartement calme de 450 m², proche des écoles"
        },
        "wording": {
            "description": "Virement urgent avant visite pour 45 m² splendides"
        },
    }
    rows = [
        make_listing(0, **overrides) for overrides in anomaly_cases.values()
    ] + list(map(make_listing, range(600)))
    locations = tables("dim_location", {"code_insee": COMMUNE, "ville": "Ici"})
    scores = anomalies.anomaly_scores(
        tables("listings", *rows, {"price": math.nan}), locations
    )

    flagged = collect_sorted(scores.where("is_suspect"), "seq", "main_signal")
    assert flagged == list(enumerate(anomaly_cases, start=1))
    assert (
        collect_sorted(scores.where("NOT is_valid"), "seq")
        == [scores.count()]
        == [len(rows) + 1]
    )
