"""Forecasting the daily number of listings per department.

Department-level daily counts are too noisy to show weekly seasonality, so the forecast is made
nationally and allocated to departments by their recent market share.
"""

import logging
from datetime import date, timedelta
from statistics import median

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
    try_divide,
)

from brickyield.functions.times import day_of
from brickyield.models.features import HOLDOUT_START
from brickyield.registry import query
from brickyield.selections import valid_listings, with_department
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import read_tables

log = logging.getLogger(__name__)

HALF_LIFE_DAYS = 28


def daily_counts(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Count valid listings (`n`) per known department and day."""
    located = with_department(valid_listings(listings), locations).dropna(
        subset="departement"
    )
    grouped = located.groupBy("departement", day_of(col("run_ts")).alias("date_jour"))
    return grouped.agg(F.count("*").alias("n"))


def forecast_week(counts: DataFrame, start_date: date) -> DataFrame:
    """Return seven days of `forecast_count` per department, using counts before `start_date`."""
    history = counts.withColumn("age", datediff(lit(start_date), "date_jour")).filter(
        "age > 0"
    )
    weight = col("n") * F.pow(0.5, col("age") / HALF_LIFE_DAYS)
    department_weights = history.groupBy("departement").agg(
        F.sum(weight).alias("weight")
    )
    market_share = try_divide("weight", history.agg(F.sum(weight)).scalar())

    forecast_dates = sequence(lit(start_date), lit(start_date + timedelta(days=6)))
    department_days = department_weights.withColumn(
        "date_jour", explode(forecast_dates)
    )
    volume = get(
        lit(_forecast_national_volumes(history)), datediff("date_jour", lit(start_date))
    )
    forecast = coalesce(market_share * volume, lit(0.0))
    return department_days.select(
        "departement", "date_jour", forecast.alias("forecast_count")
    )


def _forecast_national_volumes(history: DataFrame) -> list[float]:
    """Forecast the national count for each of the next seven days.

    Uses the weekly seasonal profile, scaled to last week's level if scaling gives a lower error
    when backtested on that week.
    """
    totals = dict(history.groupBy("age").agg(F.sum("n")).collect())
    train_totals = {age - 7: count for age, count in totals.items() if age > 7}

    def backtest_error(adjust_level: bool) -> float:
        forecast = dict(
            zip(range(7, 0, -1), _forecast_daily_totals(train_totals, adjust_level))
        )
        return sum(
            abs(forecast[age] - count) for age, count in totals.items() if age <= 7
        )

    return _forecast_daily_totals(totals, min((False, True), key=backtest_error))


def _forecast_daily_totals(totals: dict[int, int], adjust_level: bool) -> list[float]:
    """Forecast seven days from totals keyed by age in days. Medians are robust to outages."""
    if not totals:
        return [0.0] * 7
    totals_by_weekday = (
        {age: n for age, n in totals.items() if -age % 7 == day} for day in range(7)
    )
    seasonal_profile = [
        _recency_weighted_median(weekday_totals or totals)
        for weekday_totals in totals_by_weekday
    ]
    level = median(
        totals[age] / seasonal_profile[-age % 7] for age in sorted(totals)[:7]
    )
    return [count * (level if adjust_level else 1) for count in seasonal_profile]


def _recency_weighted_median(totals: dict[int, int]) -> float:
    """Return the interpolated weighted median count, with weights decaying exponentially by age."""
    counts, ages = np.array(sorted((count, age) for age, count in totals.items())).T
    weights = 0.5 ** ((ages - ages.min()) / HALF_LIFE_DAYS)
    return float(np.interp(weights.sum() / 2, weights.cumsum() - weights / 2, counts))


def backtest(
    counts: DataFrame, start_date: date
) -> tuple[DataFrame, dict[str, float | None]]:
    """Compare a week's forecast with the actual counts and a previous-week baseline.

    Returns:
        The comparison, and the total absolute errors of the model and the baseline.
    """
    join_keys = ["departement", "date_jour"]
    previous_week = counts.withColumn("date_jour", date_add("date_jour", 7))
    comparison = materialize(
        forecast_week(counts, start_date)
        .join(counts.withColumnRenamed("n", "actual_count"), join_keys, "left")
        .join(previous_week.withColumnRenamed("n", "baseline_count"), join_keys, "left")
        .select(*join_keys, "actual_count", "baseline_count", "forecast_count")
        .fillna(0)
    )
    errors = (
        F.sum(F.abs(col(prediction_col) - col("actual_count"))).alias(name)
        for name, prediction_col in (
            ("model", "forecast_count"),
            ("baseline", "baseline_count"),
        )
    )
    return comparison, comparison.agg(*errors).first().asDict()


@query
def market_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of daily listing counts per department from the preceding weeks."""
    counts = materialize(
        daily_counts(*read_tables(spark, data_dir, "listings", "dim_location"))
    )
    comparison, errors = backtest(counts, HOLDOUT_START)
    log.info("Total absolute error on the held-out week: %s", errors)
    return comparison
