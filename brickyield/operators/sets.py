"""Helpers for unions, period filters and job metrics."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates; missing columns are null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_period_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate matching exactly the days or hours that occur in a column of `rows`.

    The number of distinct periods is bounded by the time span, so they are safe to collect.
    Inlining them as literals lets Parquet scans skip all other periods.
    """
    sql_type = rows.schema[column].dataType.simpleString()
    periods = rows.select(column).dropna().distinct().select(col(column).cast("string"))
    literals = ", ".join(f"{sql_type} '{period}'" for (period,) in periods.collect())
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def sum_metrics(rows: DataFrame, **metrics: Column) -> dict[str, int]:
    """Sum several boolean or count expressions over all rows in one pass."""
    totals = (
        F.sum(metric.cast("long")).alias(name) for name, metric in metrics.items()
    )
    return {
        name: total or 0 for name, total in rows.agg(*totals).first().asDict().items()
    }
