"""Exact ranks and quantiles without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from brickyield.operators.ordered import OrderedGroups, before, agg_over_group
from brickyield.sources.scratch import materialize


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and distinct value, scanning `df` once. Values must not be null.

    `n_equal` counts the key's rows with that value, `n_below` those with a smaller one and
    `n_total` all of them. Group the result by the keys to use the aggregates in this module.
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("n_equal")))
    ranked_df = OrderedGroups.measure(counts, keys, [value_col]).annotate(
        counts,
        n_below=before(F.sum, col("n_equal")),
        n_total=agg_over_group(F.sum, col("n_equal")),
    )
    return ranked_df.fillna({"n_below": 0})


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate to the smallest value whose cumulative row fraction is at least `probability`."""
    return _nth_smallest(value_col, ceil(col("n_total") * probability))


def median(value_col: str) -> Column:
    """Aggregate to the middle value, or the mean of the two middle values."""
    return (
        quantile(value_col, 0.5)
        + _nth_smallest(value_col, floor(col("n_total") / 2) + 1)
    ) / 2


def mean(value_col: str) -> Column:
    """Aggregate to the mean of the original rows, weighting each value by its count."""
    return F.sum(col(value_col) * col("n_equal")) / F.sum("n_equal")


def _nth_smallest(value_col: str, rank: Column) -> Column:
    return F.max(when(col("n_below") < rank, col(value_col)))
