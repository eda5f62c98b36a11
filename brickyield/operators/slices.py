"""Splitting a DataFrame into contiguous slices by sort order."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from brickyield.operators.ordered import OrderedGroups, before


def split_by_range(df: DataFrame, column: str, num_splits: int = 3) -> list[DataFrame]:
    """Split a DataFrame into contiguous ranges of similar size on a non-null numeric column."""
    boundaries = df.approxQuantile(
        column, [i / num_splits for i in range(1, num_splits)], 0.01
    )
    splits, remaining_df = [], df
    for boundary in map(int, boundaries):
        splits.append(remaining_df.filter(df[column] <= boundary))
        remaining_df = df.filter(df[column] > boundary)
    return [*splits, remaining_df]


def with_slice_number(
    df: DataFrame, order_by: Sequence[str], slice_size: int
) -> DataFrame:
    """Add `slice_no`: 0 for the first `slice_size` rows, 1 for the next, and so on.

    The first `order_by` column must be numeric and nearly unique; the others are tie-breakers.
    """
    groups = OrderedGroups.measure(df, [], order_by[:1])
    ranked_df = replace(groups, order=[col(name) for name in order_by]).annotate(
        df, slice_no=before(F.sum, lit(1))
    )
    return ranked_df.withColumn(
        "slice_no", expr(f"coalesce(slice_no, 0) div {slice_size}")
    )
