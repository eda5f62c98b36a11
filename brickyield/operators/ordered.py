"""Skew-resistant window aggregates over groups of any size.

A plain window sends each key to one task. Here a sketch first detects the hot keys, and their
rows are range-partitioned into blocks by the group's sort order. Each block receives up to two
summary rows, one aggregating the preceding blocks and one the following blocks. An ordinary
window over the block then gives the same result as a window over the whole group.

Other keys are not split, and every row is shuffled once. The sketch only affects the
partitioning; results never depend on it.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

_MIN_BLOCKS = 32
_MAX_BLOCKS = 4096
_SKETCH_ENTRIES_PER_BLOCK = 16
_SKETCHES_PER_MERGE = 64

AggregateFunction = Callable[[Column], Column]


class WindowFrame(Enum):
    """The rows of a group to aggregate, relative to the current row."""

    BEFORE = auto()
    AFTER = auto()
    OVERALL = auto()

    def window(self, keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
        """Build the window specification for this frame."""
        group_window = Window.partitionBy(*keys)
        if self is WindowFrame.OVERALL:
            return group_window
        if self is WindowFrame.AFTER:
            # Spark evaluates a growing frame in linear time but a shrinking one in quadratic.
            order_by = [column.desc() for column in order_by]
        return group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` over the frame `scope`. `fold` is `F.sum`, `F.min` or `F.max`."""

    scope: WindowFrame
    fold: AggregateFunction
    value: Column


def before(agg_func: AggregateFunction, value: Column) -> WindowAggregate:
    """Aggregate over the group's preceding rows; null for the first row."""
    return WindowAggregate(WindowFrame.BEFORE, agg_func, value)


def agg_following(agg_func: AggregateFunction, value: Column) -> WindowAggregate:
    """Aggregate over the group's following rows; null for the last row."""
    return WindowAggregate(WindowFrame.AFTER, agg_func, value)


def agg_over_group(agg_func: AggregateFunction, value: Column) -> WindowAggregate:
    """Aggregate over all rows of the group."""
    return WindowAggregate(WindowFrame.OVERALL, agg_func, value)


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows in ascending order, with a scheme for splitting hot keys into blocks.

    Attributes:
        keys: Grouping columns; if empty, the whole DataFrame is one group.
        order: Expressions that sort the rows of a group.
        is_hot: Whether a row's group is split into blocks. Depends on the keys only.
        block: A row's block within a split group. Non-decreasing along `order`.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    is_hot: Column
    block: Column

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Find hot keys and block boundaries in one pass over the key and sort columns.

        The last `order_by` column must be numeric; it is bucketed by quantile. Earlier ones are
        used as is and should have low cardinality, such as a run timestamp. The result can be
        reused for any subset or per-key reduction of `df`.
        """
        order_by = [
            col(column) if isinstance(column, str) else column for column in order_by
        ]
        *leading_cols, range_col = order_by
        range_col = range_col.cast("double")
        key_hash = xxhash64(lit(0), *keys)
        hot_hashes, boundaries = _sketch_distribution(
            df.select(key_hash.alias("key"), range_col.alias("position"))
        )
        return cls(
            keys,
            order_by,
            key_hash.isin(hot_hashes),
            struct(*leading_cols, _bisect(boundaries, range_col)),
        )

    def annotate(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column for each named aggregate. The rows of hot keys are computed twice."""
        input_cols = {name: agg.value for name, agg in aggregates.items()}
        helper_cols = {"_block": when(self.is_hot, self.block), "_side": lit(0)}
        blocked_df = df.withColumns({**input_cols, **helper_cols})
        summary_df = self._stand_ins(blocked_df.filter(self.is_hot), aggregates)

        partition_keys = [*self.keys, "_block"]
        order_by = [col("_side"), *self.order]
        result_cols = {
            name: agg.fold(col(name)).over(agg.scope.window(partition_keys, order_by))
            for name, agg in aggregates.items()
        }
        return (
            blocked_df.unionByName(summary_df, allowMissingColumns=True)
            .withColumns(result_cols)
            .filter(col("_side") == 0)
            .drop(*helper_cols)
        )

    def _stand_ins(
        self, hot_df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Build summary rows that sort around each block and aggregate the group's other blocks."""
        agg_exprs = {name: agg.fold(col(name)) for name, agg in aggregates.items()}
        blocks = hot_df.groupBy(*self.keys, "_block").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )

        def build_summary(side: int, frame: WindowFrame) -> Column:
            window = frame.window(self.keys, [col("_block")])
            summary_cols = (
                expr.over(window).alias(name) for name, expr in agg_exprs.items()
            )
            return struct(lit(side).alias("_side"), *summary_cols)

        summaries = [build_summary(-1, WindowFrame.BEFORE)]
        if any(agg.scope is not WindowFrame.BEFORE for agg in aggregates.values()):
            summaries.append(build_summary(1, WindowFrame.AFTER))
        summary_df = blocks.withColumn("_sides", array(*summaries))
        return summary_df.select(*self.keys, "_block", inline("_sides"))


def _sketch_distribution(df: DataFrame) -> tuple[list[int], list[float]]:
    """Estimate the keys larger than a block and the quantiles of `position`; at most 4096 of each.

    No task merges more than 64 sketches, and at most 64 results are combined on the driver.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(max(num_partitions, _MIN_BLOCKS), _MAX_BLOCKS)
    sketch_size = num_blocks * _SKETCH_ENTRIES_PER_BLOCK
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_blocks!r}D' for i in range(1, num_blocks))})"
    )
    sketches = (
        df.coalesce(_MAX_BLOCKS)
        .withColumn("merger", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("merger")
        .agg(
            F.count("*"),
            F.expr(f"approx_top_k(key, {2 * num_blocks}, {sketch_size})"),
            percentile_approx("position", probabilities, sketch_size),
        )
    )
    total_rows, key_counts, weights = 0, Counter(), Counter()
    for _, count, top_keys, quantiles in sketches.collect():
        total_rows += count
        key_counts.update(dict(top_keys))
        for position in quantiles or []:
            weights[position] += count
    hot_keys = [
        key for key, count in key_counts.items() if count * num_blocks > total_rows
    ]
    return hot_keys, _weighted_quantiles(weights, num_blocks)


def _weighted_quantiles(weights: Counter, num_blocks: int) -> list[float]:
    if len(weights) < num_blocks:
        return sorted(weights)
    probabilities = np.arange(1, num_blocks) / num_blocks
    boundaries = np.quantile(
        list(weights),
        probabilities,
        method="inverted_cdf",
        weights=list(weights.values()),
    )
    return np.unique(boundaries).tolist()


def _bisect(boundaries: list[float], value: Column) -> Column:
    """Count the sorted `boundaries` at or below `value` by binary search; 0 for null."""
    boundary_array = lit(boundaries).cast("array<double>")
    strides = lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
