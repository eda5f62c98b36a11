"""Size-balanced sharding that uses a k-d tree to co-locate rows with similar metadata.

Each node is split along its widest dimension at the byte-weighted median, or at the corresponding
quantile if its leaf count is odd. All nodes in a level are split together, and exact medians are
found by iterative histogram refinement, so building the tree neither sorts nor shuffles the rows.
The tree, with one entry per shard and level, is embedded in the query plan as a literal.

A row's key in each dimension is its coordinate followed by hashes of its group and its ID. The
hashes break ties, so a split can divide even a hot value shared by a third of all rows.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    get,
    greatest,
    lit,
    positive,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from brickyield.llm.numbering import add_row_numbers
from brickyield.operators.joins import lookup_join
from brickyield.sources.scratch import materialized

_COORDINATE_BITS = 16
_GROUP_BITS = 26
_IDENTITY_BITS = 20
_TIEBREAK_BITS = _GROUP_BITS + _IDENTITY_BITS
_KEY_UPPER_BOUND = 1 << _COORDINATE_BITS + _TIEBREAK_BITS
_BINS_PER_PASS = 4096
_MIN_BINS_PER_NODE = 16
_TREE_LEVEL_SCHEMA = (
    "array<struct<left: int, dimension: int, low: long, high: long, cut: long>>"
)


@dataclass
class _Split:
    """A node split: keys below `cut` go to node `left`, and the rest go to `left + 1`.

    While `cut` is unresolved, `low` and `high` bound the search range, and `wanted` is the number
    of bytes in that range that belong in the left child.
    """

    left: int
    dimension: int = 0
    low: int = 0
    high: int = 0
    wanted: int = 0
    cut: int | None = _KEY_UPPER_BOUND

    def narrow(self, bins: list[Row]) -> None:
        """Narrow the search range to the histogram bin where cumulative bytes reach `wanted`."""
        for bin_row in bins:
            if self.wanted <= bin_row.bytes:
                break
            self.wanted -= bin_row.bytes
        self.low, self.high = bin_row.low, bin_row.high
        if self.low == self.high:
            self.cut = self.low + (2 * self.wanted >= bin_row.bytes)


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    size_col: Column | str,
    id_col: str,
    *,
    target_bytes: int = 1 << 30,
    shard_count: int | None = None,
    group: Column | str | None = None,
) -> DataFrame:
    """Add or replace the zero-based `shard` and `slot` (position within the shard) columns.

    Each shard's size differs from the mean by at most roughly the size of the largest row. Some
    shards are empty if there are fewer rows than shards. Slots are contiguous and follow a
    deterministic pseudo-random order. The input is scanned several times.

    Args:
        dimensions: Metadata columns to cluster by. Numeric values are min-max scaled, with null
            and non-finite values first; other types are hashed.
        size_col: Row size in bytes. Null and negative sizes are treated as zero.
        id_col: The column that identifies a row. Exact duplicate rows get the same shard but
            different slots.
        target_bytes: Maximum average shard size. Nodes are split until it is met.
        shard_count: Explicit number of shards. Overrides `target_bytes`.
        group: Rows with the same value are co-located, using the first row's metadata. A group
            is split only if it is larger than the largest row and contains a split point.
    """
    points = _to_points(df, dimensions, size_col, id_col, group)
    with materialized(points.select("keys", "bytes")) as weighted_keys:
        if shard_count is None:
            total_bytes = weighted_keys.agg(F.sum("bytes")).first()[0] or 1
            shard_count = -(-total_bytes // target_bytes)
        levels = _build_kd_tree(weighted_keys, len(dimensions), shard_count)

    points = points.withColumn("node", lit(0))
    for splits in levels:
        points = _assign_child_nodes(points, splits)
    sharded = points.select(col("row").withField("shard", col("node")).alias("row"))
    numbered = add_row_numbers(sharded.select("row.*"), "shard", [id_col])
    row_with_slot = col("row").withField("slot", col("number"))
    return numbered.select(row_with_slot.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard to a new directory, with rows sorted by slot."""
    sorted_df = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _to_points(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    size_col: Column | str,
    id_col: str,
    group: Column | str | None,
) -> DataFrame:
    """Return each row as a `row` struct with its size in `bytes` and per-dimension `keys`."""
    points = df.select(
        struct("*").alias("row"),
        greatest(size_col, lit(0)).cast("long").alias("bytes"),
        array(*_scale_dimensions(df, dimensions)).alias("coordinates"),
        xxhash64(id_col if group is None else group).alias("group"),
    )
    id_hash = _leading_bits(xxhash64("group", col("row")[id_col]), _IDENTITY_BITS)
    if group is not None:
        first_row = F.min(struct(col("row")[id_col], "coordinates"))
        groups = points.groupBy("group").agg(
            first_row.coordinates.alias("coordinates"),
            F.sum("bytes").alias("group_bytes"),
        )
        max_row_bytes = points.agg(F.max("bytes")).first()[0] or 0
        points = lookup_join(points.drop("coordinates"), groups, ["group"])
        id_hash = when(col("group_bytes") > max_row_bytes, id_hash).otherwise(0)

    tiebreak = (
        shiftleft(_leading_bits(col("group"), _GROUP_BITS), _IDENTITY_BITS) + id_hash
    )
    keys = (
        shiftleft(col("coordinates")[i], _TIEBREAK_BITS) + tiebreak
        for i in range(len(dimensions))
    )
    return points.select("row", "bytes", array(*keys).alias("keys"))


def _scale_dimensions(
    df: DataFrame, dimensions: Sequence[Column | str]
) -> list[Column]:
    """Scale the dimensions to a common integer range so that their widths are comparable."""
    coordinates = []
    for dimension, field in zip(dimensions, df.select(*dimensions).schema):
        if isinstance(field.dataType, NumericType):
            value = positive(dimension).cast("double")
            finite = when(F.abs(value) < float("inf"), value)
            low, high = df.agg(F.min(finite), F.max(finite)).first()
            normalized = try_divide(
                finite - lit(low), lit(high).cast("double") - lit(low)
            )
            scaled = (normalized * ((1 << _COORDINATE_BITS) - 1)).try_cast("long")
            coordinates.append(coalesce(scaled, lit(0)))
        else:
            coordinates.append(_leading_bits(xxhash64(dimension), _COORDINATE_BITS))
    return coordinates


def _leading_bits(hash_col: Column, bit_count: int) -> Column:
    return shiftrightunsigned(hash_col, 64 - bit_count)


def _build_kd_tree(
    points: DataFrame, dimension_count: int, shard_count: int
) -> list[list[_Split]]:
    """Return the splits for each tree level. Leaf nodes carry over to the next level unsplit."""
    points = points.withColumn("node", lit(0))
    levels, leaf_counts = [], [shard_count]
    while len(leaf_counts) < shard_count:
        boxes = _compute_bounding_boxes(points, dimension_count)
        splits, next_counts = [], []
        for node, n_leaves in enumerate(leaf_counts):
            if n_leaves > 1 and node in boxes:
                splits.append(
                    _split_widest_dimension(boxes[node], n_leaves, len(next_counts))
                )
            else:
                splits.append(_Split(len(next_counts)))
            next_counts += (
                [n_leaves // 2, n_leaves - n_leaves // 2] if n_leaves > 1 else [1]
            )
        _find_split_points(points, splits)
        levels.append(splits)
        points = _assign_child_nodes(points, splits)
        leaf_counts = next_counts
    return levels


def _compute_bounding_boxes(points: DataFrame, dimension_count: int) -> dict[int, Row]:
    keys = [col("keys")[dimension] for dimension in range(dimension_count)]
    boxes = points.groupBy("node").agg(
        F.sum("bytes").alias("bytes"),
        array(*map(F.min, keys)).alias("lows"),
        array(*map(F.max, keys)).alias("highs"),
    )
    return {box.node: box for box in boxes.collect()}


def _split_widest_dimension(box: Row, n_leaves: int, left_child: int) -> _Split:
    widths = [
        (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
        for low, high in zip(box.lows, box.highs)
    ]
    widest = widths.index(max(widths))
    left_bytes = box.bytes * (n_leaves // 2) // n_leaves
    return _Split(
        left_child, widest, box.lows[widest], box.highs[widest], left_bytes, cut=None
    )


def _find_split_points(points: DataFrame, splits: list[_Split]) -> None:
    """Resolve all pending split points in place. Each pass shrinks a range by at least 16x."""
    while pending_count := sum(split.cut is None for split in splits):
        bin_count = max(_BINS_PER_PASS // pending_count, _MIN_BINS_PER_NODE)
        bin_index = expr(
            f"(key - split.low) div ((split.high - split.low) div {bin_count} + 1)"
        )
        histograms = (
            _with_split_key(points, splits)
            .filter("split.cut IS NULL AND key BETWEEN split.low AND split.high")
            .groupBy("node", bin_index)
            .agg(
                F.sum("bytes").alias("bytes"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
        )
        for node, bins in groupby(
            sorted(histograms.collect()), key=lambda row: row.node
        ):
            splits[node].narrow(list(bins))


def _with_split_key(points: DataFrame, splits: list[_Split]) -> DataFrame:
    """Add the `split` of each point's node and the point's `key` in the split dimension."""
    level = from_json(
        lit(json.dumps([asdict(split) for split in splits])), _TREE_LEVEL_SCHEMA
    )
    # Use a generator because a projection would be inlined into the filters of all later levels.
    with_split = points.withColumn(
        "split", explode_outer(F.slice(level, col("node") + 1, 1))
    )
    return with_split.withColumn("key", get("keys", col("split.dimension")))


def _assign_child_nodes(points: DataFrame, splits: list[_Split]) -> DataFrame:
    child = col("split.left") + (col("key") >= col("split.cut")).cast("int")
    return (
        _with_split_key(points, splits).withColumn("node", child).drop("split", "key")
    )
