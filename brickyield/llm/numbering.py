"""Consecutive row numbering within arbitrarily large groups."""

import json
from collections.abc import Sequence
from itertools import accumulate, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, shiftright, struct, xxhash64

_BUCKETS_PER_PARTITION = 8
_FRACTION_BITS = 32


def add_row_numbers(df: DataFrame, key_col: str, id_cols: Sequence[str]) -> DataFrame:
    """Number the rows in each `key_col` group from 0, ordered by a hash of `id_cols`.

    Keys must be small non-negative integers, such as lengths or shard ids. Each group is split
    into hash-range buckets (the `lane` column) in proportion to its size. Buckets are numbered
    independently and offset by the row count of the preceding ones, so no task holds a large
    group and the result does not depend on the partitioning. The input is scanned three times and
    shuffled once. Only bucket sizes are collected: at most one per key plus eight per shuffle
    partition.

    Returns each input row as a `row` struct, with its `key` and `number`.
    """
    keyed = df.select(
        struct("*").alias("row"),
        col(key_col).alias("key"),
        xxhash64(*id_cols).alias("position"),
    )
    bucket_counts = _bucket_counts_by_key(keyed)
    bucket_offsets = [0, *accumulate(bucket_counts)]
    hash_fraction = shiftright("position", 64 - _FRACTION_BITS) + (
        1 << _FRACTION_BITS - 1
    )
    bucket = _lookup_literal(bucket_offsets, "key") + shiftright(
        hash_fraction * _lookup_literal(bucket_counts, "key"), _FRACTION_BITS
    )
    bucketed = keyed.withColumn("lane", bucket)

    bucket_sizes = _sizes(bucketed, "lane")
    row_offsets = []
    for bucket_range in pairwise(bucket_offsets):
        row_offsets += [
            0,
            *accumulate(bucket_sizes.get(i, 0) for i in range(*bucket_range)),
        ][:-1]

    order_cols = ["position", *(col("row")[name] for name in id_cols)]
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("lane").orderBy(*order_cols)
    )
    row_number = _lookup_literal(row_offsets, "lane") + rank_in_bucket - 1
    return bucketed.select("row", "key", row_number.alias("number"))


def _bucket_counts_by_key(keyed: DataFrame) -> list[int]:
    """Return a bucket count for each key from 0 to the maximum, proportional to its row count."""
    num_partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = _sizes(keyed, "key")
    rows_per_bucket = sum(sizes.values()) / (_BUCKETS_PER_PARTITION * num_partitions)
    return [
        ceil(sizes.get(key, 0) / rows_per_bucket)
        for key in range(max(sizes, default=-1) + 1)
    ]


def _sizes(df: DataFrame, group_col: str) -> dict[int, int]:
    return dict(df.groupBy(group_col).count().collect())


def _lookup_literal(values: list[int], index_col: str) -> Column:
    """Index into `values` by `index_col`, embedding the list as one literal in the query plan."""
    return get(
        from_json(lit(json.dumps(values)), "array<long>"), col(index_col).cast("int")
    )
