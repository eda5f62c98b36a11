"""Tests for k-d tree sharding: size balance, data locality and contiguous slots."""

import math
import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from brickyield.llm import queries
from brickyield.llm.sharding import assign_shards, write_shards
from tests.builders import collect_sorted

ROW_SCHEMA = "id long, x double, y string, weight long"


def shard_sizes(rows: list, size_col: str) -> dict[int, int]:
    """Assert that slots are contiguous, and return each shard's size in bytes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row[size_col] or 0 for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_grid_is_sharded_into_quadrants_and_written_in_slot_order(spark, tmp_path):
    grid_df = spark.range(400).selectExpr(
        "id", "id % 20 AS x", "id div 20 * 1000 AS y", "10 AS size"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], "size", "id", target_bytes=1000)
    quadrants_df = sharded_df.selectExpr(
        "shard", "x div 10 AS column", "y div 10000 AS line"
    ).distinct()
    assert sorted(quadrants_df.collect()) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 1, 0),
        (3, 1, 1),
    ]

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = tmp_path.glob("shards/shard=*/*.parquet")
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(100))
    ] * 4


def test_hot_keys_are_split_and_shard_sizes_are_within_one_row_of_mean(
    tables, cluttered
):
    rng = random.Random(1)
    random_rows = [
        (rng.random(), rng.choice("abcd"), rng.randint(1, 99)) for _ in range(2000)
    ]
    rows = [(n, *row) for n, row in enumerate(random_rows + [(0.5, "hot", 50)] * 2000)]
    df = cluttered(tables.of(ROW_SCHEMA, *rows))
    sharded_rows = assign_shards(
        df, ["x", "y"], "weight", "id", shard_count=7, group="x"
    ).collect()
    mean_size = sum(row[-1] for row in rows) / 7
    assert shard_sizes(sharded_rows, "weight") == pytest.approx(
        dict.fromkeys(range(7), mean_size), abs=99
    )
    assert sorted(row[:-2] for row in sharded_rows) == df.collect()


def test_small_groups_are_colocated_regardless_of_metadata(tables):
    rows = [(n, float(n), f"group {n % 100}", 1) for n in range(300)] + [
        (300, 0.0, "alone", 3)
    ]
    sharded_df = assign_shards(
        tables.of(ROW_SCHEMA, *rows), ["x"], "weight", "id", shard_count=4, group="y"
    )
    assert sharded_df.select("y", "shard").distinct().count() == 101


def test_all_edge_case_rows_are_assigned_slots(tables):
    rows = [
        (None, None, None, None),
        (1, math.nan, "", -5),
        (2, -math.inf, "a", 10**12),
    ]
    rows += [(3, 1.0, "b", 8)] * 3
    df = tables.of(ROW_SCHEMA, *rows).withColumn("shard", lit("replaced"))
    sharded_rows = assign_shards(
        df, ["x", "y"], "weight", "id", shard_count=8
    ).collect()
    assert len(sharded_rows) == len(rows)
    assert set(shard_sizes(sharded_rows, "weight")) < set(range(8))


def test_empty_input_produces_no_shards(tables):
    assert assign_shards(tables.of(ROW_SCHEMA), ["x", "y"], "weight", "id").isEmpty()
    assert assign_shards(
        tables.of(ROW_SCHEMA), ["x"], "weight", "id", shard_count=3, group="y"
    ).isEmpty()


@pytest.mark.whole_data
def test_shard_manifest(spark, data_dir, capsys):
    manifest_df = queries.shard_manifest(spark, data_dir)
    manifest_df.explain()
    plan = capsys.readouterr().out
    assert not [node for node in ("Python", "Arrow", "RDD") if node in plan]

    rows = manifest_df.collect()
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert sorted(row[:3] for row in rows) == expected
    row_sizes = [size for _, size, _ in expected]
    balanced_sizes = dict.fromkeys(range(24), sum(row_sizes) / 24)
    assert shard_sizes(rows, "size") == pytest.approx(
        balanced_sizes, abs=max(row_sizes)
    )
