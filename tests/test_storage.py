"""Tests for scratch storage, Parquet tables and versioned tables."""

import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, upper
from brickyield.schemas import LOADED_FACT, LONG, STRING, build_schema
from brickyield.sources.files import Folder
from brickyield.sources.parts import PartStore
from brickyield.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialized,
    create_scratch_folder,
)
from brickyield.sources.stored import ParquetTable, VersionedTable
from tests.builders import at, collect_sorted
from tests.faults import stopped_after

KEY_VALUE_SCHEMA = build_schema(k=LONG, v=STRING)


@pytest.fixture(params=[(), ("k",)], ids=["flat", "bucketed"])
def buckets(request):
    return request.param


@pytest.fixture
def plain(spark, tmp_path, buckets):
    return ParquetTable(
        spark, str(tmp_path / "l'an 1"), KEY_VALUE_SCHEMA, ["k"], bucket_by=buckets
    )


@pytest.fixture
def versioned(spark, tmp_path, buckets):
    return VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], bucket_by=buckets
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_materialized_context_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    paths_before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_scratch_folder_falls_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    settings = {"spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir")}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, name, *default: settings.get(name)
    )
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    assert create_scratch_folder(spark, "step").startswith(
        settings["spark.sql.warehouse.dir"]
    )


def test_filesystem_call_count_is_independent_of_file_count(
    spark, tmp_path, monkeypatch
):
    def count_calls(n_files):
        df = spark.range(n_files, numPartitions=n_files).toDF("k")
        calls.clear()
        ParquetTable(
            spark, f"{tmp_path}/table{n_files}", KEY_VALUE_SCHEMA, ["k"]
        ).append(df)
        Folder(spark, f"{tmp_path}/feed{n_files}").add_subfolder(df.write.parquet)
        return len(calls)

    calls, original_at = [], Folder._at
    monkeypatch.setattr(
        Folder, "_at", lambda *args: calls.append(args) or original_at(*args)
    )
    assert count_calls(30) == count_calls(1)


def test_insert_new_does_not_update_existing_rows(plain, tables):
    plain.insert_new(tables.of(KEY_VALUE_SCHEMA, (1, "old")))
    plain.insert_new(tables.of(KEY_VALUE_SCHEMA, (1, "new"), (2, "new")))
    assert collect_sorted(plain.read(), "k", "v") == [(1, "old"), (2, "new")]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_interrupted_write_is_not_visible_to_readers(plain, tables, write):
    plain.append(tables.of(KEY_VALUE_SCHEMA, (1, "kept")))
    with stopped_after(PartStore, "write"):
        getattr(plain, write)(tables.of(KEY_VALUE_SCHEMA, (2, "lost")))
    plain.append(tables.of(KEY_VALUE_SCHEMA, (3, "later")))
    assert collect_sorted(plain.read(), "k") == [1, 3]


def test_table_can_be_overwritten_from_its_own_snapshot(plain, tables):
    plain.replace(tables.of(KEY_VALUE_SCHEMA, (1, "a")))
    snapshot = plain.read()
    plain.replace(snapshot.withColumn("v", upper("v")))
    assert (collect_sorted(snapshot, "v"), collect_sorted(plain.read(), "v")) == (
        ["a"],
        ["A"],
    )


@pytest.mark.parametrize("merge_every", [2, 48])
def test_time_travel_reads_every_version(versioned, tables, merge_every):
    table = replace(versioned, merge_every=merge_every)
    snapshots = [{}]
    for changes in ({1: "a", 2: "a"}, {2: None, 3: "b"}, {1: "c"}):
        table.commit(tables.of(KEY_VALUE_SCHEMA, *changes.items()))
        snapshots.append(snapshots[-1] | changes)
    assert [
        dict(table.read(as_of=version).collect()) for version in range(4)
    ] == snapshots
    assert table.read(
        keys_of=tables.of(KEY_VALUE_SCHEMA, (1, "x"), (1, "y"))
    ).collect() == [(1, "c")]
    assert table.read(where=col("k") == 2).collect() == [(2, None)]
    parts_read = {Path(path).parent for path in table.read().inputFiles()}
    assert len(parts_read) == min(3, merge_every)


def test_compaction_limits_read_and_write_amplification(spark, tables, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, cluster_by=["k"], merge_every=3
    )
    for key in range(13):
        table.commit(tables.of(KEY_VALUE_SCHEMA, (key, "a")))
    assert collect_sorted(table.read(), "k") == list(range(13))
    assert collect_sorted(table.read(as_of=8), "k") == list(range(8))
    assert len({Path(path).parent for path in table.read().inputFiles()}) == len(
        [9, 3, 1]
    )
    assert spark.read.parquet(f"{tmp_path}/merged/*").count() == 3 + 3 + 9 + 3


def test_commit_is_idempotent_and_rejects_out_of_order_versions(versioned, tables):
    with stopped_after(PartStore, "write"):
        versioned.commit(tables.of(KEY_VALUE_SCHEMA, (1, "lost")), 5)
    versioned.commit(tables.of(KEY_VALUE_SCHEMA, (1, "first")), 5)
    versioned.commit(tables.of(KEY_VALUE_SCHEMA, (1, "replayed")), 5)
    assert collect_sorted(versioned.read(), "v") == ["first"]
    with pytest.raises(ValueError, match="past version 4"):
        versioned.commit(tables.of(KEY_VALUE_SCHEMA), 4)
