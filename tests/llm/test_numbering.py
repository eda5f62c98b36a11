"""Tests for per-group row numbering, compared with the row_number window function."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, row_number, spark_partition_id, xxhash64

from brickyield.llm.numbering import add_row_numbers


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(6000).selectExpr("id", "IF(id % 2 = 0, 700, id % 41) AS kind")


def test_row_numbers_match_window_function(skewed):
    expected_number = (
        row_number().over(Window.partitionBy("kind").orderBy(xxhash64("id"))) - 1
    )
    numbered_df = add_row_numbers(skewed, "kind", ["id"]).select(
        "row.id", "key", "number"
    )
    assert sorted(numbered_df.collect()) == sorted(
        skewed.select("id", "kind", expected_number).collect()
    )


def test_hot_key_is_spread_across_partitions_in_one_shuffle(spark, skewed, capsys):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    try:
        numbered_df = add_row_numbers(skewed, "kind", ["id"])
        partition_counts = (
            numbered_df.groupBy(spark_partition_id()).agg(count("number")).collect()
        )
    finally:
        spark.conf.unset(config_key)
    assert max(row_count for _, row_count in partition_counts) < 1500
    numbered_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
