"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when, xxhash64

from brickyield.operators.joins import filter_new_rows
from brickyield.registry import all_queries
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import read_table, table_path
from brickyield.warehouse.current_listings import (
    current_listings_table,
    upsert_listings,
)
from brickyield.warehouse.tables import GROWING_TABLES, create_working_copy

pytestmark = pytest.mark.whole_data

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query, mode="simple"):
        df = all_queries()[query](spark, data_dir) if isinstance(query, str) else query
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def limit_broadcasts(spark):
    yield lambda threshold: spark.conf.set(BROADCAST_THRESHOLD_KEY, threshold)
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.mark.parametrize(
    "name",
    [
        "city_dashboard",
        "comparable_listings",
        "enrich_listings",
        "financing_scenarios",
        "listings_with_risk_as_of",
        "loan_schedule_by_year",
        "opportunity_frontier",
        "rate_as_of",
        "underpriced_listings",
        "yield_cube",
    ],
)
def test_joins_require_no_broadcast_cartesian_product_or_python_udf(
    plan_of, limit_broadcasts, name
):
    limit_broadcasts("-1")
    plan = plan_of(name)
    assert not [node for node in ("Broadcast", "Cartesian", "Python") if node in plan]


def test_enrichment_does_not_shuffle_listings(plan_of):
    assert "hashpartitioning" not in plan_of("enrich_listings")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("energy_class_prices", "formatted")
    assert "GreaterThan(surface,10)" in plan
    assert "description" not in plan


def test_messages_are_parsed_once(plan_of):
    assert plan_of("reconcile_topic_with_facts").count("from_json") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_opportunities")
    assert "10, Partial" in plan_of("top_opportunities_per_commune")


def shuffled_scans(plan: str) -> list[str]:
    """Return the FileScan nodes in a plan that have an Exchange ancestor."""
    scans, ancestors = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [(level, parent) for level, parent in ancestors if level < depth]
        if "FileScan" in node and any("Exchange" in parent for _, parent in ancestors):
            scans.append(node)
        ancestors.append((depth, node))
    return scans


@pytest.mark.parametrize("name", GROWING_TABLES)
def test_incremental_load_does_not_shuffle_bucketed_table(
    spark, data_dir, plan_of, limit_broadcasts, name
):
    table = create_working_copy(spark, data_dir, name)
    new_keys = spark.range(5).select(F.hex("id").alias(*table.key))
    table.insert_new(new_keys)
    limit_broadcasts("-1")
    plan = plan_of(filter_new_rows(new_keys, table.read(), table.key))
    assert "Bucketed: true" in plan and "Exchange" in plan
    assert shuffled_scans(plan) == []
    unbucketed = read_table(spark, data_dir, name)
    assert shuffled_scans(plan_of(filter_new_rows(new_keys, unbucketed, table.key)))


def test_upsert_lookup_does_not_shuffle_current_listings(
    spark, data_dir, tmp_path, plan_of, limit_broadcasts
):
    table = current_listings_table(spark, str(tmp_path))
    for parity in (0, 1):
        upsert_listings(
            table, read_table(spark, data_dir, "listings").filter(f"seq % 2 = {parity}")
        )
    limit_broadcasts("-1")
    plan = plan_of(
        table.read(keys_of=spark.range(5).select(F.hex("id").alias("listing_id")))
    )
    assert "Bucketed: true" in plan
    assert shuffled_scans(plan) == []


@pytest.mark.parametrize(
    "name", ["yield_percentile_rank", "price_outliers", "listing_details"]
)
def test_hot_join_key_triggers_aqe_skew_join(spark, tmp_path, capsys, name):
    is_hot_key = col("id") % 3 == 0
    amount = when(is_hot_key, 5.0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumns(
        {
            "listing_id": md5(F.hex("id")),
            **dict.fromkeys(
                ["code_insee", "property_id"],
                when(is_hot_key, "0").otherwise(F.hex("id")),
            ),
            **dict.fromkeys(["rentabilite_brute", "price"], amount),
            "seq": xxhash64("id"),
            "surface": lit(50),
        }
    )
    for table in ("fact_listings", "listings"):
        df.drop("id").write.parquet(table_path(str(tmp_path), table))
    dimension_df = df.filter(~is_hot_key | (col("id") == 0)).drop("surface")
    for table in ("dim_location", "dim_properties"):
        dimension_df.write.parquet(table_path(str(tmp_path), table))

    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "64k")
    result = all_queries()[name](session, str(tmp_path))
    result.toArrow()
    result.explain()
    joins = re.findall(
        r"SortMergeJoin\S*", capsys.readouterr().out.partition("Initial Plan")[0]
    )
    assert joins and set(joins) == {"SortMergeJoin(skew=true)"}


def test_small_load_does_not_shuffle_target_table(
    spark, data_dir, plan_of, limit_broadcasts
):
    target_df = read_table(spark, data_dir, "fact_listings")
    incoming_df = materialize(target_df.limit(3))
    limit_broadcasts("10k")
    plan = plan_of(filter_new_rows(incoming_df, target_df, ["listing_id"]))
    (semi_join,) = (line for line in plan.splitlines() if "LeftSemi" in line)
    assert "BroadcastHashJoin" in semi_join
