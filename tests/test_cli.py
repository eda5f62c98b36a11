"""Tests for CLI commands, run in the order an operator would use them."""

import pyarrow.parquet as pq
import pytest

from brickyield import cli
from brickyield.sources.batch_folders import LISTINGS, RATES, RISKS
from brickyield.sources.brokers import FolderBroker
from brickyield.sources.tables import read_table
from brickyield.streaming.services import SERVICES
from brickyield.warehouse.tables import TABLE_KEYS, Warehouse
from tests.builders import make_rate_page


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("paths", [0, 3, 5])
def test_enrich_requires_exactly_four_paths(paths):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["enrich", *["path"] * paths])
    assert exc_info.value.code == 2


def test_strict_hourly_run_fails_on_inconsistent_rates(
    run, tables, tmp_path, monkeypatch
):
    broker_calls = []
    monkeypatch.setattr(cli, "KafkaBroker", lambda *args: broker_calls.append(args[1:]))
    inputs = {
        "listings": [],
        "risk_responses": [],
        "rate_pages": [{"html": make_rate_page("17")}],
    }
    for name, rows in inputs.items():
        tables(name, *rows).write.parquet(f"{tmp_path}/{name}.parquet")
    kafka_args = ("--kafka", "broker.example:9092", "--kafka-option", "retries=5")
    with pytest.raises(SystemExit, match="Run 2025-03-30 00:00"):
        run("hourly", tmp_path, tmp_path / "root", "--strict", *kafka_args)
    assert broker_calls == [("broker.example:9092", {"kafka.retries": "5"})]


@pytest.mark.whole_data
def test_maintenance_commands_populate_all_tables_except_fact_table(
    spark, run, data_root, tmp_path
):
    run("init", tmp_path)
    run("refresh", data_root / "sf0.001", tmp_path)
    run("reprice", data_root / "sf0.001", tmp_path)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    empty_tables = [
        name for name in TABLE_KEYS if warehouse.table(name).read().isEmpty()
    ]
    assert empty_tables == ["fact_listings"]


@pytest.mark.whole_data
@pytest.mark.parametrize("job", sorted(set(SERVICES) - {"load", "land"}))
def test_streaming_jobs_write_output(spark, run, data_root, tmp_path, job):
    input_dir = str(data_root / "sf0.001")
    FolderBroker(spark, f"{tmp_path}/topics").publish(
        read_table(spark, input_dir, "topic_messages")
    )
    run("stream", input_dir, tmp_path, job)
    files = (tmp_path / "streams" / job).rglob("*.parquet")
    assert any(pq.read_metadata(path).num_rows for path in files)


@pytest.mark.whole_data
def test_query_command_prints_or_writes_results(spark, run, data_dir, tmp_path, capsys):
    run("query", data_dir, "headline_kpis")
    assert "rentabilite_moyenne" in capsys.readouterr().out
    run("query", data_dir, "top_opportunities", "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
