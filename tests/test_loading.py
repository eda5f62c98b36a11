"""Tests for the fact table load, standalone and as the final step of the hourly job."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from brickyield.errors import DataQualityError
from brickyield.plans.file_enrichment import read_results
from brickyield.plans.hourly import HourlyJob
from brickyield.plans.loading import LOADED_METRICS, OUTCOME_COUNTS, load_results
from brickyield.schemas import ENRICHED, LONG, STRING, build_schema
from brickyield.sources.batch_folders import (
    FAILED,
    LISTINGS,
    DEFAULT_BATCH_ID,
    BatchFolders,
    line_records,
)
from brickyield.sources.brokers import FolderBroker
from brickyield.sources.scratch import CHECKPOINT_DIR_KEY
from brickyield.warehouse.tables import Warehouse
from tests.builders import (
    COMMUNE,
    at,
    listing,
    make_rate_page,
    collect_sorted,
    make_uuid,
)
from tests.faults import stopped_after


@pytest.fixture
def facts(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse")).table("fact_listings")


@pytest.fixture
def folders(spark, tmp_path):
    return BatchFolders(spark, str(tmp_path / "batches"))


@pytest.fixture
def load(tables, facts, folders):
    def load_rows(*rows):
        defaults = dict.fromkeys(LOADED_METRICS, 1.0) | {"batch_id": "20250330_020000"}
        records = (
            defaults | row | {"position": position} for position, row in enumerate(rows)
        )
        results = tables.of(
            build_schema(ENRICHED, batch_id=STRING, position=LONG), *records
        )
        return tuple(load_results(results, facts, folders).values())

    return load_rows


@pytest.fixture
def raw_inputs(tables):
    """Return inputs for three runs, with a valid, an inconsistent and a missing rate page."""
    listings = tables(
        "listings",
        listing(1),
        listing(2, surface=10),
        listing(3, id="nonsense"),
        listing(4, run_ts=at(1)),
        listing(4, run_ts=at(2)),
        listing(1, run_ts=at(2), id=make_uuid(1).upper(), price=1.0),
    )
    flood_body = json.dumps({"data": [{"libelle_risque_long": "Inondation"}]})
    pages = [{"html": make_rate_page("9")}, {"html": make_rate_page("3.3")}]
    return (
        listings,
        tables("risk_responses", {"code_insee": COMMUNE, "body": flood_body}),
        tables("rate_pages", *pages, {"html": make_rate_page("17"), "run_ts": at(1)}),
    )


def assert_all_runs_are_done(job: HourlyJob) -> None:
    assert collect_sorted(
        job.facts.read(), "listing_id", "cashflow", "date_creation"
    ) == [
        (make_uuid(1), -581.97, at(0)),
        (make_uuid(4), -603.66, at(2)),
    ]
    assert collect_sorted(job.set_aside.read(), "seq", "reason") == [
        (2, "surface"),
        (3, "malformed_id"),
        (4, "inconsistent_rate"),
    ]
    topic_counts = dict(job.broker.read().groupBy("topic").count().collect())
    assert topic_counts == {"raw-listings": 5, "georisks": 1, "rates": 2}
    assert collect_sorted(
        read_results(job.folders), "batch_id", "risque_inondation"
    ) == [
        *[("20250330_000000", True)] * 2,
        *[("20250330_020000", False)] * 2,
    ]
    (staged,) = job.folders.read(LISTINGS, batch_id="20250330_000000")
    lines = staged.sort("position").collect()
    assert [json.loads(line.line_text) for line in lines] == [
        listing(1),
        listing(3, id="nonsense"),
    ]


def test_every_row_is_inserted_failed_or_ignored(load, facts, folders, tables):
    facts.append(
        tables("fact_listings", {"listing_id": make_uuid(1), "prix_acquisition": 7.0})
    )
    rows = (
        listing(1),
        listing(2, cashflow=None),
        listing(2, price=10.0, id=make_uuid(2).upper()),
        listing(2, price=20.0),
        listing(3, code_insee="12345678901"),
    )
    assert load(*rows) == (5, 1, 2, 2)
    assert load(*rows) == (5, 0, 2, 3)
    assert collect_sorted(
        facts.read(), "listing_id", "prix_acquisition", "date_creation"
    ) == [
        (make_uuid(1), 7.0, None),
        (make_uuid(2), 10.0, at(2)),
    ]
    failed = line_records(*folders.read(FAILED), build_schema(reason=STRING))
    assert collect_sorted(failed, "reason") == [
        "code_insee_too_long",
        "missing_cashflow",
    ]


def test_corrected_rows_are_removed_from_failed_feed(load, folders):
    load(listing(1, cashflow=None))
    assert load(listing(1)) == (1, 1, 0, 0)
    assert line_records(*folders.read(FAILED), build_schema(reason=STRING)).isEmpty()


def test_default_batch_uses_current_timestamp(load, facts):
    load(listing(1, batch_id=DEFAULT_BATCH_ID))
    (created_at,) = collect_sorted(facts.read(), "date_creation")
    assert abs(created_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=10
    )


def test_empty_load_inserts_nothing(load):
    assert load() == (0, 0, 0, 0)


def test_retry_completes_partial_load(load, facts):
    load(listing(1))
    assert load(listing(1), listing(2)) == (2, 1, 0, 1)
    assert collect_sorted(facts.read(), "listing_id") == [make_uuid(1), make_uuid(2)]


def test_overlapping_run_ranges_load_idempotently(spark, raw_inputs, tmp_path):
    job = HourlyJob(spark, str(tmp_path))
    first_report = job.run(*raw_inputs, first_run=at(0), last_run=at(0))
    initial_files = set(Path(job.facts.location()).rglob("*.parquet"))
    full_report = job.run(*raw_inputs)

    assert collect_sorted(first_report, *OUTCOME_COUNTS) == [(2, 1, 1, 0)]
    assert collect_sorted(full_report, "run_ts", "is_consistent", *OUTCOME_COUNTS) == [
        (at(0), True, 2, 0, 1, 1),
        (at(1), False, 0, 0, 0, 0),
        (at(2), True, 2, 1, 0, 1),
    ]
    assert initial_files < set(Path(job.facts.location()).rglob("*.parquet"))
    assert_all_runs_are_done(job)


def test_strict_mode_raises_on_inconsistent_run_and_writes_nothing(
    spark, raw_inputs, tmp_path
):
    with pytest.raises(DataQualityError, match="Run 2025-03-30 01:00"):
        HourlyJob(spark, str(tmp_path)).run(*raw_inputs, strict=True)
    assert not any(tmp_path.iterdir())


def test_rerun_publishes_only_new_messages_and_cleans_up_checkpoints(
    spark, raw_inputs, tmp_path
):
    published_offsets = []

    class RecordingBroker:
        def publish(self, messages):
            published_offsets.append(
                collect_sorted(messages.filter("topic = 'raw-listings'"), "msg_offset")
            )

    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    listings, *other_inputs = raw_inputs
    job = HourlyJob(spark, str(tmp_path), RecordingBroker())
    for input_df in (listings.filter("seq < 6"), listings):
        job.run(input_df, *other_inputs)
    assert published_offsets == [[1, 3, 4, 5], [6]]
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints


@pytest.mark.parametrize(
    "step", [(FolderBroker, "publish"), (BatchFolders, "write_records")]
)
def test_restart_recovers_without_data_loss_or_duplicates(
    spark, raw_inputs, tmp_path, step
):
    with stopped_after(*step):
        HourlyJob(spark, str(tmp_path)).run(*raw_inputs)
    job = HourlyJob(spark, str(tmp_path))
    job.run(*raw_inputs)
    assert_all_runs_are_done(job)
