"""Tests for investment metrics, staging, and file- and feed-based enrichment."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from brickyield.assumptions import InvestmentAssumptions
from brickyield.errors import DataQualityError
from brickyield.plans.backfill import with_risks_as_of_run
from brickyield.plans.enrichment import RoundingMode, with_investment_metrics
from brickyield.plans.feeds import Feeds
from brickyield.plans.file_enrichment import enrich_files, read_results
from brickyield.plans.guarded_enrichment import enrich_runs
from brickyield.plans.staging import stage_feeds, staged_totals
from brickyield.schemas import INVESTMENT_METRICS, LISTING
from brickyield.sources.batch_folders import LISTINGS, RATES, BatchFolders, line_records
from tests.builders import COMMUNE, at, listing, collect_sorted, make_uuid

STAGED_FILES = ("listings.json", "georisks.json", "rates.json")


def risk(level: int | None, **fields: object) -> dict:
    return {"code_insee": COMMUNE, "risque_sismique": level, **fields}


def write_flat_batch(root: Path, *contents: str) -> list[str]:
    folder = root / "batch_20250330_020000"
    folder.mkdir(exist_ok=True)
    for name, content in zip(STAGED_FILES, contents):
        (folder / name).write_text(content)
    return [str(folder / name) for name in STAGED_FILES]


@pytest.mark.parametrize(
    "rounding, price, rate, figures",
    [
        (RoundingMode.EACH_STEP, 200_000.0, 4.7, (1286.99, 833.33, -603.66, 5.0, 4.0)),
        (RoundingMode.EACH_STEP, 5e6, 4.7, (32174.81, 20833.33, -11491.48, 5.0, 4.0)),
        (RoundingMode.AT_THE_END, 5e6, 4.7, (32174.81, 20833.33, -11491.47, 5.0, 4.0)),
        (RoundingMode.EACH_STEP, 240_000.0, -1.0, (1000.0, 1000.0, -150.0, 5.0, 4.0)),
        (RoundingMode.EACH_STEP, 40_014.0, 0.0, (166.73, 166.73, -150.0, 5.0, 4.0)),
        (RoundingMode.AT_THE_END, 40_014.0, 0.0, (166.72, 166.72, -150.0, 5.0, 4.0)),
        (RoundingMode.EACH_STEP, 1.5, 4.7, (0.01, 0.01, -150.0, 8.0, 6.0)),
        (RoundingMode.AT_THE_END, 1.5, 4.7, (0.01, 0.01, -150.0, 5.0, 4.0)),
    ],
)
def test_investment_metrics(tables, rounding, price, rate, figures):
    enriched = with_investment_metrics(
        tables.of("price double", (price,)), lit(rate), rounding
    )
    assert enriched.select(*INVESTMENT_METRICS.names).first() == figures


def test_custom_assumptions_can_produce_max_score(tables):
    assumptions = InvestmentAssumptions(
        loan_months=300, rent_yield=0.09, monthly_charges=50.0
    )
    enriched = with_investment_metrics(
        tables.of("price double", (120_000.0,)), lit(0.0), terms=assumptions
    )
    assert enriched.select(*INVESTMENT_METRICS.names).first() == (
        400.0,
        900.0,
        450.0,
        9.0,
        8.0,
    )


def test_restaging_overwrites_only_affected_batch(spark, tables, tmp_path):
    folders = BatchFolders(spark, str(tmp_path))
    text = 'two\nlines\r "é" \u2028 🏡'
    later_listing = listing(3, run_ts=at(2), description=text)
    listings = tables("listings", listing(1), listing(2), later_listing)
    rates = tables(
        "rate_feed", {"taux_nominal_20ans": 3.0}, {"taux_nominal_20ans": 4.0}
    )
    stage_feeds(Feeds(listings, tables("risk_feed", risk(1), {}), rates), folders)
    columns = ("batch_id", "n_listings", "n_risks", "taux_nominal_20ans")
    unchanged_batch = ("20250330_020000", 1, 0, None)
    assert collect_sorted(staged_totals(folders), *columns) == [
        ("20250330_000000", 2, 2, 4.0),
        unchanged_batch,
    ]
    (rate_file,) = Path(folders.path(RATES, "20250330_000000")).glob("*.json")
    assert json.loads(rate_file.read_text()) == {"taux_nominal_20ans": 4.0}

    stage_feeds(
        Feeds(tables("listings", listing(4)), tables("risk_feed"), tables("rate_feed")),
        folders,
    )
    assert collect_sorted(staged_totals(folders), *columns) == [
        ("20250330_000000", 1, 0, None),
        unchanged_batch,
    ]
    (lines,) = folders.read(LISTINGS, batch_id="20250330_020000")
    assert collect_sorted(line_records(lines, LISTING), "description") == [text]


def test_enriches_files_and_overwrites_previous_output(spark, tmp_path, capsys):
    records = listing(1), listing(2, code_insee="99999"), listing(3, price="on request")
    listings = "\r\n".join([*map(json.dumps, records), "", "{cut off"])
    risks = "\n".join(map(json.dumps, [risk(2), risk(None)]))
    paths = write_flat_batch(
        tmp_path, listings, risks, '{}\n{"taux_nominal_20ans": 1.0}'
    )
    output = BatchFolders(spark, str(tmp_path / "out"))

    assert enrich_files(spark, *paths, output.root) == {"input": 3, "output": 3}
    assert make_uuid(2) in capsys.readouterr().out
    results = read_results(output)
    assert collect_sorted(
        results, "id", "risque_sismique", "risques_complets", "mensualite"
    ) == [
        (make_uuid(1), 0, True, 1265.3),
        (make_uuid(1), 2, True, 1265.3),
        (make_uuid(2), 0, False, 1265.3),
    ]
    assert None not in collect_sorted(results, "spark_processed_at")

    write_flat_batch(tmp_path, "", "", "")
    assert enrich_files(spark, *paths, output.root) == {"input": 0, "output": 0}
    assert read_results(output).isEmpty()


def test_reads_multiline_rate_json_when_enabled(spark, tmp_path):
    rate_json = json.dumps({"taux_nominal_20ans": 4.7}, indent=2)
    paths = write_flat_batch(tmp_path, json.dumps(listing(1)), "", rate_json)
    enrich_files(spark, *paths, str(tmp_path), multiline_rates=True)
    assert collect_sorted(
        read_results(BatchFolders(spark, str(tmp_path))), "mensualite"
    ) == [1286.99]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        enrich_files(spark, *(str(tmp_path / name) for name in (*STAGED_FILES, "out")))


def test_read_results_skips_temporary_files(spark, tmp_path):
    results_dir = tmp_path / "batch_20250330_020000" / "enriched"
    (results_dir / "attempt").mkdir(parents=True)
    for name in ("a.json", "b.json", "a.json.tmp", "attempt/a.json"):
        (results_dir / name).write_text(json.dumps({"id": name}) + "\n\n{}\nnull")
    ids = collect_sorted(read_results(BatchFolders(spark, str(tmp_path))), "id")
    assert ids == [None, None, "a.json", "b.json"]


def test_quality_checks_report_failed_runs_or_raise_in_strict_mode(tables):
    feeds = Feeds(
        tables(
            "listings",
            listing(1),
            listing(2, run_ts=at(2)),
            listing(3, run_ts=at(3), price=0),
        ),
        tables("risk_feed", risk(1), risk(4), risk(5, run_ts=at(1))),
        tables(
            "rate_feed",
            *({"taux_nominal_20ans": 0.0, "run_ts": at(hour)} for hour in (0, 3)),
        ),
    )
    enriched, report = enrich_runs(feeds)
    assert collect_sorted(enriched, "id", "risque_sismique") == [(make_uuid(1), 4)]
    statuses = [status for _, status in collect_sorted(report, "run_ts", "verdict")]
    assert statuses == ["ok", "no_listings", "no_rate", "no_surviving_rows"]
    with pytest.raises(
        DataQualityError, match="01:00:00 cannot be enriched: no_listings"
    ):
        enrich_runs(feeds, strict=True)


def test_as_of_join_ignores_future_risk_records(tables):
    rows = [listing(hour, run_ts=at(hour)) for hour in range(4)] + [
        listing(9, code_insee=None)
    ]
    feed = (
        risk(2, run_ts=at(1), seq=99),
        risk(None, run_ts=at(3)),
        risk(3, code_insee=None),
    )
    enriched = with_risks_as_of_run(
        tables("listings", *rows),
        tables("risk_feed", *feed),
        tables("ref_georisques", risk(5)),
    )
    assert collect_sorted(enriched, "seq", "origin", "known_at", "risque_sismique") == [
        (1, "reference", None, 5),
        (2, "feed", at(1), 2),
        (3, "feed", at(1), 2),
        (4, "feed", at(3), 0),
        (5, "none", None, 0),
    ]
