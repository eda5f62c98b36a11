"""Tests for warehouse creation and table updates."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from brickyield.sources.parts import PartStore
from brickyield.warehouse import dimensions
from brickyield.warehouse.current_listings import (
    current_listings_table,
    describe_versions,
    upsert_listings,
    write_weekly_versions,
)
from brickyield.warehouse.facts import reprice
from brickyield.warehouse.tables import Warehouse, build_seed_data
from brickyield.warehouse.trends import rebuild_trends
from tests.builders import at, listing, collect_sorted, make_uuid
from tests.faults import stopped_after


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "l'entrepot"))


@pytest.fixture
def current(spark, tmp_path):
    return current_listings_table(spark, str(tmp_path / "current"))


def test_repeated_create_preserves_rows_and_omitted_risks_use_defaults(
    spark, warehouse, tables
):
    warehouse.create("created_twice")
    spark.sql("INSERT INTO created_twice.ref_georisques (code_insee) VALUES ('75056')")
    warehouse.table("ref_georisques").append(tables.of("code_insee string", ("99999",)))
    for day in (1, 1, 2):
        warehouse.seed(*build_seed_data(spark, date(2025, 3, day)))
        warehouse.create("created_twice")

    risks = spark.table("created_twice.ref_georisques").sort("code_insee").collect()
    assert risks[4:] == [("75056", False, False, 0), ("99999", False, False, 0)]
    assert collect_sorted(
        spark.table("created_twice.ref_taux"), "id", "date_valeur"
    ) == [
        (1, date(2025, 3, 1)),
        (2, date(2025, 3, 2)),
    ]


def test_catalog_reflects_rewritten_table(spark, warehouse, tables):
    warehouse.create("rewritten")
    listings_df = tables("listings", listing(1, ville="Ici", batch_date="2025-03-01"))
    for _ in range(2):
        rebuild_trends(warehouse.table("agg_market_trends"), listings_df)
    warehouse.create("rewritten")
    trends = spark.table("rewritten.agg_market_trends").collect()
    assert trends == [("Ici", date(2025, 3, 1), 4000.0, 1)]


def test_new_rate_days_are_appended_once_with_sequential_ids(warehouse, tables):
    history = warehouse.table("ref_taux")
    history.append(tables("ref_taux", {"id": 7, "date_valeur": date(2025, 3, 2)}))
    rates = [(3, 1.0), (2, 2.0), (1, 3.0), (3, None)]
    feed = [
        {"date_valeur": date(2025, 3, day), "taux_nominal_20ans": rate}
        for day, rate in rates
    ]
    for _ in range(2):
        dimensions.append_new_rate_days(history, tables("rate_feed", *feed, {}))
    assert collect_sorted(history.read(), "id", "taux_interet_moyen") == [
        (7, None),
        (8, 3.0),
        (9, None),
    ]


def test_property_is_inserted_once_from_first_row(warehouse, tables):
    properties = warehouse.table("dim_properties")
    rows = listing(1, dpe="vierge"), listing(1, dpe="A"), listing(2, dpe="e ")
    for _ in range(2):
        dimensions.insert_new_properties(properties, tables("listings", *rows))
    assert collect_sorted(properties.read(), "property_id", "dpe_class") == [
        (make_uuid(1), None),
        (make_uuid(2), "e "),
    ]


def test_new_commune_uses_most_frequent_name_with_earliest_as_tiebreaker(
    warehouse, tables
):
    locations = warehouse.table("dim_location")
    locations.append(tables("dim_location", {"code_insee": "75056"}))
    names = {
        "2A004": ["b", " a", "a ", "B", "", " ", None, None],
        "97411": ["first", "second"],
        "01001": ["x" * 256],
        **dict.fromkeys(
            ["75056", "00123", "2a004", "1234", "12345 ", None], ["ignored"]
        ),
    }
    rows = [
        listing(1, code_insee=code, ville=name)
        for code in names
        for name in names[code]
    ]
    listings_df = tables("listings", *rows, listing(1, code_insee="69123", price=0.0))
    for _ in range(2):
        dimensions.insert_new_communes(locations, listings_df)
    assert collect_sorted(locations.read(), "code_insee", "ville", "departement") == [
        ("01001", None, "01"),
        ("2A004", "a", "2A"),
        ("75056", None, None),
        ("97411", "first", "974"),
    ]


def test_risk_upsert_is_idempotent(warehouse, tables):
    risks = warehouse.table("ref_georisques")
    risks.append(tables("ref_georisques", {"code_insee": "a"}, {"code_insee": "b"}))
    feed_df = tables(
        "risk_feed", {"code_insee": "b"}, {"code_insee": ""}, {"code_insee": None}
    )
    first_df, second_df = (
        dimensions.upsert_latest_risks(risks, feed_df) for _ in range(2)
    )
    outcomes = dict(collect_sorted(first_df, "code_insee", "outcome"))
    assert outcomes == {"": "inserted", "a": "unchanged", "b": "updated"}
    assert collect_sorted(second_df, "outcome") == ["unchanged"] * 3
    levels = dict(collect_sorted(risks.read(), "code_insee", "risque_sismique"))
    assert levels == {"": 0, "a": None, "b": 0}


def test_reprice_updates_only_cashflow_and_score(warehouse, tables):
    facts = warehouse.table("fact_listings")
    old = {
        "cashflow": -1.0,
        "score_investissement": 4.0,
        "loyer_estime": 2000.0,
        "metadata": "{}",
    }
    rows = {"listing_id": "a", "prix_acquisition": 240_000.0, **old}, {
        "listing_id": "b",
        **old,
    }
    facts.append(tables("fact_listings", *rows))
    reprice(facts, lit(0.0))
    expected = rows[0] | {"cashflow": 850.0, "score_investissement": 8.0}, rows[1]
    assert (
        facts.read().sort("listing_id").collect()
        == tables("fact_listings", *expected).collect()
    )


def test_listing_upsert_handles_late_duplicate_and_interrupted_batches(current, tables):
    old_df = tables("listings", listing(1, seq=1, dpe="A"))
    new_df = tables("listings", listing(1, seq=2, run_ts=at(5), price=9.0))
    upsert_listings(current, new_df)
    with stopped_after(PartStore, "write"):
        upsert_listings(current, old_df)
    assert collect_sorted(current.read(), "first_seen") == [at(5)]

    for batch_df in (old_df, new_df):
        upsert_listings(current, batch_df)
    state = collect_sorted(
        current.read(), "last_seq", "price", "dpe", "first_seen", "last_seen"
    )
    assert state == [(2, 9.0, None, at(0), at(5))]
    assert current.changes(current.versions()[-1]).isEmpty()


def test_weeks_without_listings_create_no_version(current, tables):
    later = at(24 * 15)
    rows = (
        listing(1),
        listing(2),
        listing(1, run_ts=later, price=1e5),
        listing(3, run_ts=later),
    )
    write_weekly_versions(current, tables("listings", *rows))
    assert current.versions() == [1, 2]
    assert collect_sorted(current.read(as_of=1), "price") == [2e5, 2e5]
    assert sorted(describe_versions(current).collect()) == [
        (1, date(2025, 3, 24), 2, 2, 0, 2e5),
        (2, date(2025, 4, 14), 3, 1, 1, 5e5 / 3),
    ]
