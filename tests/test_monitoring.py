"""Tests for the data quality metrics and audits, with hand-computed expected results.

The malformed values and lines are intentional.
"""

import math

from tests.builders import (
    COMMUNE,
    at,
    make_facts,
    listing,
    make_listings,
    make_message,
    make_rows,
    make_uuid,
)

SUNDAY, MONDAY = at(0).date(), at(24).date()
LISTINGS_TOPIC = "raw-listings"
LINE_FIELDS = "batch_id file_name line_text"
FIRST = "20250330_000000"
SECOND = "20250331_000000"


def test_quality_counts(answer):
    rows = [(11, 5e6), (11, 5e6), (10, 1.0), (500, math.nan), (None, 0.0)]
    listings = [*make_listings("surface price", *rows), listing(9, run_ts=at(1))]
    expected = [(at(0), 5, 2, 3, 2, 2), (at(1), 1, 1, 0, 0, 0)]
    assert answer("quality_counts", listings=listings) == expected


def test_risk_coverage_counts(answer):
    rows = [("a", 1.0), ("a", math.inf), ("b", None), (None, 1.0), ("a ", 1.0)]
    listings = [
        *make_listings("code_insee price", *rows),
        listing(9, code_insee="b", run_ts=at(1)),
    ]
    feed = make_rows(
        "code_insee run_ts", ("a", at(0)), ("a", at(0)), (None, at(0)), ("b", at(1))
    )
    expected = [(at(0), 5, 3, 3, 0.6), (at(1), 1, 1, 0, 0.0)]
    assert answer("risk_coverage_counts", listings=listings, risk_feed=feed) == expected


def test_hazard_service_health(answer):
    valid_body = '{"data": [{}]}'
    rows = [
        (1, 200, valid_body),
        (1, 200, valid_body),
        (2, 200, valid_body),
        (3, 200, "{}"),
        (4, 200, "<"),
    ]
    rows += [(5, 503, valid_body), (6, None, None)]
    responses = [
        row | {"code_insee": COMMUNE}
        for row in make_rows("response_id status body", *rows)
    ]
    responses.append({"code_insee": COMMUNE, "run_ts": at(24), "body": valid_body})
    assert answer("hazard_service_health", risk_responses=responses) == [
        (SUNDAY, None, "error", 1),
        (SUNDAY, 200, "error", 1),
        (SUNDAY, 200, "no_data", 1),
        (SUNDAY, 200, "ok", 2),
        (SUNDAY, 503, "error", 1),
        (MONDAY, 200, "ok", 1),
    ]


def test_topic_counts(answer):
    messages = [
        make_message(LISTINGS_TOPIC, 1, "é{".encode(), msg_key=b"", sent_at=at(5)),
        make_message(LISTINGS_TOPIC, 2, None, sent_at=at(1)),
        make_message("rates", 1, None),
        make_message("Rates", 1, {}),
    ]
    assert answer("topic_counts", topic_messages=messages) == [
        ("alerts", 0, 0, 0, None),
        ("georisks", 0, 0, 0, None),
        ("rates", 1, 1, 0, at(0)),
        (LISTINGS_TOPIC, 2, 1, 3, at(5)),
    ]


def test_topic_partition_balance(answer):
    keys = [(0, b"a"), (0, b"a"), (0, b"b"), *[(0, None)] * 3, (1, None), (1, None)]
    messages = [
        make_message("t", n, {}, msg_partition=p, msg_key=k)
        for n, (p, k) in enumerate(keys)
    ]
    messages.append(make_message("u", 1, {}, msg_key=b"a"))
    assert answer("topic_partition_balance", topic_messages=messages) == [
        ("t", 0, 6, 2, 1 / 3, 0.75),
        ("t", 1, 2, 0, None, 0.25),
        ("u", 0, 1, 1, 1.0, 1.0),
    ]


def test_batch_line_counts(answer):
    lines = [
        (FIRST, "listings.json", text)
        for text in ("{}", "{}", "", " \t", "[]", "{} x", "{")
    ]
    lines += [
        (FIRST, name, "{}")
        for name in ("enriched/a.json", "enriched/a.json.crc", "x.json")
    ]
    assert answer("batch_line_counts", batch_lines=make_rows(LINE_FIELDS, *lines)) == [
        (FIRST, "enriched", 1, 1, 0, 0),
        (FIRST, "listings", 7, 2, 2, 3),
    ]


def test_load_source_fallback(answer):
    lines = make_rows(
        LINE_FIELDS,
        *[(FIRST, "enriched/a.json", '{"id": "r", "price": "9", "loyer_estime": 7}')]
        * 2,
        (FIRST, "listings.json", '{"id": "unused", "price": 1}'),
        (SECOND, "enriched/a.json", "{"),
        (SECOND, "enriched/deeper/a.json", "{}"),
        (SECOND, "listings.json", '{"id": "f", "code_insee": "a", "price": 30}'),
        (SECOND, "listings.json", '{"id": "free", "price": 0}'),
        ("20250401_000000", "rates.json", "{}"),
    )
    # A rent of exactly 0.125 becomes 0.12 with half-even rounding.
    assert answer("load_source_fallback", batch_lines=lines) == [
        *[(FIRST, "primary", "r", None, None, 7.0)] * 2,
        (SECOND, "fallback", "f", "a", 30.0, 0.12),
    ]


def test_listing_field_profile(answer):
    long_text = "🏡" * 100
    rows = [("", 0.0), ("  ", -0.0), ("\t", math.nan), (long_text, math.nan)]
    listings = make_listings(
        "description price", *rows, (long_text + "!", None), (None, 1.0)
    )
    profile = {
        row[1]: row[2:] for row in answer("listing_field_profile", listings=listings)
    }
    assert len(profile) == 10
    assert profile["description"] == (6, 1, 5, 2, 101)
    assert profile["price"] == (6, 1, 3, None, None)
    assert profile["ville"] == (6, 6, 0, 0, None)


def test_listing_arrival_delay(answer):
    event_times = ["12:00:00.000001", "12:00:00", "11:00:00", "10:59:59.5", "09:00:00"]
    event_times += ["09:00", "25:00:00"]
    rows = [(at(12), f"2025-03-30T{event_time}") for event_time in event_times] + [
        (at(24), None)
    ]
    assert answer(
        "listing_arrival_delay", listings=make_listings("run_ts timestamp", *rows)
    ) == [
        (SUNDAY, 2, 1, 2, 2, (3600.5 + 10_800) / 2, 10_800.0),
        (MONDAY, 1, 0, 0, 0, None, None),
    ]


def test_warehouse_integrity_audit(answer):
    facts = make_facts(
        "code_insee property_id cashflow rentabilite_brute score_investissement",
        ("a", "p", 0.0, 6.0, 4.0),
        ("a", "p", 0.0, 6.1, 4.0),
        ("b", "gone", 0.1, 1.0, 8.0),
        (None, None, None, 9.0, 4.0),
    )
    assert answer(
        "warehouse_integrity_audit",
        fact_listings=[
            fact | {"prix_acquisition": 1.0, "loyer_estime": 1.0} for fact in facts
        ],
        dim_location=[{"code_insee": "a"}],
        ref_georisques=[{"code_insee": "b"}],
        dim_properties=make_rows("property_id", ("p",), ("q",), ("r",)),
        ref_taux=make_rows(
            "id date_valeur", *enumerate([SUNDAY, SUNDAY, MONDAY, None, None])
        ),
    ) == [
        ("missing_measure", 4, 1),
        ("repeated_rate_day", 2, 1),
        ("unknown_location", 3, 1),
        ("unknown_property", 3, 1),
        ("unknown_risk", 3, 2),
        ("unused_property", 3, 2),
        ("wrong_score", 3, 1),
    ]


def test_reconcile_topic_with_facts(answer):
    messages = [
        make_message(LISTINGS_TOPIC, 2, listing(1, price=9.0)),
        make_message(LISTINGS_TOPIC, 1, listing(1, price=8.0), msg_partition=2),
        make_message(
            LISTINGS_TOPIC,
            1,
            listing(1, price=1.0, id=make_uuid(1).upper()),
            msg_partition=1,
        ),
        make_message(LISTINGS_TOPIC, 3, listing(2, price="2")),
        make_message(LISTINGS_TOPIC, 4, listing(3, price=None)),
        make_message(LISTINGS_TOPIC, 5, listing(5, price=-5.0)),
        make_message(LISTINGS_TOPIC, 6, listing(6, id="x")),
        make_message("rates", 1, listing(4)),
    ]
    facts = make_facts("prix_acquisition", (1.0,), (2.0,), (None,), (4.0,))
    assert answer(
        "reconcile_topic_with_facts", topic_messages=messages, fact_listings=facts
    ) == [
        (make_uuid(1), 3, 1.0, 1.0, "matched"),
        (make_uuid(2), 1, None, 2.0, "price_differs"),
        (make_uuid(3), 1, None, None, "matched"),
        (make_uuid(4), 0, None, 4.0, "not_published"),
        (make_uuid(5), 1, -5.0, None, "not_loaded"),
    ]


def test_missed_runs(answer):
    facts = make_facts(
        "date_creation", *zip([*map(at, (0.9, 1, 2.5, 4, 4.9, 30)), None])
    )
    expected = [(at(3), at(4), 1, 2), (at(5), at(30), 25, 1)]
    assert answer("missed_runs", fact_listings=facts) == expected
