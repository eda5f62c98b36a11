"""Tests for listing, rate and risk reports, using hand-calculated expected values."""

import math
from datetime import date

import pytest

from tests.builders import (
    COMMUNE,
    at,
    make_facts,
    listing,
    make_listings,
    make_rows,
    make_uuid,
)

DEPARTMENTS = make_rows("code_insee departement", ("a", "01"), ("b", "01"))


def day(offset: int) -> date:
    return at(24 * offset).date()


def test_market_rollup(answer):
    # Day 0 is a Sunday. With 50 m², these prices are 1, 2, 4, 12 and 100 per square metre.
    listings = make_listings(
        "code_insee price", *zip("aaab", (50, 999, 200, 600)), (None, 5e3)
    )
    listings += [
        listing(2, code_insee="a", price=100.0, id=make_uuid(2).upper()),
        listing(7, id="x"),
    ]
    listings += [
        listing(3, price=0.0),
        listing(1, code_insee="b", price=150.0, run_ts=at(24)),
    ]
    assert answer("market_rollup", listings=listings, dim_location=DEPARTMENTS) == [
        (day(-6), "commune", None, None, 1, 100.0, 100.0),
        (day(-6), "commune", "01", "a", 3, 7 / 3, 2.0),
        (day(-6), "commune", "01", "b", 1, 12.0, 12.0),
        (day(-6), "departement", None, None, 1, 100.0, 100.0),
        (day(-6), "departement", "01", None, 4, 4.75, 3.0),
        (day(-6), "national", None, None, 5, 23.8, 4.0),
        (day(1), "commune", "01", "b", 1, 3.0, 3.0),
        (day(1), "departement", "01", None, 1, 3.0, 3.0),
        (day(1), "national", None, None, 1, 3.0, 3.0),
    ]


def test_market_moving_average(answer):
    observations = [
        (at(0), 50.0),
        (at(23), 150.0),
        (at(24), 400.0),
        (at(24 * 9), 600.0),
    ]
    listings = [
        *make_listings("run_ts price", *observations),
        listing(9, code_insee=None),
    ]
    assert [row[1:] for row in answer("market_moving_average", listings=listings)] == [
        (day(0), 2, 2, 2.0, None),
        (day(1), 1, 3, 4.0, None),
        *((day(offset), 0, 3, 4.0, None) for offset in range(2, 7)),
        (day(7), 0, 1, 8.0, 4.0),
        (day(8), 0, 0, None, None),
        (day(9), 1, 1, 12.0, 3.0),
    ]


def test_energy_class_prices(answer):
    rows = [("a", " a", 50.0), ("b", "A", 150.0), ("a", "F", 250.0), ("a", "g ", 350.0)]
    rows += [("a", "AB", 9.0), ("a", None, 9.0), ("x", "NS", 9.0), ("a", "B", math.nan)]
    listings = make_listings("code_insee dpe price", *rows)
    assert answer(
        "energy_class_prices", listings=listings, dim_location=DEPARTMENTS
    ) == [
        (None, 1, 1, *[None] * 8),
        ("01", 6, 2, 2.0, None, None, None, None, 5.0, 7.0, 0.5),
    ]


def test_description_word_premium(answer):
    rows = [("a", 300.0, "Vue: TERRASSE, terrasse2été")] * 20 + [
        ("a", 100.0, "travaux")
    ] * 19
    rows += [
        ("a", 100.0, None),
        (None, 100.0, "travaux"),
        *[("b", 7.0, "Terrasse")] * 5,
    ]
    rows += [("c", 9.0, "côté")] * 20
    listings = make_listings("code_insee price description", *rows)
    expected = [("côté", 20, 1.0), ("terrasse", 25, (20 * 1.5 + 5) / 25)]
    assert answer("description_word_premium", listings=listings) == expected


def test_comparable_listings(answer):
    # Listing n is priced at n per square metre. Listings 2 and 3 tie as listing 1's fifth comparable.
    surfaces = [50, 40, 60, 49, 51, 45, 55, 200]
    listings = make_listings(
        "surface price", *((m2, n * m2) for n, m2 in enumerate(surfaces, 1))
    )
    listings += [
        listing(9),
        listing(9, nb_pieces=3),
        listing(10, nb_pieces=3, surface=100),
    ]
    listings += [listing(11, nb_pieces=None), listing(12, nb_pieces=None)]
    valuations = answer("comparable_listings", listings=listings)
    assert valuations[0] == (
        make_uuid(1),
        50.0,
        5,
        make_uuid(5),
        50 * (5 + 4 + 7 + 6 + 3) / 5,
    )
    assert valuations[7:] == [
        (make_uuid(8), 1600.0, 5, make_uuid(3), 200 * (3 + 7 + 5 + 1 + 4) / 5),
        (make_uuid(9), 2e5, 1, make_uuid(10), 1e5),
        (make_uuid(10), 2e5, 1, make_uuid(9), 4e5),
        (make_uuid(11), 2e5, 0, None, None),
        (make_uuid(12), 2e5, 0, None, None),
    ]


def test_price_outliers(answer):
    # Q1 and Q3 (the 5th and 15th of 20 values) are 100 and 120, so the IQR bounds are 70 and 150.
    prices_per_m2 = [69, 70, 99, 99, 100, *[110] * 9, 120, 121, 121, 121, 150, 151]
    rows = [("a", 50.0 * price) for price in prices_per_m2] + [
        ("b", 50.0 * price) for price in prices_per_m2[1:]
    ]
    assert answer(
        "price_outliers", listings=make_listings("code_insee price", *rows)
    ) == [
        (1, "a", 69.0, 100.0, 120.0, "low"),
        (20, "a", 151.0, 100.0, 120.0, "high"),
    ]


def test_listing_price_changes(answer):
    listings = [listing(1, price=price) for price in (100.0, 100.0, 80.0, -1.0, 80.0)]
    listings += [
        listing(2),
        listing(1, price=100.0, id=make_uuid(1).upper(), run_ts=at(-5)),
    ]
    assert answer("listing_price_changes", listings=listings) == [
        (make_uuid(1), 1, 3, at(0), 100.0, 80.0, 0.8),
        (make_uuid(1), 2, 7, at(-5), 80.0, 100.0, 1.0),
    ]


def test_risk_history(answer):
    levels = [
        (at(3), 1),
        (at(1), 1),
        (at(2), 1),
        (at(2), None),
        (at(2), 2),
        (at(2), 3),
        (at(4), 1),
    ]
    fields = "code_insee risque_inondation risque_industriel run_ts risque_sismique"
    feed = make_rows(fields, *(("a", True, False, *row) for row in levels))
    feed += make_rows(fields, (None, True, True, at(1), 0))
    assert answer("risk_history", risk_feed=feed) == [
        ("a", 1, True, False, 1, at(1), at(2), 2),
        ("a", 2, True, False, 2, at(2), at(2), 1),
        ("a", 3, True, False, 3, at(2), at(3), 1),
        ("a", 4, True, False, 1, at(3), None, 2),
    ]


def test_rate_as_of(answer):
    rates = [
        (day(1), 9.0),
        (day(3), None),
        (day(5), math.nan),
        (None, 7.0),
        (day(1), 0.0),
    ]
    runs = [(at(24 * offset), 240_000.0) for offset in (0, 1, 4, 50)]
    assert answer(
        "rate_as_of",
        listings=make_listings("run_ts price", *runs, (at(0), math.inf)),
        rate_feed=make_rows("date_valeur taux_nominal_20ans", *rates),
    ) == [
        (1, day(0), None, 4.5, 0.00632649376, 1518.358503),
        (2, day(1), day(1), 0.0, 1 / 240, 1000.0),
        (3, day(4), day(1), 0.0, 1 / 240, 1000.0),
        (4, day(50), day(5), math.nan, math.nan, math.nan),
    ]


def test_stored_nan_rate_does_not_fall_back_to_older_rate(answer):
    schedule = answer(
        "loan_schedule_by_year",
        fact_listings=make_facts(
            "prix_acquisition date_creation", (240.0, at(0)), (240.0, at(24))
        ),
        ref_taux=make_rows(
            "id date_valeur taux_interet_moyen", (1, day(0), 0), (2, day(1), math.nan)
        ),
    )
    assert schedule[::20] == [
        (make_uuid(1), 1, 0.0, 12.0, 228.0),
        (make_uuid(2), 1, *[math.nan] * 3),
    ]


@pytest.mark.parametrize(
    ("rates", "payment", "cashflow"),
    [
        ([(day(9), 9.0), (day(-9), 0.0)], 1000.0, -150.0),
        ([(day(0), 0.0), (day(0), None)], 1518.36, -668.36),
        ([], 1518.36, -668.36),
    ],
)
def test_enrich_listings_uses_last_received_rate(answer, rates, payment, cashflow):
    (row,) = answer(
        "enrich_listings",
        listings=[listing(1, price=240_000.0, surface=None), listing(2, price=0.0)],
        rate_feed=make_rows("date_valeur taux_nominal_20ans", *rates),
        ref_georisques=[{"code_insee": COMMUNE, "risque_sismique": 2}],
    )
    assert row[5:] == (False, False, 2, True, payment, 1000.0, cashflow, 5.0, 4.0)
