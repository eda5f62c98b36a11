"""Tests for dashboard panels and yield reports, using hand-calculated expected values."""

import math

import pytest

from tests.builders import at, make_facts, make_listings, make_rows, make_uuid

NAMES = make_rows("code_insee ville", ("a", "Twin"), ("b", "Twin"), ("c", None))
DEPARTMENTS = make_rows("code_insee departement", ("a", "01"), ("b", "01"), ("c", "02"))


def test_city_dashboard(answer):
    facts = [("c", 10.0), ("c", None), ("c", 20.0)]
    facts += [("b", 1.0), ("a", None), (None, 2.0), ("Z", 3.0)]
    facts = make_facts("code_insee prix_acquisition", *facts)
    assert answer("city_dashboard", fact_listings=facts, dim_location=NAMES) == [
        (None, None, 1, 2.0, 5),
        ("Z", "Z", 1, 3.0, 2),
        ("a", "Twin", 1, None, 3),
        ("b", "Twin", 1, 1.0, 4),
        ("c", "c", 3, 15.0, 1),
    ]


def test_listings_per_hour(answer):
    facts = make_facts(
        "date_creation", (at(2),), (at(2.9999),), (at(3),), (at(7.5),), (None,)
    )
    expected = [(None, 1), (at(2), 2), (at(3), 1), (at(7), 1)]
    assert answer("listings_per_hour", fact_listings=facts) == expected


def test_indicator_trend(answer):
    facts = make_facts(
        "date_creation cashflow rentabilite_brute score_investissement",
        (at(1), -100.0, None, 4.0),
        (at(1), 50.0, 6.0, 8.0),
        (at(1.01), None, None, 6.0),
        (None, 1.0, 2.0, None),
    )
    assert answer("indicator_trend", fact_listings=facts) == [
        (None, 1.0, 2.0, None),
        (at(1), -25.0, 6.0, 6.0),
        (at(1.01), None, None, 6.0),
    ]


@pytest.mark.parametrize(
    ("yields", "expected"),
    [([4.0, None, 7.0], (3, 5.5)), ([None], (1, None)), ([], (0, None))],
)
def test_headline_kpis(answer, yields, expected):
    facts = make_facts("rentabilite_brute", *zip(yields))
    assert answer("headline_kpis", fact_listings=facts) == [expected]


@pytest.fixture(scope="module")
def contenders():
    """Return twelve fact rows for one commune. The top ten IDs are 4, 3, 2, then 5 to 11."""
    rows = [(None, 999.0), (6.0, None), (6.0, -5.0), (8.0, -9.0), *[(4.0, 0.0)] * 8]
    return make_facts(
        "code_insee score_investissement cashflow", *(("a", *row) for row in rows)
    )


def test_top_opportunities(answer, contenders):
    assert answer("top_opportunities", fact_listings=contenders) == [
        (make_uuid(2), 3, None, None, None, 6.0),
        (make_uuid(3), 2, None, None, -5.0, 6.0),
        (make_uuid(4), 1, None, None, -9.0, 8.0),
        *((make_uuid(n), n - 1, None, None, 0.0, 4.0) for n in range(5, 12)),
    ]


def test_top_opportunities_per_commune(answer, contenders):
    facts = contenders + make_rows(
        "listing_id code_insee", (make_uuid(20), "c"), (make_uuid(21), None)
    )
    top_rows = answer(
        "top_opportunities_per_commune", fact_listings=facts, dim_location=NAMES
    )
    assert [row[:4] for row in top_rows] == [
        *(
            ("a", rank, "Twin", make_uuid(n))
            for rank, n in enumerate([4, 3, 2, *range(5, 12)], start=1)
        ),
        ("c", 1, "c", make_uuid(20)),
    ]


def test_listing_details(answer):
    details = answer(
        "listing_details",
        fact_listings=make_facts(
            "code_insee property_id cashflow",
            ("a", "p", 1.0),
            ("x", "p", 2.0),
            (None, None, 3.0),
        ),
        dim_location=make_rows(
            "code_insee ville departement zone_tendu", ("a", "Ici", "01", True)
        ),
        dim_properties=make_rows(
            "property_id type_bien surface", ("p", "maison", 80), ("q", "", 9)
        ),
    )
    assert [(*row[:7], row[12]) for row in details] == [
        (make_uuid(1), "a", "Ici", "01", True, "maison", 80.0, 1.0),
        (make_uuid(2), "x", "x", None, None, "maison", 80.0, 2.0),
        (make_uuid(3), None, None, None, None, None, None, 3.0),
    ]


def test_yield_percentile_rank(answer):
    yields = [("a", 5.0), ("a", 5.0), ("a", 3.0), (None, 7.0), ("b", 4.0)]
    facts = make_facts(
        "code_insee rentabilite_brute", *yields, ("a", math.nan), ("a", None)
    )
    assert answer("yield_percentile_rank", fact_listings=facts) == [
        (make_uuid(1), 5.0, 2, 80.0, 1, 100.0),
        (make_uuid(2), 5.0, 2, 80.0, 1, 100.0),
        (make_uuid(3), 3.0, 5, 20.0, 3, 100 / 3),
        (make_uuid(4), 7.0, 1, 100.0, None, None),
        (make_uuid(5), 4.0, 4, 40.0, 1, 100.0),
    ]


def test_yield_cube_distinguishes_totals_from_null_dimensions(answer):
    cube = answer(
        "yield_cube",
        fact_listings=make_facts(
            "code_insee property_id prix_acquisition rentabilite_brute cashflow",
            ("a", "p", 100.0, 4.0, 0.0),
            ("a", "p", None, 6.0, 1.0),
            ("x", None, 400.0, None, 2.0),
        ),
        dim_location=make_rows("code_insee zone_tendu", ("a", True)),
        dim_properties=make_rows(
            "property_id type_bien dpe_class", ("p", "maison", None)
        ),
    )
    matched = (2, 1, 100.0, 5.0)
    unmatched = (1, 1, 400.0, None)
    grand_total = (3, 2, 250.0, 5.0)
    group_keys = [(True, "maison")] * 2 + [(True, None)] * 2 + [(None, "maison")] * 2
    assert cube[:12:2] == [(mask, None, None, None, *unmatched) for mask in range(6)]
    assert cube[1:12:2] == [
        (mask, *values, None, *matched) for mask, values in enumerate(group_keys)
    ]
    assert cube[12:] == [(mask, None, None, None, *grand_total) for mask in (6, 7)]


def test_rescore_with_local_yields(answer):
    yields = {
        "a": [8, 9, 12, 13, 14, 15],
        "b": [1, 2, 3, 7, math.nan],
        "c": [9, 9, 9, 9],
    }
    facts = [(code, float(value)) for code in yields for value in yields[code]]
    listings = [
        ("a", 120_000.0),
        ("b", 120_000.0),
        ("c", 120_000.0),
        (None, 120_000.0),
        ("a", 0.0),
    ]
    # Borrowing 120,000 at 4.5% over 240 months costs 759.179251 a month.
    assert answer(
        "rescore_with_local_yields",
        listings=make_listings("code_insee price", *listings),
        fact_listings=make_facts("code_insee rentabilite_brute", *facts),
        dim_location=DEPARTMENTS,
    ) == [
        (1, "commune", 12.0, 1200.0, 290.820749, 8.0),
        (2, "departement", 8.0, 800.0, -109.179251, 6.0),
        (3, "default", 5.0, 500.0, -409.179251, 4.0),
        (4, "default", 5.0, 500.0, -409.179251, 4.0),
    ]


def test_financing_scenarios(answer):
    listings = make_listings(
        "code_insee price", ("a", 1e5), ("b", 2e4), ("x", 1e5), ("c", None)
    )
    rows = answer("financing_scenarios", listings=listings, dim_location=DEPARTMENTS)
    scenarios = {(row[0], row[1].expected, *row[2:4]): row[4:] for row in rows}
    assert [row[0] for row in rows] == [None] * 45 + ["01"] * 45
    # 100,000 costs 399.936327 a month at 1.5% over 300 months, and 817.083455 at 5.5% over 180.
    assert scenarios[None, 1.5, 300, 9] == (1, 0, 0, 750 - 399.936327 - 150)
    assert scenarios["01", 1.5, 300, 9] == (1, 1, 0, 0.6 * (750 - 399.936327) - 150)
    assert scenarios["01", 5.5, 180, 9] == (0, 2, 0, 0.6 * (750 - 817.083455) - 150)
    assert scenarios["01", 5.5, 180, 5] == (0, 0, 2, 250 - 0.6 * 817.083455 - 150)


def test_risk_exposure_by_department(answer):
    facts = [
        ("a", 1.0, 4.0),
        ("a", 2.0, None),
        ("b", 4.0, 6.0),
        ("c", 8.0, 7.0),
        (None, 16.0, 9.0),
    ]
    facts += [("a", 0.0, 99.0), ("a", math.inf, 99.0)]
    assert answer(
        "risk_exposure_by_department",
        fact_listings=make_facts(
            "code_insee prix_acquisition rentabilite_brute", *facts
        ),
        dim_location=DEPARTMENTS,
        ref_georisques=make_rows(
            "code_insee risque_inondation risque_industriel risque_sismique",
            ("a", True, False, 3),
            ("b", None, None, 2),
            ("c", False, True, None),
        ),
    ) == [
        (None, 1, 16.0, 0.0, 0.0, 0.0, 16.0, None, None),
        ("01", 3, 7.0, 3.0, 0.0, 3.0, 0.0, 4.0, 6.0),
        ("02", 1, 8.0, 0.0, 8.0, 0.0, 0.0, 7.0, None),
    ]
