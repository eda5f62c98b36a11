"""Tests for report edge cases and for reports that cannot be expressed in SQL."""

import math
from decimal import Decimal, localcontext

import numpy as np
import pytest

from brickyield.functions.listing import has_uuid, price_per_m2
from brickyield.reports import (
    adverts,
    dashboard,
    financing,
    market,
    sketches,
    valuation,
    yields,
)
from brickyield.selections import located_listings, valid_listings, with_department
from brickyield.sources.tables import read_table, read_tables
from tests.builders import COMMUNE, at, listing, collect_sorted, make_uuid


def bisect(is_below_root, low: str, high: str) -> Decimal:
    """Find the root of an equation by bisection with 50-digit precision."""
    with localcontext(prec=50):
        low, high = Decimal(low), Decimal(high)
        for _ in range(120):
            mid = (low + high) / 2
            low, high = (mid, high) if is_below_root(mid) else (low, mid)
        return low


def make_facts_df(tables, columns, *rows):
    records = (
        dict(zip(columns, row), listing_id=make_uuid(n)) for n, row in enumerate(rows)
    )
    return tables("fact_listings", *(row | {"code_insee": COMMUNE} for row in records))


def test_break_even_rates_match_bisection(tables):
    def solve(price, rent):
        price, payment = Decimal(price), Decimal(rent) - 150
        rate = bisect(
            lambda r: price * r / (1 - (1 + r) ** -240) < payment, "1e-20", "1e9"
        )
        return float(1200 * rate)

    solvable = [(2e5, 1415.3), (240_000.0, 1150.01), (1.6, 5000.0), (1e8, 1e6)]
    unsolvable = [(240_000.0, 1150.0), (1e5, -5.0)]
    invalid = [(0.0, 900.0), (1e5, math.nan)]
    facts = make_facts_df(
        tables, ("prix_acquisition", "loyer_estime"), *solvable, *unsolvable, *invalid
    )
    rates = collect_sorted(
        financing.break_even_rates(facts), "listing_id", "break_even_pct"
    )
    expected = [pytest.approx(solve(*case), rel=1e-9) for case in solvable]
    assert [rate for _, rate in rates] == [*expected, None, None]


def test_annualized_returns_match_bisection_on_monthly_cashflows(tables):
    def solve(price, cashflow):
        price, cashflow = Decimal(price), Decimal(cashflow)

        def has_positive_npv(factor):
            present_value = (
                sum(cashflow / factor**month for month in range(1, 241))
                + price / factor**240
            )
            return present_value > price * Decimal("0.08")

        return float(bisect(has_positive_npv, "1e-12", "1e9") ** 12)

    cashflows = [0.0, 1e-9, 300.0, -300.0, -92_000 / 240, -5000.0, -99_999.0, 1e9]
    cases = [(1e5, cashflow) for cashflow in cashflows]
    invalid = [(1e5, -1e5), (None, 1.0)]
    facts = make_facts_df(tables, ("prix_acquisition", "cashflow"), *cases, *invalid)
    factors = collect_sorted(
        financing.annualized_returns(facts), "listing_id", "annual_factor"
    )
    expected = [solve(*case) for case in cases]
    assert [factor for _, factor in factors] == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.mark.parametrize("rate_pct", [3.7, 0.0, -1.0])
def test_loan_is_fully_amortized(tables, rate_pct):
    facts = make_facts_df(
        tables, ("prix_acquisition", "date_creation"), (123_456.78, at(0))
    )
    rate = {"id": 1, "date_valeur": at(0).date(), "taux_interet_moyen": rate_pct}
    years = (
        financing.yearly_amortization_schedules(facts, tables("ref_taux", rate))
        .sort("loan_year")
        .collect()
    )
    assert (len(years), years[-1].closing_balance) == (20, 0.0)
    assert sum(year.principal_paid for year in years) == pytest.approx(123_456.78)
    assert {year.interest_paid > 0 for year in years} == {rate_pct > 0}


def test_pareto_frontier_keeps_ties(tables):
    offers = (1.0, 5.0), (1.0, 5.0), (1.0, 4.0), (2.0, 5.0), (3.0, 6.0)
    facts = make_facts_df(tables, ("prix_acquisition", "loyer_estime"), *offers)
    locations = tables("dim_location", {"code_insee": COMMUNE, "departement": "01"})
    frontier = yields.pareto_optimal_facts(facts, locations)
    assert collect_sorted(frontier, "listing_id") == [
        make_uuid(0),
        make_uuid(1),
        make_uuid(4),
    ]


def test_peer_lookback_window_is_exactly_one_week(tables):
    peers = [listing(n) for n in range(10)]
    low_priced = [
        listing(n, price=1e5, run_ts=at(hours))
        for n, hours in enumerate((0, 168, 168.001))
    ]
    below_market = valuation.find_below_market_listings(
        tables("listings", *peers, *low_priced)
    )
    assert collect_sorted(below_market, "run_ts", "n_peers") == [(at(168), 11)]


def test_session_splits_only_when_gap_exceeds_one_week(tables):
    rows = [listing(1, run_ts=at(hours)) for hours in (0, 0, 168, 336.001)]
    sessions = adverts.sessionize_adverts(tables("listings", *rows))
    assert collect_sorted(sessions, "spell_no", "n_runs", "days_listed") == [
        (1, 2, 7.0),
        (2, 1, 0.0),
    ]


def test_repost_matching_is_transitive_and_ignores_blank_descriptions(tables):
    descriptions = [
        (3, "a"),
        (2, "a"),
        (2, "b"),
        (1, "b"),
        (4, "  "),
        (5, "  "),
        (6, "A"),
    ]
    rows = [listing(number, description=text) for number, text in descriptions]
    groups = (
        adverts.assign_property_ids(tables("listings", *rows))
        .sort("listing_id")
        .collect()
    )
    assert [row[1:] for row in groups] == [(make_uuid(3), 3)] * 3 + [
        (make_uuid(n), 1) for n in (4, 5, 6)
    ]


@pytest.mark.whole_data
@pytest.mark.parametrize(
    "series", [dashboard.listings_per_hour, dashboard.indicator_trend]
)
def test_time_series_are_sorted_with_nulls_last(spark, data_dir, series):
    *times, last = [row[0] for row in series(spark, data_dir).collect()]
    assert times == sorted(times)
    assert last is None


@pytest.mark.whole_data
def test_price_index_matches_iterative_demeaning(spark, data_dir):
    pdf = located_listings(read_table(spark, data_dir, "listings")).toPandas()
    log_price = np.log(pdf["prix_m2"])
    day = pdf["run_ts"].dt.date
    day_effect = 0 * log_price
    for _ in range(60):
        commune_effect = (
            (log_price - day_effect).groupby(pdf["code_insee"]).transform("mean")
        )
        day_effect = (log_price - commune_effect).groupby(day).transform("mean")
    effects = day_effect.groupby(day).first().to_numpy()

    index = (
        market.mix_adjusted_price_index(spark, data_dir).sort("date_jour").toPandas()
    )
    np.testing.assert_allclose(
        index["price_index"], 100 * np.exp(effects - effects[0]), rtol=1e-9
    )
    assert list(index["nb_annonces"]) == list(day.groupby(day).size())


@pytest.mark.whole_data
def test_approx_price_quantiles_have_rank_error_within_one_percent(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    listings, locations = read_tables(spark, dataset_dir, "listings", "dim_location")
    located = with_department(valid_listings(listings), locations)
    prices_by_group = {}
    for department, price in located.sort(price_per_m2())[
        "departement", price_per_m2()
    ].collect():
        prices_by_group.setdefault(("departement", department), []).append(price)
        prices_by_group.setdefault(("national", None), []).append(price)

    quantiles = sketches.approx_price_quantiles(spark, dataset_dir).collect()
    assert len(quantiles) == len(prices_by_group) * len(sketches.PERCENTILES)
    for level, department, pct, size, price in quantiles:
        prices = prices_by_group[level, department]
        min_rank = math.floor((pct - 1) * size / 100)
        max_rank = math.ceil((pct + 1) * size / 100)
        assert size == len(prices)
        assert prices[max(min_rank, 1) - 1] <= price <= prices[min(max_rank, size) - 1]


@pytest.mark.whole_data
def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    listings, locations = read_tables(spark, dataset_dir, "listings", "dim_location")
    observations = with_department(listings.where(has_uuid()), locations)
    ids_by_group = {}
    for department, run_ts, listing_id in observations[
        "departement", "run_ts", "id"
    ].collect():
        ids_by_group.setdefault((department, run_ts.toordinal()), []).append(
            listing_id.lower()
        )

    daily_counts = sketches.approx_distinct_listings(spark, dataset_dir).collect()
    assert len(daily_counts) == len(ids_by_group)
    for department, day, n_rows, distinct_day, distinct_week in daily_counts:
        week_ids = [
            ids_by_group.get((department, day.toordinal() - lag), [])
            for lag in range(7)
        ]
        assert n_rows == len(week_ids[0])
        assert distinct_day == pytest.approx(len(set(week_ids[0])), rel=0.05, abs=3)
        assert distinct_week == pytest.approx(
            len(set().union(*week_ids)), rel=0.05, abs=3
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(tables):
    counts = {"grande-é": 6000, "just in": 400, "just out": 299}
    codes = [code for code, count in counts.items() for _ in range(count)]
    codes += [f"small {n}" for n in range(20_000 - len(codes))] + [None] * 500
    listings = tables("listings", *({"code_insee": code} for code in codes))
    heavy_hitters = sketches.heavy_hitter_communes(listings.repartition(2))
    assert collect_sorted(heavy_hitters, "code_insee", "n_day", "estimated_count") == [
        ("grande-é", 20_000, pytest.approx(6000, abs=100)),
        ("just in", 20_000, pytest.approx(400, abs=100)),
    ]
