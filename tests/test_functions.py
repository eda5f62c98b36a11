"""Tests for column expressions: rounding, timestamps, data quality rules and HTML extraction."""

import math
import time
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from brickyield.functions import listing, numbers, times
from brickyield.functions.rate_page import _extract_index_cell_text, scraped_index
from tests.builders import at, make_rate_page, make_uuid

NEAR_TIES = st.integers(-(10**9), 10**9).map(lambda cents: (cents + 0.5) / 100)
AMOUNTS = st.lists(NEAR_TIES | st.floats(-1e9, 1e9), min_size=50, max_size=200)


@pytest.fixture(scope="module")
def evaluate(tables):
    def evaluate_expression(expression, data_type, values):
        df = tables.of(f"x {data_type}", *((value,) for value in values))
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(expression, data_type, cases):
        assert dict(zip(cases, evaluate(expression, data_type, cases))) == cases

    return assert_cases


@given(AMOUNTS)
@example([0.005, 0.015, 0.125, 0.375, -0.125, 2.675, 166.725, 1e300, math.inf])
@settings(max_examples=15, deadline=None, database=None)
def test_cents_nearest_matches_python_round(evaluate, amounts):
    assert evaluate(numbers.cents_nearest, "double", amounts) == [
        round(x, 2) for x in amounts
    ]


@given(AMOUNTS)
@example([0.0, 0.005, -0.001, 1.005, -2.675, 999_999_999_999.995, 1e12 + 0.125, 1e20])
@settings(max_examples=15, deadline=None, database=None)
def test_cents_half_up_matches_decimal_rounding(evaluate, amounts):
    expected = [
        float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for x in amounts
    ]
    assert evaluate(numbers.cents_half_up, "double", amounts) == expected


def test_cents_half_up_matches_spark_round_near_ties(spark):
    half_cents = spark.range(-200_000, 200_000).select(
        (col("id") * 1001 / 200).alias("half")
    )
    perturbed = array(*(col("half") * factor for factor in (1, 1 - 2**-53, 1 + 2**-52)))
    amounts = half_cents.select(explode(perturbed).alias("x"))
    assert amounts.filter(numbers.cents_half_up(col("x")) != F.round("x", 2)).isEmpty()


def test_null_nan_and_infinity_are_neither_finite_nor_positive(evaluate):
    values = [None, math.nan, math.inf, -math.inf, 0.0, 1.0]
    assert evaluate(numbers.is_finite, "double", values) == [False] * 4 + [True, True]
    assert evaluate(numbers.is_positive, "double", values) == [False] * 5 + [True]


def test_timestamps_in_dst_gap_are_not_shifted(check):
    gap_ts = at(2.5)
    check(times.hour_start, "timestamp_ntz", {gap_ts: at(2), None: None})
    check(times.batch_id_of, "timestamp_ntz", {gap_ts: "20250330_023000"})
    check(
        times.batch_time,
        "string",
        {"20250330_023000": gap_ts, "20250330_023000_7": gap_ts},
    )
    check(times.week_start, "timestamp_ntz", {gap_ts: date(2025, 3, 24)})
    check(times.epoch_micros, "timestamp_ntz", {gap_ts: 1_743_301_800_000_000})
    precise_ts = gap_ts.replace(microsecond=123_456)
    check(
        times.utc_wall_time, "timestamp", {precise_ts.replace(tzinfo=UTC): precise_ts}
    )


def test_strict_parsing_accepts_only_valid_iso_dates_and_timestamps(check):
    invalid_dates = [
        "2025-02-30",
        "2025-3-01",
        "2025-03-01 ",
        "2025-03-01\n",
        "01/03/2025",
        "",
    ]
    check(
        times.strict_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )
    invalid_times = [
        " 10:00:00",
        "T24:00:00",
        "T10:00:00Z",
        "T10:00:00.",
        "T10:00:00.1234567",
    ]
    valid_cases = {"2025-03-01T10:00:00.5": datetime(2025, 3, 1, 10, 0, 0, 500_000)}
    check(
        times.strict_time,
        "string",
        valid_cases | {f"2025-03-01{suffix}": None for suffix in invalid_times},
    )


def test_quality_bounds(tables):
    cases = {
        (11, 0.01): None,
        (500, 5_000_000.0): None,
        (10, 1.0): "surface",
        (501, 1.0): "surface",
        (None, None): "surface",
        (50, 0.0): "price",
        (50, 5_000_000.01): "price",
        (50, math.nan): "price",
        (50, None): "price",
    }
    df = tables.of("surface int, price double", *cases)
    results = df.select(listing.rejection_reason(), listing.is_valid()).collect()
    assert results == [(reason, reason is None) for reason in cases.values()]


def test_uuid_validation_is_case_insensitive_and_does_not_trim(tables):
    valid = [make_uuid(1), make_uuid(1).upper()]
    invalid = [make_uuid(1) + "\n", " " + make_uuid(1), make_uuid(1)[1:], "", None]
    df = tables.of("id string", *((value,) for value in valid + invalid))
    assert [row[0] for row in df.select(listing.has_uuid()).collect()] == [True] * 2 + [
        False
    ] * 5


def test_tokenization_preserves_accents_and_does_not_truncate(tables):
    text = "Côté JARDIN, jardin; vue\nrénové 🏡" + " x" * 5000 + " terrasse"
    df = tables.of("description string", (text,), (None,))
    words = [row[0] for row in df.select(listing.description_words(4)).collect()]
    assert words == [["côté", "jardin", "rénové", "terrasse"], []]


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_positions(tables):
    pairs = [("x", None), (None, "x"), ("x", ""), ("", "x"), ("", "x")]
    df = tables.of("a string, b string", *pairs)
    assert df.select(listing.fingerprint("a", "b")).distinct().count() == 4


@pytest.mark.parametrize("unit", ["<br><b>x</b>", "<p><b>x</b>", "<i>x</u>"])
def test_large_page_with_unclosed_tags_parses_in_linear_time(unit):
    start = time.process_time()
    assert (
        _extract_index_cell_text(unit * (10**6 // len(unit)) + make_rate_page("2"))
        == "2"
    )
    assert time.process_time() - start < 6


def test_index_extraction(check):
    # All pages are synthetic, and some are intentionally malformed.
    other_page = make_rate_page("9")
    cases = {
        make_rate_page("\n 2.05&nbsp;% "): 2.05,
        make_rate_page("<span>+2.</span><b>05 &#37;</b><!-- 7 -->"): 2.05,
        make_rate_page("-0.5 %"): -0.5,
        make_rate_page("2") + other_page: 2.0,
        f"<!-- {other_page} --><script>'{other_page}'</script>"
        + make_rate_page("2"): 2.0,
        "<DIV id=a CLASS='x card-body'><div>t</div><TABLE><TR><TD>1<TD>2</TABLE>3</DIV>": 2.0,
        '<div class="card-body"><table><td>2</td></table><table><td>9</td></table></div>': 2.0,
        other_page.replace("card-body", "card-body-title") + make_rate_page("2"): 2.0,
        other_page.replace("div", "section"): None,
        '<div class="card-body"><div>closed</div></div>' + other_page: None,
        '<div class="card-body"><table><tr><th>2</th></tr></table></div>': None,
        '<div class="card-body"><![nonsense[ <tab': None,
        make_rate_page("2,05 %"): None,
        make_rate_page("2.1 % (prov.)"): None,
        make_rate_page("nan"): None,
        make_rate_page(""): None,
        None: None,
    }
    check(lambda html: scraped_index(lit(200), html), "string", cases)
    check(lambda html: scraped_index(lit(503), html), "string", {other_page: None})
