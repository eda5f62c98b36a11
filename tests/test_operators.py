"""Tests for the generic operators, checked against naive reference implementations."""

import random
import statistics
from math import ceil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from brickyield.operators import ranks
from brickyield.operators.components import connected_components
from brickyield.operators.fixed_effects import fit_day_effects
from brickyield.operators.joins import filter_new_rows, as_of_join
from brickyield.operators.json_records import decode_json
from brickyield.operators.ordered import (
    OrderedGroups,
    agg_following,
    before,
    agg_over_group,
)
from brickyield.operators.picks import first_per_key, last_per_key
from brickyield.schemas import DOUBLE, BOOLEAN, INT, STRING, build_schema
from tests.builders import at, collect_sorted

RECORD_SCHEMA = build_schema(s=STRING, i=INT, d=DOUBLE, b=BOOLEAN)


@pytest.fixture(scope="module")
def skewed(tables):
    """Return 3000 skewed rows: a third share a hot key, many have null keys, half share a run."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(
                ["hot", "hot", None, *(f"k{rng.randrange(300)}" for _ in range(3))]
            ),
            rng.choice([5, rng.randrange(10)]),
            seq,
            rng.choice([None, rng.randrange(50), rng.randrange(50)]),
        )
        for seq in rng.sample(range(10**12), 3000)
    ]
    return tables.of("key string, run int, seq long, value long", *rows).repartition(4)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("order", [["seq"], ["run", "seq"]])
def test_ordered_groups_match_native_window_functions(skewed, keys, order):
    value = col("value")
    actual = OrderedGroups.measure(skewed, keys, order).annotate(
        skewed,
        total=before(F.sum, value),
        previous=before(F.max, struct(*order)),
        low=agg_following(F.min, value),
        size=agg_over_group(F.sum, lit(1)),
    )
    window = Window.partitionBy(*keys)
    preceding_window = window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    expected = skewed.select(
        "*",
        F.sum(value).over(preceding_window),
        F.max(struct(*order)).over(preceding_window),
        F.min(value).over(following_window),
        count("*").over(window),
    )
    assert actual.sort("seq").collect() == expected.sort("seq").collect()


@pytest.mark.parametrize("order", [["seq"], ["run", "seq"]])
def test_window_partitions_stay_small_under_skew(skewed, order):
    groups = OrderedGroups.measure(skewed, ["key"], order)
    sizes = skewed.groupBy("key", when(groups.is_hot, groups.block)).count()
    assert max(collect_sorted(sizes, "count")) < skewed.count() / 25


def test_window_partitions_stay_small_when_merging_many_sketches(skewed):
    groups = OrderedGroups.measure(skewed.repartition(140), ["key"], ["seq"])
    sizes = skewed.groupBy("key", when(groups.is_hot, groups.block)).count()
    assert max(collect_sorted(sizes, "count")) < skewed.count() / 25


def test_order_statistics_are_exact(skewed):
    df = skewed.dropna(subset="value")
    distribution = ranks.value_distribution(df, ["key"], "value").groupBy("key")
    actual = distribution.agg(
        ranks.quantile("value", 0.25), ranks.median("value"), ranks.mean("value")
    )
    values_by_key = dict(
        df.groupBy("key").agg(sort_array(collect_list("value"))).collect()
    )
    assert {key: stats for key, *stats in actual.collect()} == {
        key: [
            values[ceil(len(values) / 4) - 1],
            statistics.median(values),
            statistics.mean(values),
        ]
        for key, values in values_by_key.items()
    }


def test_first_and_last_per_key_do_not_mix_values_across_rows(tables):
    df = tables.of(
        "k string, n int, v string", ("a", 1, "x"), ("a", 2, None), (None, 3, "y")
    )
    assert collect_sorted(first_per_key(df, ["k"], ["n"]), "k", "v") == [
        (None, "y"),
        ("a", "x"),
    ]
    assert collect_sorted(last_per_key(df, ["k"], ["n"]), "k", "v") == [
        (None, "y"),
        ("a", None),
    ]


def test_as_of_join_forward_fills_across_gaps_and_after_last_entry(tables):
    history = tables.of(
        "since timestamp_ntz, v int", (at(5), 1), (at(7), 2), (at(100), 3)
    )
    cases = {
        None: None,
        at(-50): None,
        at(4): None,
        at(5): 1,
        at(7): 2,
        at(99): 2,
        at(9000): 3,
    }
    df = tables.of("t timestamp_ntz", *((timestamp,) for timestamp in cases))
    assert collect_sorted(as_of_join(df, history, col("t"), "since"), "t", "v") == list(
        cases.items()
    )
    assert (
        collect_sorted(as_of_join(df, history.limit(0), col("t"), "since"), "v")
        == [None] * 7
    )


def test_filter_new_rows_excludes_existing_keys(spark):
    assert collect_sorted(
        filter_new_rows(spark.range(3, 7), spark.range(5), ["id"]), "id"
    ) == [5, 6]


def test_connected_components_handles_long_chains_and_large_stars(tables):
    nodes = random.Random(2).sample(range(10_000), 703)
    chain = nodes[:200]
    star = nodes[200:700]
    cycle = nodes[700:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (chain[1], chain[0]),
        (-1, -1),
    ]
    components = connected_components(tables.of("node long, neighbour long", *edges))
    expected = sorted(
        (node, min(group)) for group in (chain, star, cycle) for node in group
    )
    assert collect_sorted(components, "node", "component") == expected


def test_day_effects_match_dense_least_squares(tables):
    rng = random.Random(3)
    points = [(g, g // 4 + rng.randrange(3), rng.random()) for g in list(range(20)) * 6]
    disconnected = [(99, 30, 1.0), (99, 31, 2.0)]
    rows = [
        (group, at(24 * day).date(), value)
        for group, day, value in points + disconnected
    ]
    fitted = fit_day_effects(tables.of("g int, d date, v double", *rows), "g", "d", "v")

    groups, days, values = map(np.array, zip(*points))
    design_matrix = np.hstack([np.eye(7)[days][:, 1:], np.eye(20)[groups]])
    expected = np.linalg.lstsq(design_matrix, values)[0][:6]
    effects = [effect for _, effect in collect_sorted(fitted, "d", "effect")]
    assert effects == pytest.approx([0.0, *expected, None, None])


def test_decode_json_returns_null_for_fields_of_wrong_type(tables):
    cases = {
        '{"s": "é", "i": 1, "d": 2, "b": true, "extra": {"i": 9}}': ("é", 1, 2.0, True),
        '{"s": 75056, "i": 1.0, "d": "NaN", "b": 1}': (None, None, None, None),
        '{"i": {"i": [1]}, "d": "1.5", "b": "true", "s": "kept"}': (
            "kept",
            None,
            None,
            None,
        ),
        '{"s": {"s": "x"}, "i": 99999999999, "d": 1e3}': (None, None, 1000.0, None),
        " {}\t": (None, None, None, None),
    }
    decoded = decode_json(
        tables.of("t string", *((text,) for text in cases)), col("t"), RECORD_SCHEMA
    )
    assert decoded.collect() == [
        (text, *fields, True) for text, fields in cases.items()
    ]


def test_decode_json_requires_single_well_formed_object(tables):
    # These inputs are intentionally malformed.
    texts = [
        '{"i": 1',
        '{"i": 1} x',
        '{"i": 1}{}',
        '{"i": 1},{}',
        '{"i": 1}]',
        '{"i": 1,}',
    ]
    texts += [
        "{'i': 1}",
        '{"d": NaN}',
        '{"i": "x", "s": "a',
        '[{"i": 1}]',
        "null",
        "5",
        "",
        None,
    ]
    texts += ['{"i": 1},null] junk', '{"i": 1},{}] junk', '{"i": 1},{"_seal": 0}] junk']
    decoded = decode_json(
        tables.of("t string", *((text,) for text in texts)), col("t"), RECORD_SCHEMA
    )
    assert decoded.collect() == [
        (text, None, None, None, None, False) for text in texts
    ]
