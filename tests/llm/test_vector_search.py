"""Tests for top-k vector search, compared with brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from brickyield.llm import queries
from brickyield.llm.vector_search import CellSummary, top_inner_products
from tests.builders import collect_sorted

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


@pytest.fixture(scope="module")
def vectors(tables, cluttered):
    return lambda *rows: cluttered(
        tables.of("vec_id long, embedding array<double>", *rows)
    )


def brute_force(points: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-score, vec_id) for vec_id, score in enumerate(points @ points[query_id])
        )
        top_k = [(vec_id, -score) for score, vec_id in ranked if vec_id != query_id][:k]
        results += [
            (query_id, rank, *match) for rank, match in enumerate(top_k, start=1)
        ]
    return results


@pytest.mark.parametrize(("dimensions", "spread"), [(2, 4), (16, 60)])
def test_search_is_exact_with_ties_zero_vectors_and_duplicates(
    vectors, dimensions, spread
):
    rng = np.random.default_rng(dimensions)
    centres = rng.integers(-60, 60, (12, dimensions))
    points = centres[rng.integers(0, 12, 900)]
    points += rng.integers(-spread, spread, (900, dimensions))
    points[::3], points[14] = points[0], 0
    vectors_df = vectors(*enumerate(points.astype(float).tolist()))
    results_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 6, group_rows=16, lane_rows=100
    )
    assert collect_sorted(results_df, *RESULT_COLUMNS) == brute_force(
        points, range(0, 900, 7), 6
    )


def test_prunes_cells_that_cannot_reach_top_k():
    pivots = np.array([[10.0, 0], [0, 10], [-10, 0], [9, 1]])
    sizes = np.full(4, 50)
    radii = np.ones(4)
    norms = np.full(4, 11.0)
    summary = CellSummary(pivots, sizes, radii, norms, np.arange(4), pivots, k=1)
    query_group = pa.table({"group": [0], "vec_id": [99], "embedding": [[5.0, 0.0]]})
    assert summary.rings(query_group)["cell"].to_pylist() == [0, 3]


def test_skips_invalid_rows_and_handles_duplicate_and_ragged_vectors(vectors):
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan]),
        (10, [math.inf]),
        (None, [9.0]),
    ]
    vectors_df = vectors(
        (1, [1.0, 2.0]), (2, [3.0]), (2, [3.0]), (3, []), *invalid_rows
    )
    assert collect_sorted(
        top_inner_products(vectors_df, vectors_df, 20), *RESULT_COLUMNS
    ) == [
        *[(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0)],
        *[(2, 1, 1, 3.0)] * 2,
        *[(2, 2, 3, 0.0)] * 2,
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, 2, 0.0)],
    ]


def test_empty_queries_or_data_produce_no_results(vectors):
    vectors_df = vectors((1, [1.0]), (2, [2.0]))
    assert top_inner_products(vectors(), vectors_df, 3).isEmpty()
    assert top_inner_products(vectors_df, vectors(), 3).isEmpty()


@pytest.mark.whole_data
def test_nearest_embeddings_match_reference_sql(assert_equals_its_sql):
    assert_equals_its_sql(queries.nearest_embeddings, "embeddings")
