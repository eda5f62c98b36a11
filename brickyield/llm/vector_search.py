"""Exact top-k search by inner product, as a Voronoi kNN join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012).
Queries and data are assigned to the nearest of a few pivots. Per-cell summaries give a lower
bound on each query's k-th best score. The bounds define, for each query group, a distance range
(ring) around each pivot that contains all candidates. Only rows in those rings are shuffled to
the group.

Rows are ordered by cell and split into fixed-size chunks ("groups" of queries, "lanes" of data),
so small cells share a task, a skewed cell is spread over many, and task size is independent of
table size. The pivots only affect pruning; the result matches a brute-force search.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from brickyield.llm.batches import WorkerSingleton, lengths_to_offsets
from brickyield.operators.picks import top_per_key
from brickyield.sources.scratch import materialize

_SAMPLE_PER_PIVOT = 16
_PIVOT_ITERATIONS = 5
_SCORES_PER_BATCH = 1 << 21
# Bounds are widened by this fraction of the largest norm, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-6


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    max_pivots: int = 1024,
    group_rows: int = 1024,
    lane_rows: int = 16384,
) -> DataFrame:
    """Return up to `k` top matches per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both tables have an integer `vec_id` and a numeric array `embedding`. Ties go to the smaller
    id, and rows with the query's own id are excluded. A row is ignored if its id or vector is
    null or a component is null or not finite. Shorter vectors are padded with zeros. Inputs are
    not deduplicated: a duplicate data row can match twice, and a duplicate query returns its
    results twice.

    Args:
        max_pivots: Limits the data collected and broadcast: a sample of 16 vectors per pivot,
            and a summary of `k + 2` vectors per pivot.
        group_rows: Approximate number of queries per task.
        lane_rows: Approximate number of data rows per task.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    pivots = _choose_pivots(queries, vectors, max_pivots)
    queries = _assign_cells(queries, pivots)
    vectors = _assign_cells(vectors, pivots)
    cell_stats = _cell_statistics(vectors, len(pivots))
    summary = _build_cell_summary(vectors, pivots, cell_stats, k)

    queries = _assign_chunk_ids(
        queries, _cell_statistics(queries, len(pivots))[0], group_rows, "group"
    )
    rings = queries.groupBy("group").applyInArrow(
        lambda group: summary.get().rings(group),
        "group long, cell int, near double, far double",
    )
    lane_ids = expr(
        f"sequence(first div {lane_rows}, (first + size - 1) div {lane_rows})"
    )
    rings = _with_cell_offsets(rings, cell_stats[0]).withColumn(
        "lane", explode(lane_ids)
    )
    rings = materialize(rings.drop("first", "size"))

    candidates = _assign_chunk_ids(vectors, cell_stats[0], lane_rows, "lane").join(
        rings, ["cell", "lane"]
    )
    candidates = candidates.filter(col("distance").between(col("near"), col("far")))
    replicated_queries = queries.join(rings.select("group", "lane").distinct(), "group")
    cogroup_keys = ["group", "lane"]
    dim = pivots.shape[1]
    local_top_k = (
        replicated_queries.select(*cogroup_keys, "row_no", "vec_id", "embedding")
        .groupBy(*cogroup_keys)
        .cogroup(
            candidates.select(*cogroup_keys, "vec_id", "embedding").groupBy(
                *cogroup_keys
            )
        )
        .applyInArrow(
            lambda query_chunk, data_chunk: _compute_top_k(
                query_chunk, data_chunk, dim, k
            ),
            "row_no long, query_id long, vec_id long, score double",
        )
    )
    top_k = top_per_key(local_top_k, ["row_no"], [desc("score"), asc("vec_id")], k)
    return top_k.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


@dataclass(frozen=True)
class CellSummary:
    """Per-cell pivot, size, radius, maximum norm and the rows nearest the pivot (`witnesses`)."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    max_norms: np.ndarray
    witness_ids: np.ndarray
    witnesses: np.ndarray
    k: int

    def rings(self, query_chunk: pa.Table) -> pa.Table:
        """Return a query group's candidate cells and the pivot distance range to search in each."""
        queries = _to_matrix(query_chunk["embedding"], self.pivots.shape[1])
        norms = np.linalg.norm(queries, axis=1)[:, None]
        scale = max(norms.max(), self.max_norms.max()) or 1.0
        min_scores = (
            self._floors(queries, query_chunk["vec_id"].to_numpy())[:, None]
            - _BOUND_TOLERANCE * scale**2
        )

        # A row x scores at least min_score only if |q - x|^2 <= |q|^2 + |x|^2 - 2 * min_score.
        search_radii = (
            np.sqrt(np.maximum(norms**2 + self.max_norms**2 - 2 * min_scores, 0))
            + _BOUND_TOLERANCE * scale
        )
        pivot_dists = _pairwise_distances(queries, self.pivots)
        nearest_cells = pivot_dists.argmin(axis=1)
        nearest_dists = pivot_dists.min(axis=1, keepdims=True)
        inter_pivot_dists = (
            _pairwise_distances(self.pivots[nearest_cells], self.pivots)
            + _BOUND_TOLERANCE * scale
        )
        may_overlap_cell = (
            pivot_dists**2 - nearest_dists**2 <= 2 * inter_pivot_dists * search_radii
        )

        # Its score is also at most dot(q, p) + |q| |x - p|, where p is its pivot.
        score_gaps = min_scores - queries @ self.pivots.T
        inner_radii = np.maximum(
            pivot_dists - search_radii,
            score_gaps / np.maximum(norms, _BOUND_TOLERANCE * scale),
        )
        is_candidate = (
            may_overlap_cell
            & (inner_radii <= self.radii)
            & (norms * self.max_norms >= min_scores)
        )
        cells = np.flatnonzero(is_candidate.any(axis=0) & (self.sizes > 0))
        return pa.table(
            {
                "group": np.full(len(cells), query_chunk["group"][0].as_py()),
                "cell": cells.astype(np.int32),
                "near": np.where(is_candidate, inner_radii, np.inf).min(axis=0)[cells],
                "far": np.where(is_candidate, pivot_dists + search_radii, 0).max(
                    axis=0
                )[cells],
            }
        )

    def _floors(self, queries: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
        """Return each query's k-th best score over `witnesses`, a lower bound on the true one."""
        min_scores = np.full(len(queries), -np.inf)
        if len(self.witnesses) >= self.k:
            for batch in _parts(len(queries), len(self.witnesses)):
                scores = _scores(
                    queries[batch], query_ids[batch], self.witnesses, self.witness_ids
                )
                min_scores[batch] = np.partition(scores, -self.k, axis=1)[:, -self.k]
        return min_scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid = df.filter(col("vec_id").isNotNull() & is_finite_vector(col("embedding")))
    return valid.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )


def _choose_pivots(
    queries: DataFrame, vectors: DataFrame, max_pivots: int
) -> np.ndarray:
    """Choose about sqrt(n) pivots by running a few k-means iterations on a sample."""
    count, dim = (
        vectors.union(queries).agg(F.count("*"), F.max(size("embedding"))).first()
    )
    n_pivots = min(isqrt(count) + 1, max_pivots)
    dim = dim or 1
    sampled = vectors.orderBy(xxhash64("vec_id")).limit(n_pivots * _SAMPLE_PER_PIVOT)
    sample = _to_matrix(sampled.toArrow()["embedding"], dim)
    if not len(sample):
        return np.zeros((1, dim))
    pivots = sample[:n_pivots]
    for _ in range(_PIVOT_ITERATIONS):
        cells = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each row's unique `row_no`, `cell`, `distance` to the cell's pivot and `norm`."""
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)

    def assign_batch(embeddings: pa.Array) -> pa.Array:
        points = _to_matrix(embeddings, broadcast_pivots.value.shape[1])
        cells = _find_nearest_pivots(points, broadcast_pivots.value)
        distances = np.linalg.norm(points - broadcast_pivots.value[cells], axis=1)
        columns = [cells, distances, np.linalg.norm(points, axis=1)]
        return pa.StructArray.from_arrays(columns, ["cell", "distance", "norm"])

    assignment = arrow_udf(
        assign_batch, "struct<cell: int, distance: double, norm: double>"
    )("embedding")
    row_no = monotonically_increasing_id().alias("row_no")
    return materialize(
        df.withColumn("place", assignment).select(*df.columns, "place.*", row_no)
    )


def _cell_statistics(df: DataFrame, cell_count: int) -> np.ndarray:
    """Return a (3, cell_count) array of cell sizes, radii and maximum norms."""
    statistics = np.zeros((3, cell_count))
    cells = df.groupBy("cell").agg(F.count("*"), F.max("distance"), F.max("norm"))
    for cell, *values in cells.collect():
        statistics[:, cell] = values
    return statistics


def _build_cell_summary(
    vectors: DataFrame, pivots: np.ndarray, cell_stats: np.ndarray, k: int
) -> WorkerSingleton:
    nearest_to_pivot = top_per_key(
        vectors, ["cell"], [col("distance"), col("vec_id")], k + 1
    )
    ids, embeddings = nearest_to_pivot.select("vec_id", "embedding").toArrow().columns
    witnesses = ids.to_numpy(), _to_matrix(embeddings, pivots.shape[1])
    return WorkerSingleton(
        vectors.sparkSession, CellSummary, pivots, *cell_stats, *witnesses, k
    )


def _with_cell_offsets(df: DataFrame, cell_sizes: np.ndarray) -> DataFrame:
    """Add each cell's `size` and its start offset, `first`, when rows are ordered by cell."""
    cell_sizes = cell_sizes.astype(np.int64)
    cells = np.arange(len(cell_sizes), dtype=np.int32)
    offsets = pa.table(
        {
            "cell": cells,
            "first": lengths_to_offsets(cell_sizes)[:-1],
            "size": cell_sizes,
        }
    )
    return df.join(broadcast(df.sparkSession.createDataFrame(offsets)), "cell")


def _assign_chunk_ids(
    df: DataFrame, cell_sizes: np.ndarray, chunk_size: int, output_col: str
) -> DataFrame:
    """Assign rows to chunks of about `chunk_size` rows, by cell and then by hash within a cell."""
    chunk_id = expr(f"(first + pmod(xxhash64(row_no), size)) div {chunk_size}")
    return (
        _with_cell_offsets(df, cell_sizes)
        .withColumn(output_col, chunk_id)
        .drop("first", "size")
    )


def _compute_top_k(
    query_chunk: pa.Table, data_chunk: pa.Table, dim: int, k: int
) -> pa.Table:
    """Return the top `k` matches in `data_chunk` for each query in `query_chunk`."""
    data_chunk = data_chunk.sort_by("vec_id")
    queries = _to_matrix(query_chunk["embedding"], dim)
    query_ids = query_chunk["vec_id"].to_numpy()
    vectors = _to_matrix(data_chunk["embedding"], dim)
    vector_ids = data_chunk["vec_id"].to_numpy()
    k = min(k, len(vector_ids))
    query_indices = [np.empty(0, int)]
    match_indices = [np.empty(0, int)]
    match_scores = [np.empty(0)]
    for batch in _parts(len(queries), len(vector_ids)) if k else []:
        scores = _scores(queries[batch], query_ids[batch], vectors, vector_ids)
        kth_scores = np.partition(scores, -k, axis=1)[:, -k, None]
        is_top_k = scores >= kth_scores
        for row in np.flatnonzero(is_top_k.sum(axis=1) > k):
            ties = np.flatnonzero(scores[row] == kth_scores[row])
            is_top_k[row, ties[k - is_top_k[row].sum() :]] = False
        rows, columns = np.nonzero(is_top_k & (scores > -np.inf))
        query_indices.append(batch.start + rows)
        match_indices.append(columns)
        match_scores.append(scores[rows, columns])
    query_indices = np.concatenate(query_indices)
    return pa.table(
        {
            "row_no": query_chunk["row_no"].to_numpy()[query_indices],
            "query_id": query_ids[query_indices],
            "vec_id": vector_ids[np.concatenate(match_indices)],
            "score": np.concatenate(match_scores),
        }
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _parts(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices that split an `n_rows` x `n_columns` matrix into bounded-size batches."""
    batch_size = max(_SCORES_PER_BATCH // n_columns, 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _scores(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vector_ids: np.ndarray,
) -> np.ndarray:
    scores = queries @ vectors.T
    scores[query_ids[:, None] == vector_ids] = -np.inf
    return scores


def _pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    squared_dists = (
        (points**2).sum(axis=1)[:, None]
        + (other_points**2).sum(axis=1)
        - 2 * points @ other_points.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    cells = np.empty(len(points), np.int32)
    for batch in _parts(len(points), len(pivots)):
        cells[batch] = _pairwise_distances(points[batch], pivots).argmin(axis=1)
    return cells
