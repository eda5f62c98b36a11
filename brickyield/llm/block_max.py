"""Exact top-k dot products of sparse, non-negative vectors with a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All
posting lists are split at the same block boundaries, and each segment stores its maximum weight.
A search scores blocks in descending order of upper bound and terminates early once no remaining
block can reach the current k-th best score.
"""

import numpy as np

from brickyield.llm.batches import concat_ranges

# Scores are rounded to this many decimals so that summation order does not affect tie-breaking.
_DECIMALS = 12


class BlockMaxIndex:
    """An inverted index of postings given as parallel `rows`, `terms` and `weights` arrays.

    Bounds are tightest, and searches fastest, when similar rows have adjacent ids.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_rows: int = 64,
    ) -> None:
        order = np.lexsort((rows, terms))
        blocks, self._places = np.divmod(rows[order], block_rows)
        self._weights = weights[order]
        self._block_rows = block_rows
        self._block_count = blocks.max(initial=0) + 1

        segment_keys = terms[order].astype(np.int64) * self._block_count + blocks
        segment_keys, self._starts, self._sizes = np.unique(
            segment_keys, return_index=True, return_counts=True
        )
        self._terms, self._blocks = np.divmod(segment_keys, self._block_count)
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows matching any term, with scores; break ties by lowest row id."""
        starts = self._terms.searchsorted(terms)
        counts = self._terms.searchsorted(terms, side="right") - starts
        segments = concat_ranges(starts, counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._block_count
        )
        upper_bounds = upper_bounds.round(_DECIMALS)

        rows, scores = np.empty(0, int), np.empty(0)
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 4
        while len(pending_blocks):
            new_rows, new_scores = self._score(
                pending_blocks[:batch_size], segments, query_weights
            )
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) >= k:
                threshold = np.partition(scores, -k)[-k]
                rows = rows[scores >= threshold]
                scores = scores[scores >= threshold]
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= threshold
                ]
        top_k = np.lexsort((rows, -scores))[:k]
        return rows[top_k], scores[top_k]

    def _score(
        self, blocks: np.ndarray, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in `blocks` found in the query's posting list segments, with scores."""
        slots = np.full(self._block_count, -1)
        slots[blocks] = np.arange(len(blocks))
        slots = slots[self._blocks[segments]]
        segments = segments[slots >= 0]
        query_weights = query_weights[slots >= 0]
        slots = slots[slots >= 0]
        sizes = self._sizes[segments]
        postings = concat_ranges(self._starts[segments], sizes)
        score_indices = (
            np.repeat(slots * self._block_rows, sizes) + self._places[postings]
        )
        scores = np.bincount(
            score_indices, np.repeat(query_weights, sizes) * self._weights[postings]
        )
        hits = np.flatnonzero(scores)
        slots, row_offsets = np.divmod(hits, self._block_rows)
        return blocks[slots] * self._block_rows + row_offsets, scores[hits].round(
            _DECIMALS
        )
