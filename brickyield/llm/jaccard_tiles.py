"""Verify the candidate pairs in a tile (a pair of blocks) using their full n-gram sets.

Pairs never leave the task. It emits link counts and a single edge for each linked text, which
yields the same connected components as the full set of links.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brickyield.llm.minhash import hash_shingles

TILE_RESULT_SCHEMA = (
    "node long, neighbour long, linked_texts long, linked_documents long"
)

_WORDS_PER_BATCH = 1 << 18


def find_core_members(block: pa.Table, width: int, core_threshold: float) -> pa.Table:
    """Return `node`, `copies` and `core` for each core member in a block.

    A text is a member if its similarity to the block's centre is at least `core_threshold`.
    """
    block = block.sort_by("is_centre").combine_chunks()
    indices = np.arange(len(block) - 1)
    similarities = _jaccard_similarities(
        block["text"].chunk(0), width, indices, np.full_like(indices, len(indices))
    )
    members = block.take(indices[similarities >= core_threshold])
    return pa.table(
        {"node": members["node"], "copies": members["copies"], "core": members["hub"]}
    )


def verify_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs and return link counts and one edge per linked text.

    A tile holds the texts in blocks `low` and `high` of one `hub`. Each row has a `node`, `block`,
    number of `copies`, `text`, nullable `core`, and `hubs` (the hub of its bucket in each band).
    """
    tile = tile.sort_by("node").combine_chunks()
    left, right = _candidate_pairs(tile)
    is_link = (
        _jaccard_similarities(tile["text"].chunk(0), width, left, right) >= threshold
    )
    left, right = left[is_link], right[is_link]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.append(left, right)
    dst = np.append(right, left)
    text_counts = np.bincount(src, minlength=len(tile))
    document_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    linked_rows = np.flatnonzero(text_counts)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "neighbour": nodes[_label_components(len(tile), src, dst)[linked_rows]],
            "linked_texts": text_counts[linked_rows],
            "linked_documents": document_counts[linked_rows],
        }
    )


def _candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs across the two blocks whose first shared bucket belongs to this hub.

    Pairs within the same core are excluded.
    """
    hub, low, high = (tile[name][0].as_py() for name in ("hub", "low", "high"))
    hubs = pc.list_flatten(tile["hubs"]).to_numpy().reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    low_rows = np.flatnonzero(blocks == low)
    high_rows = np.flatnonzero(blocks == high)

    cores = tile["core"].fill_null(-1).to_numpy()
    unmatched = (cores[low_rows, None] != cores[high_rows]) | (cores[high_rows] < 0)
    if low == high:
        unmatched &= low_rows[:, None] < high_rows
    assigned_to_hub = np.zeros_like(unmatched)
    for low_hubs, high_hubs in zip(hubs[low_rows].T, hubs[high_rows].T):
        band_matches = unmatched & (low_hubs[:, None] == high_hubs)
        assigned_to_hub |= band_matches & (low_hubs == hub)[:, None]
        unmatched ^= band_matches
        if not unmatched.any():
            break
    left, right = np.nonzero(assigned_to_hub)
    return low_rows[left], high_rows[right]


def _jaccard_similarities(
    texts: pa.Array, width: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's Jaccard similarity using per-text bitsets of the shared shingles."""
    if not len(left):
        return np.empty(0)
    is_paired = np.bincount(np.append(left, right), minlength=len(texts)) > 0
    dense_ids = is_paired.cumsum() - 1
    left = dense_ids[left]
    right = dense_ids[right]
    num_texts = is_paired.sum()

    hashes, offsets = hash_shingles(texts.filter(is_paired), width)
    shingle_ids = (
        pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    packed_ids = pc.unique(
        pa.array(
            shingle_ids * num_texts + np.repeat(np.arange(num_texts), np.diff(offsets))
        )
    )
    shingle_ids, text_ids = np.divmod(packed_ids.to_numpy(), num_texts)
    set_sizes = np.bincount(text_ids)

    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    columns = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((num_texts, is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (text_ids, columns // 64),
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )

    intersection_sizes = np.empty(len(left), np.int64)
    batch_size = max(_WORDS_PER_BATCH // bitsets.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        intersection_sizes[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _label_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component."""
    labels = np.arange(num_vertices)
    while (labels_differ := labels[src] != labels[dst]).any():
        src, dst = src[labels_differ], dst[labels_differ]
        np.minimum.at(labels, labels[src], labels[dst])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
