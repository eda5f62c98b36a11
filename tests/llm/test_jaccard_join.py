"""Tests for the MinHash similarity join against a brute-force all-pairs reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from brickyield.llm import jaccard_join, queries
from brickyield.llm.jaccard_join import JaccardJoin
from brickyield.llm.minhash import Banding, hash_shingles
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, generate_text

RESULT_COLUMNS = ("doc_id", "class_id", "class_size", "n_links", "n_text_links")


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def brute_force(rows: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    word_lists = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    adjacency, clusters = [[] for _ in rows], [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        intersection_size = len(shingles[i] & shingles[j])
        if 5 * intersection_size >= 4 * (
            len(shingles[i]) + len(shingles[j]) - intersection_size
        ):
            adjacency[i].append(j)
            adjacency[j].append(i)
            if j not in clusters[i]:
                merged = clusters[i] | clusters[j]
                clusters = [
                    merged if n in merged else cluster
                    for n, cluster in enumerate(clusters)
                ]
    return sorted(
        (
            doc_id,
            min(rows[member][0] for member in clusters[n]),
            len(clusters[n]),
            len(adjacency[n]),
            len({texts[j] for j in adjacency[n]} - {texts[n]}),
        )
        for n, (doc_id, _) in enumerate(rows)
    )


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 60_000)
    shared_prefix = generate_text(3, 60)
    texts = [
        *(replace_random_words(base_text, n, 1 + n % 6) for n in range(120)),
        *[base_text] * 60,
        base_text.upper().replace(" ", "\n"),
        *(numbered_words(8 * n, 8 * n + 100) for n in range(25)),
        *(f"{shared_prefix} {generate_text(n, n % 25)}" for n in range(100, 160)),
        *(numbered_words(1000, 1000 + size) for size in (104, 84, 67)),
        *(
            long_text,
            replace_random_words(long_text, 1, 500),
            long_text[:9000] + generate_text(4, 50_000),
        ),
        *EDGE_CASE_TEXTS,
        *("few words", "Few  words", "few words more"),
    ]
    return [*enumerate(texts), (7, texts[7]), (7, "another text under the same id")]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_chooses_most_selective_banding_that_meets_target_recall(threshold):
    banding = Banding.for_recall(threshold, 0.999, 144)
    assert banding.bands * banding.rows <= 144
    assert banding.recall(threshold) >= 0.999
    assert (
        Banding(144 // (banding.rows + 1), banding.rows + 1).recall(threshold) < 0.999
    )


def test_unreachable_recall_raises_value_error():
    with pytest.raises(ValueError, match="cannot give"):
        Banding.for_recall(0.1, 0.999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    banding = Banding(bands=23, rows=6)
    texts = [
        numbered_words(200 * n, 200 * n + size)
        for n in range(2000)
        for size in (104, 84)
    ]
    hashes = banding.band_hashes(*hash_shingles(pa.array(texts), 5))
    bands = np.array(hashes.to_pylist())
    collisions = bands[::2] == bands[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.01)
    assert collisions.any(axis=1).mean() >= 0.997


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(block_texts=16, block_bytes=50_000)]
)
def test_clusters_and_link_counts_match_brute_force(documents, rows, join):
    assert collect_sorted(
        join.classes(documents(*rows)), *RESULT_COLUMNS
    ) == brute_force(rows)


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(block_texts=16)])
def test_keeps_one_unmodified_row_per_cluster(documents, rows, join):
    null_id_rows = [(None, rows[0][1]), (None, "only this row has these words")]
    docs = documents(*rows, *null_id_rows)
    deduplicated = join.drop_near_copies(docs)
    clusters = {(class_id, size) for _, class_id, size, *_ in brute_force(rows)}
    assert collect_sorted(deduplicated, "doc_id") == [
        None,
        *sorted(class_id for class_id, _ in clusters),
    ]
    assert deduplicated.columns == docs.columns
    assert set(deduplicated.collect()) <= set(docs.collect())


def test_dense_cluster_is_counted_without_pairwise_verification(
    spark, documents, monkeypatch
):
    verified_row_count = spark.sparkContext.accumulator(0)
    original_verify = jaccard_join.verify_tile
    monkeypatch.setattr(
        jaccard_join,
        "verify_tile",
        lambda tile, *args: verified_row_count.add(len(tile))
        or original_verify(tile, *args),
    )
    near_duplicates = documents(
        *(f"{numbered_words(0, 300)} visitor{n}" for n in range(2000))
    )
    result = JaccardJoin(block_texts=50).classes(near_duplicates)
    assert result.drop("doc_id").distinct().collect() == [(0, 2000, 1999, 1999)]
    assert verified_row_count.value == 0


def test_handles_single_document_and_empty_input(documents):
    assert JaccardJoin().classes(documents("one text")).collect() == [(0, 0, 1, 0, 0)]
    assert JaccardJoin().classes(documents()).isEmpty()


@pytest.mark.whole_data
def test_near_copy_classes_matches_brute_force(spark, data_dir):
    rows = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(
        queries.near_copy_classes(spark, data_dir), *RESULT_COLUMNS
    ) == brute_force(rows)
