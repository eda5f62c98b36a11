"""Tests for block-max search against brute force, and toxicity on synthetic and held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from brickyield.llm import queries
from brickyield.llm.block_max import BlockMaxIndex
from brickyield.llm.terms import select_discriminative_terms, term_counts
from brickyield.llm.toxicity import drop_toxic, score_toxicity
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

# Made-up insults.
INSULTS = ["blarg", "frack", "gronk", "snurp", "zonk"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    words[::15] = (f"{rng.choice(INSULTS).title()}!" for _ in words[::15])
    return " ".join(words)


EXAMPLES = [
    (n, generate_toxic_text(n, 100) if n < 30 else generate_text(n, 100))
    for n in range(150)
]


@pytest.fixture(scope="module")
def labels(tables):
    edge_cases = [(0, 1), (None, 1), (40, None), (41, 7), (9999, 1)]
    return tables.of(
        LABEL_SCHEMA, *((n, int(n < 30)) for n, _ in EXAMPLES), *edge_cases
    )


@pytest.mark.parametrize("block_rows", [1, 8, 1000])
def test_index_search_matches_brute_force(block_rows):
    rng = np.random.default_rng(block_rows)
    matrix = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix.nonzero()], block_rows)
    for query in rng.integers(1, 4, (200, 31)) * (rng.random((200, 31)) < 0.1) / 4:
        scores = matrix @ query[:30]
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row]
        ]
        actual_rows, actual_scores = index.search(
            *query.nonzero(), query[query.nonzero()], 7
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(np.arange(6400), np.zeros(6400, int), np.arange(1.0, 6401))
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[0]) or original_score(*args),
    )
    assert index.search(np.array([0]), np.array([1.0]), 2)[0].tolist() == [6399, 6398]
    assert len(scored_blocks) <= 4


def test_selects_only_discriminative_terms(tables):
    spam = (True, "wibble " * 500)
    examples_df = tables.of(
        "marked boolean, text string", *((n < 30, text) for n, text in EXAMPLES), spam
    )
    assert select_discriminative_terms(examples_df, 1000).to_pylist() == INSULTS
    with pytest.raises(ValueError, match="fewer examples"):
        select_discriminative_terms(examples_df, 10)


def test_groups_rare_variants_by_stem_and_ignores_coincidental_prefixes(tables):
    positives = [
        (True, f"{generate_text(n, 60)} zonk grümb{chr(97 + n % 26)}{n}")
        for n in range(30)
    ]
    negatives = [
        (False, f"{generate_text(n, 60)} {'zone' * (n % 15 == 0)}")
        for n in range(30, 150)
    ]
    examples_df = tables.of("marked boolean, text string", *positives, *negatives)
    assert select_discriminative_terms(examples_df, 1000).to_pylist() == [
        "grümb*",
        "zonk",
    ]


def test_word_matches_most_specific_term(spark, documents):
    vocabulary = pa.array(["grü*", "grümb*", "grümble"])
    documents_df = documents("Grümble grümbled GRÜMB grün gr agrümble")
    vectors_df = documents_df.select(term_counts(spark, vocabulary).alias("vector"))
    assert vectors_df.select("vector.*").collect() == [
        ([0, 1, 2, 3, 4], [1, 2, 1, 4, 3])
    ]


def test_term_counts_are_case_insensitive_and_pool_out_of_vocabulary_words(
    spark, documents
):
    texts = "ZONK, «zonk» and blarg—zonked", "zonk", "nothing of the kind", None
    vectors_df = documents(*texts).select(
        term_counts(spark, pa.array(INSULTS)).alias("vector")
    )
    expected = [
        ([0, 4, 5, 6], [1, 2, 3, 3]),
        ([4, 5, 6], [1, 1, 1]),
        ([6], [1]),
        ([6], [1]),
    ]
    assert vectors_df.select("vector.*").collect() == expected


def test_scores_use_full_text_and_include_evidence(documents, labels):
    toxic_texts = [
        generate_toxic_text(900, 60),
        generate_toxic_text(901, 50_000),
        generate_text(902, 1000) + " " + generate_toxic_text(903, 3000),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(904, 50_000),
        generate_text(905, 3000) + " zonk",
    ]
    unseen_rows = [(1000 + n, text) for n, text in enumerate(toxic_texts + clean_texts)]
    scores_df = score_toxicity(documents(*EXAMPLES, *unseen_rows), labels).where(
        "doc_id >= 1000"
    )
    rows = scores_df.sort("doc_id").collect()
    assert [row.score > 0.9 for row in rows[:3]] == [True] * 3
    assert [0 < row.score < 0.1 for row in rows[3:]] == [True] * len(clean_texts)
    for row in rows[:3]:
        similarities = [example.similarity for example in row.evidence]
        assert similarities == sorted(similarities, reverse=True)
        assert row.evidence and all(example.doc_id < 30 for example in row.evidence)


def test_drops_toxic_rows_regardless_of_doc_id(documents, labels):
    clean_rows = [
        (None, generate_text(900, 80)),
        (500, None),
        *[(501, generate_text(901, 80))] * 2,
    ]
    toxic_rows = [
        (None, generate_toxic_text(902, 80)),
        (501, generate_toxic_text(903, 80)),
        *[(502, generate_toxic_text(904, 80))] * 100,
    ]
    filtered_df = drop_toxic(documents(*EXAMPLES, *clean_rows, *toxic_rows), labels)
    expected_df = documents(*EXAMPLES[30:], *clean_rows)
    assert filtered_df.sort("doc_id").collect() == expected_df.sort("doc_id").collect()


def test_scoring_handles_empty_labels_and_empty_corpus(documents, tables):
    scores = collect_sorted(
        score_toxicity(
            documents(generate_toxic_text(1, 50), None), tables.of(LABEL_SCHEMA)
        ),
        "score",
    )
    assert scores == pytest.approx([0, 0], abs=0.05)
    assert score_toxicity(documents(), tables.of(LABEL_SCHEMA, (1, 1))).isEmpty()


@pytest.mark.whole_data
def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    labels_df = queries.read_corpus_table(spark, str(data_root / "sf0.1"), "labels")
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores_df = queries.toxicity_scores(spark, str(tmp_path)).drop("evidence")
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()

    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() >= 0.95
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.85
    assert ((held_out_pdf.score - held_out_pdf.toxic) ** 2).mean() <= 0.02
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.toxic.mean(), abs=0.015
    )
