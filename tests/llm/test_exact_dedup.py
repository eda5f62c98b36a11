"""Tests for Bloom filters and the exact deduplication built on them."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from brickyield.llm import queries
from brickyield.llm.bloom import BloomFilter
from brickyield.llm.exact_dedup import deduplicate_documents, find_duplicates
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

LONG_TEXT = generate_text(1, 100_000)
ROWS = [
    (5, "a b"),
    (3, "a \t\r\n\x0b\x0cb"),
    (9, "a\nb"),
    (4, "a b "),
    (6, "A b"),
    (7, "a\u00a0b"),
    (10, None),
    (11, ""),
    (12, "twice"),
    (12, "twice"),
    (None, "twice"),
    (None, "nameless"),
    (13, LONG_TEXT),
    (14, LONG_TEXT + "!"),
    (15, LONG_TEXT.replace(" ", "\n")),
]


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    keys = spark.range(200_000).union(spark.range(0, 200_000, 50)).repartition(7)
    keys = keys.union(spark.range(100_000).select(lit(1).cast("long")))
    is_candidate = BloomFilter.of_repeated(keys, "id").might_contain("id")
    candidate_keys = set(
        collect_sorted(spark.range(200_000).filter(is_candidate), "id")
    )
    duplicate_keys = {1, *range(0, 200_000, 50)}
    assert duplicate_keys <= candidate_keys
    assert len(candidate_keys - duplicate_keys) < 200


@pytest.mark.parametrize(("max_bytes", "most_others"), [(1 << 20, 100), (64, 100_000)])
def test_folded_bloom_filter_has_no_false_negatives(spark, max_bytes, most_others):
    bloom = BloomFilter.of(spark.range(4000), "id", max_bytes)
    matches = spark.range(104_000).filter(bloom.might_contain("id"))
    assert bloom.words.value.nbytes <= max_bytes
    assert matches.filter("id < 4000").count() == 4000
    assert matches.count() <= 4000 + most_others


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_keeps_one_row_per_duplicate_group(documents, filter_bytes):
    result = find_duplicates(documents(*ROWS), filter_bytes)
    assert collect_sorted(result, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 12, 3, False),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 3, 3, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (9, 3, 3, False),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (12, 12, 3, False),
        (12, 12, 3, True),
        (13, 13, 2, True),
        (14, 14, 1, True),
        (15, 13, 2, False),
    ]


def test_deduplication_preserves_all_columns(documents):
    expected = documents(*(ROWS[index] for index in (1, 3, 4, 5, 6, 8, 11, 12, 13)))
    deduplicated = deduplicate_documents(documents(*ROWS))
    assert deduplicated.columns == expected.columns
    assert deduplicated.sort("doc_id").collect() == expected.sort("doc_id").collect()


def test_digest_is_sha256_of_normalised_text(documents):
    normalised = (
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in EDGE_CASE_TEXTS
    )
    expected = [hashlib.sha256(text.encode()).hexdigest() for text in normalised]
    result = find_duplicates(documents(*EDGE_CASE_TEXTS))
    assert collect_sorted(result, "doc_id", "text_sha256") == list(enumerate(expected))


def test_unique_rows_are_not_shuffled(spark, capsys):
    docs = spark.range(100).select(col("id").alias("doc_id"), F.hex("id").alias("text"))
    deduplicate_documents(docs).explain()
    plan = capsys.readouterr().out
    first_branch = [line for line in plan.splitlines() if line.startswith("   :")]
    assert first_branch
    assert not any("Exchange" in line for line in first_branch)


def test_empty_input_returns_empty_result(documents):
    assert find_duplicates(documents()).isEmpty()
    assert deduplicate_documents(documents()).isEmpty()


@pytest.mark.whole_data
def test_exact_copies_matches_reference_sql(assert_equals_its_sql):
    assert_equals_its_sql(queries.exact_copies, "documents")
