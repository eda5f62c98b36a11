"""Tests that packing places every token exactly once, with no gaps and little padding."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit

from brickyield.llm import queries
from brickyield.llm.numbering import add_row_numbers
from brickyield.llm.packing import (
    assemble_sequences,
    pack,
    pack_with_splitting,
    plan_patterns,
    tokenize_and_chunk,
)
from brickyield.llm.tokenizing import tokenizer_path
from brickyield.session import at_most
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

PIECE_SCHEMA = "doc_id long, start long, length long"


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_lengths(chunks: list) -> list[int]:
    """Assert that offsets and sequence ids are contiguous, and return each sequence's length."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
@settings(deadline=None, database=None)
def test_plan_matches_histogram_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 40)
    planned_counts = Counter()
    for pattern in patterns:
        assert (
            sum(length * repeats for length, repeats in pattern.runs)
            == pattern.filled
            <= 40
        )
        planned_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert planned_counts == histogram
    assert len(patterns) <= 3 * len(histogram)


def test_plan_assigns_each_length_to_shortest_pack():
    plan = {
        pattern.runs: pattern.count
        for pattern in plan_patterns({8: 5, 6: 3, 3: 2, 2: 1}, 10)
    }
    assert plan == {((8, 1),): 5, ((6, 1), (3, 1)): 2, ((6, 1), (2, 1)): 1}


def test_sequences_contain_all_document_tokens(documents, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000), "a" + " a" * 14]),
        *[(20, "b c")] * 40,
    ]
    rows.append((None, "without an id"))
    chunks_df = tokenize_and_chunk(
        documents(*rows), tokenizer_path(queries.BYTE_TOKENIZER), 16, 50256
    )
    packed_df = pack(chunks_df, 16)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 16, pad_id=7).collect()
    }
    packed_chunks = packed_df.collect()

    for sequence_id, length in enumerate(sequence_lengths(packed_chunks)):
        assert sum(sequences[sequence_id].piece_lengths) == length
        assert sequences[sequence_id].token_ids[4 * length :] == as_bytes(
            [7] * (16 - length)
        )
    actual = Counter()
    for chunk in packed_chunks:
        ids = sequences[chunk.sequence_id].token_ids[4 * chunk.offset :][
            : 4 * chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(ids)] += 1
    encoded = [(doc_id, [*library_ids(text), 50256]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, len(ids), as_bytes(ids[start : start + 16]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 16)
    )


def test_packs_skewed_lengths_efficiently_and_preserves_other_columns(
    tables, cluttered
):
    rng = random.Random(1)
    length_choices = ([7, rng.randint(1, 64), rng.randint(1, 40)] for _ in range(6000))
    lengths = list(map(rng.choice, length_choices))
    chunks_df = cluttered(
        tables.of(PIECE_SCHEMA, *((n, 0, size) for n, size in enumerate(lengths)))
    )
    packed_df = pack(chunks_df.withColumn("offset", lit("replaced")), 64)
    packed_lengths = sequence_lengths(packed_df.collect())
    assert max(packed_lengths) <= 64
    assert sum(packed_lengths) == sum(lengths) >= 0.98 * 64 * len(packed_lengths)
    assert (
        packed_df.drop("offset", "sequence_id").sort("doc_id").collect()
        == chunks_df.collect()
    )


@pytest.mark.parametrize("words", [349, 599, 1024 + 849])
def test_splits_poorly_fitting_chunks_to_reduce_padding(documents, library_ids, words):
    text = "".join(random.Random(words).choices([" a", " the", " of"], k=words))
    duplicates_df = documents(*[text] * 1000)
    chunks_df = tokenize_and_chunk(
        duplicates_df, tokenizer_path(queries.BYTE_TOKENIZER), 1024, 0
    )
    packed_chunks = (
        pack_with_splitting(chunks_df, 1024).sort("doc_id", "start").collect()
    )
    packed_lengths = sequence_lengths(packed_chunks)
    assert sum(packed_lengths) >= 0.97 * 1024 * len(packed_lengths)

    reassembled = defaultdict(bytes)
    for chunk in packed_chunks:
        assert 4 * chunk.start == len(reassembled[chunk.doc_id])
        reassembled[chunk.doc_id] += chunk.token_ids
    assert reassembled == dict.fromkeys(range(1000), as_bytes([*library_ids(text), 0]))


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(tables, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(tables.of(PIECE_SCHEMA, (1, 0, 8), (2, 0, length)), 8)


def test_empty_input_produces_no_sequences(documents):
    chunks_df = tokenize_and_chunk(
        documents(), tokenizer_path(queries.BYTE_TOKENIZER), 16, 0
    )
    assert pack(chunks_df, 16).isEmpty()


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn("kind", least(col("id") % 5, lit(2)))
    numbered_rows = collect_sorted(
        add_row_numbers(df, "kind", ["id"]), "key", "number", "row"
    )
    group_sizes = {0: 600, 1: 600, 2: 1800}
    assert [row[:2] for row in numbered_rows] == [
        (key, n) for key in group_sizes for n in range(group_sizes[key])
    ]
    with at_most(spark, "spark.sql.shuffle.partitions", 1):
        repartitioned_df = add_row_numbers(df.repartition(3), "kind", ["id"])
        assert collect_sorted(repartitioned_df, "key", "number", "row") == numbered_rows


@pytest.mark.whole_data
def test_packing_manifest(spark, data_dir, library_ids):
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {doc_id: [*library_ids(text), 0] for doc_id, text in texts}
    chunks = queries.packing_manifest(spark, data_dir).collect()
    packed_lengths = sequence_lengths(chunks)
    assert max(packed_lengths) <= 1024
    assert (
        sum(packed_lengths)
        == sum(map(len, ids_by_doc.values()))
        >= 0.99 * 1024 * len(packed_lengths)
    )
    for chunk in chunks:
        expected_ids = ids_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(as_bytes(expected_ids))
