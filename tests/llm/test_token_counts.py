"""Tests for token ids and cached token counts, compared with the reference tokenizer libraries."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brickyield.llm import queries, tokenizing
from brickyield.llm.token_counts import TokenCountCache
from brickyield.llm.tokenizing import SharedTokenizer, tokenizer_path
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_fuzz_texts, generate_text


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCountCache(spark, str(tmp_path / "cache"))


@pytest.fixture(scope="module")
def byte_file():
    return tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.mark.parametrize("memo_bytes", [0, 1 << 30])
def test_per_word_encoding_matches_full_text_encoding(
    spark, byte_file, library_ids, monkeypatch, memo_bytes
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", memo_bytes)
    tokenizer = SharedTokenizer.load(spark, byte_file)
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [""],
        generate_fuzz_texts(1, 5000),
        generate_fuzz_texts(2, 5000),
    ):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
            map(library_ids, texts)
        )


def test_tokenizer_with_multiword_tokens_encodes_full_text(spark, byte_file, tmp_path):
    reference = Tokenizer.from_file(byte_file)
    reference.add_tokens(["ice cream"])
    reference.enable_truncation(2)
    reference.save(str(tmp_path / "spanning.json"))
    reference.no_truncation()
    tokenizer = SharedTokenizer.load(spark, str(tmp_path / "spanning.json"))
    text = "more ice cream for all"
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        reference.encode(text).ids
    ]


def test_unsupported_tokenizer_format_raises(spark):
    with pytest.raises(ValueError, match="neither"):
        SharedTokenizer.load(spark, "ranks.txt")


def test_counts_tokens_for_every_row_without_truncation(
    cache, documents, byte_file, library_ids
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400_000)]),
        *[(50, "again")] * 300,
        (None, "no id"),
    ]
    counts_df = cache.count_tokens(documents(*rows), byte_file)
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == [
        expected[-1],
        *expected[:-1],
    ]
    assert cache.table.read().count() == len({text or "" for _, text in rows})


def test_only_cache_misses_are_encoded_and_appended(cache, documents, byte_file):
    cache.count_tokens(documents("one", "one two"), byte_file)
    # Overwrite cached counts with a sentinel to distinguish cache hits from computed values.
    cache.table.replace(cache.table.read().withColumn("n_tokens", lit(-1)))
    counts_df = cache.count_tokens(
        documents("one two", "a b c", "a b c", "a b c d"), byte_file
    )
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == [
        (0, -1),
        (1, 3),
        (2, 3),
        (3, 4),
    ]
    assert collect_sorted(cache.table.read(), "n_tokens") == [-1, -1, 3, 4]


def test_counts_are_cached_per_tokenizer_version(cache, documents, byte_file, tmp_path):
    text = "Unbelievably, 1234 WORDS  differ."
    revised_config = json.loads(Path(byte_file).read_bytes())
    revised_config["model"]["merges"] = []
    (tmp_path / "revised.json").write_text(json.dumps(revised_config))
    files = [
        byte_file,
        str(tmp_path / "revised.json"),
        tokenizer_path("word_bpe_49k.json"),
    ]
    expected = {
        file: len(Tokenizer.from_file(file).encode(text, add_special_tokens=False))
        for file in files
    }
    model_path = tokenizer_path(queries.PIECE_TOKENIZER)
    expected[model_path] = len(
        SentencePieceProcessor(model_file=model_path).encode(text)
    )
    actual = [
        cache.count_tokens(documents(text), file).first().n_tokens for file in expected
    ]
    assert actual == list(expected.values())
    assert cache.table.read().count() == 4


def test_empty_input_produces_no_counts(cache, documents, byte_file):
    assert cache.count_tokens(documents(), byte_file).isEmpty()


@pytest.mark.whole_data
def test_document_token_counts(spark, data_dir, library_ids):
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    reference_counts = [(doc_id, len(library_ids(text))) for doc_id, text in texts]
    counts_df = queries.document_token_counts(spark, data_dir)
    expected = [
        (doc_id, n_tokens, n_tokens > 1024) for doc_id, n_tokens in reference_counts
    ]
    assert collect_sorted(counts_df, "doc_id", "n_tokens", "over_limit") == expected
