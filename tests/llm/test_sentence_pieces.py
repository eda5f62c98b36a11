"""Tests for round trips and parity of the trie-based encoder with the SentencePiece library."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from brickyield.llm import queries
from brickyield.llm.sentence_pieces import PieceEncoder, SentencePieceTokenizer
from brickyield.llm.tokenizing import tokenizer_path
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_fuzz_texts, generate_text
from tests.llm.piece_files import BPE, UNIGRAM, USER_DEFINED, WORD, build_model_file


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def round_trip(spark, documents):
    def encode_and_decode(path, texts):
        tokenizer = SentencePieceTokenizer(spark, str(path))
        encoded_df = documents(*texts).withColumn("ids", tokenizer.encode("text"))
        rows = encoded_df.select("doc_id", "ids", tokenizer.decode("ids")).collect()
        return [tuple(row[1:]) for row in sorted(rows)]

    return encode_and_decode


def test_ids_match_reference_and_decode_to_original_text(round_trip, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(3, 3000),
        generate_text(1, 400_000),
        " " * 70,
        *["twice"] * 2,
    ]
    reference = SentencePieceProcessor(model_file=model)
    assert round_trip(model, texts) == [
        (reference.encode(text or ""), text or "") for text in texts
    ]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_small_models_with_tied_scores_and_unknown_characters(
    round_trip, tmp_path, algorithm
):
    rng = random.Random(algorithm)
    stems = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(70)]
    pieces = sorted({*"▁abc", *(rng.choice(["", "▁"]) + stem for stem in stems)})
    path = tmp_path / "small.model"
    path.write_bytes(
        build_model_file({piece: -rng.randint(1, 9) for piece in pieces}, algorithm)
    )

    texts = [
        "".join(rng.choices("aaabbbccc  é", k=rng.randint(0, 40))) for _ in range(2000)
    ]
    reference = SentencePieceProcessor(model_file=str(path))
    assert round_trip(path, texts) == [
        (ids, reference.decode(ids)) for ids in reference.encode(texts)
    ]


def test_shared_prefix_is_scored_once(model, monkeypatch):
    encoder = PieceEncoder(Path(model).read_bytes())
    visited = []
    original_child = encoder._child
    monkeypatch.setattr(
        encoder,
        "_child",
        lambda *args: visited.append(args[1]) or original_child(*args),
    )
    encoder.walk_trie([" walking", " talk", " walk", " walked"])
    assert "".join(visited) == " talk" + "walk" + "ed" + "ing"


def test_decode_handles_special_null_and_invalid_ids(spark, tables, model):
    reference = SentencePieceProcessor(model_file=model)
    word_ids = reference.encode("word")
    truncated_utf8_ids = reference.piece_to_id(["<0xE2>", "<0x82>"])
    id_lists = [
        [],
        [1, *word_ids, 2, *word_ids],
        [0, *word_ids],
        truncated_utf8_ids + word_ids,
    ]
    cases = [(ids, reference.decode(ids)) for ids in id_lists]
    cases += [
        (None, None),
        ([None, *word_ids], "word"),
        ([-1, 10**6], reference.decode([0, 0])),
    ]
    df = tables.of("ids array<int>", *((ids,) for ids, _ in cases))
    assert (
        df.select("ids", SentencePieceTokenizer(spark, model).decode("ids")).collect()
        == cases
    )


@pytest.mark.parametrize("settings", [(WORD,), (BPE, USER_DEFINED)])
def test_unsupported_model_raises(spark, tmp_path, settings):
    (tmp_path / "other.model").write_bytes(
        build_model_file({"▁": -1, "a": -2}, *settings)
    )
    with pytest.raises(ValueError, match="supported"):
        SentencePieceTokenizer(spark, str(tmp_path / "other.model"))


def test_empty_input_produces_no_rows(round_trip, model):
    assert round_trip(model, []) == []


@pytest.mark.whole_data
def test_all_documents_round_trip(spark, data_dir, model):
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    reference = SentencePieceProcessor(model_file=model)
    encoded = [(doc_id, reference.encode(text), text) for doc_id, text in texts]
    expected = [(doc_id, ids, len(ids), text, True) for doc_id, ids, text in encoded]
    assert (
        sorted(queries.sentence_piece_round_trip(spark, data_dir).collect()) == expected
    )
