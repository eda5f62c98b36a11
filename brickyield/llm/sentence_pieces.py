"""SentencePiece encoding and decoding, using a Viterbi search that reuses common word prefixes.

Each task sorts its distinct, uncached normalised words, which is equivalent to a depth-first
traversal of their trie. The forward scores along the current branch are kept on a stack, so only
the characters after the prefix shared with the previous word need to be processed.

For a unigram model, the transition score is the piece's log-probability. For a BPE model, it is 0
if merging the characters of two adjacent pieces reproduces those pieces, and -inf otherwise.
Exactly one path has only valid transitions, and it is the BPE segmentation (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). Both model types thus match SentencePiece's own ids.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from brickyield.llm.batches import (
    WorkerSingleton,
    Words,
    as_list,
    map_texts,
    lengths_to_offsets,
)
from brickyield.llm.piece_model import PieceModel
from brickyield.llm.tokenizing import WordCache

# Unigram score penalty for an unknown character, relative to the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CACHED_STEPS = 1 << 17
_DECODED_ROWS = 256
_INVALID_BYTE = re.compile("[\udc80-\udcff]")

# Trie node: (longest suffix that is a prefix of a piece, best path's last piece, best path's score).
_Node = tuple[str, str, float]


class SentencePieceTokenizer:
    """Column functions that encode and decode using a unigram or BPE model file."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        model_proto = Path(model_path).read_bytes()
        PieceModel(model_proto).check_supported()
        self._encoder = WorkerSingleton(spark, PieceEncoder, model_proto)
        self._decoder = WorkerSingleton(spark, PieceDecoder, model_proto)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to ids, without BOS/EOS. Null or empty text gives an empty array."""
        encoder = self._encoder
        return map_texts(lambda texts: encoder.get().encode(texts), "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text, skipping null and control ids. A null array gives null.

        Decoding returns the normalised text, so U+2581, the model's whitespace marker, becomes a
        space. Out-of-vocabulary ids decode as the unknown token.
        """
        decoder = self._decoder

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODED_ROWS):
                    yield decoder.get().decode(batch.slice(start, _DECODED_ROWS))

        return arrow_udf(decode, "string")(ids)


class PieceEncoder:
    """Encodes texts inside a Spark task."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = PieceModel(model_proto)
        self._scores = self._model.scores
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._stems = {
            piece[: end + 1] for piece in self._scores for end in range(len(piece))
        }
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            self._separable[pair] = False

        score_transition = (
            self._merge_step if self._model.is_bpe else self._unigram_step
        )
        self._step = lru_cache(_CACHED_STEPS)(score_transition)
        self._arrivals = lru_cache(_CACHED_STEPS)(self._pieces_ending)
        self._memo = WordCache(self.walk_trie)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        normalised = pa.array(map(self._model.normalise, as_list(texts)), pa.string())
        encoded = self._memo.encode(Words.cut(normalised, self._starts_word))
        return (
            encoded if self._model.byte_ids else self._with_unknown_runs_fused(encoded)
        )

    def _starts_word(self, data: np.ndarray) -> np.ndarray:
        """Flag word boundaries where no piece spans the byte pair: spaces and most punctuation."""
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = self._separable[data[:-1], data[1:]]
        return is_word_start

    def walk_trie(self, words: list[str]) -> list[list[int]]:
        """Encode all normalised words in a single depth-first traversal of their trie."""
        branch: list[_Node] = [("", "", 0.0)]
        ids_by_word = {}
        for previous, word in pairwise(["", *sorted(words)]):
            prefix_length = len(commonprefix((previous, word)))
            del branch[prefix_length + 1 :]
            for character in word[prefix_length:]:
                branch.append(self._child(branch, character))
            ids_by_word[word] = self._trace_back(branch)
        return [ids_by_word[word] for word in words]

    def _child(self, branch: list[_Node], character: str) -> _Node:
        """Compute the child node for `character`, breaking score ties by the longest last piece."""
        prefix, pieces = self._arrivals(branch[-1][0] + character)
        best_piece, best_score = character, -inf
        for piece in pieces:
            _, previous_piece, score = branch[-len(piece)]
            if score > best_score:
                score += self._step(previous_piece, piece)
                if score > best_score:
                    best_piece, best_score = piece, score
        return prefix, best_piece, best_score

    def _trace_back(self, branch: list[_Node]) -> list[int]:
        ids, depth = [], len(branch) - 1
        while depth:
            piece = branch[depth][1]
            ids += reversed(self._model.ids_of(piece))
            depth -= len(piece)
        return ids[::-1]

    def _pieces_ending(self, tail: str) -> tuple[str, list[str]]:
        suffixes = [tail[start:] for start in range(len(tail))]
        prefix = next((suffix for suffix in suffixes if suffix in self._stems), "")
        return (
            prefix,
            [suffix for suffix in suffixes[:-1] if suffix in self._scores]
            + suffixes[-1:],
        )

    def _unigram_step(self, _: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, previous_piece: str, piece: str) -> float:
        symbols = list(previous_piece + piece)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return 0.0 if symbols[-1] == piece else -inf

    def _with_unknown_runs_fused(self, encoded: pa.ListArray) -> pa.ListArray:
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        is_unknown = ids == self._model.unknown_id
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[offsets] = False
        keep_mask = ~(is_unknown & follows_unknown[:-1])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask]
        )


class PieceDecoder:
    """Decodes lists of token ids inside a Spark task."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = PieceModel(model_proto)
        self._surfaces = pa.array(self._model.surfaces, pa.binary())
        self._is_silent = pc.binary_length(self._surfaces).to_numpy() == 0
        self._has_added_space = np.zeros(len(self._surfaces), bool)
        if self._model.adds_leading_space:
            word_start_ids = [
                piece_id
                for piece, piece_id in self._model.ids.items()
                if piece[0] == " "
            ]
            self._has_added_space[word_start_ids] = True

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        raw_ids = id_lists.flatten()
        ids = raw_ids.fill_null(0).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        keep_mask = (
            raw_ids.is_valid().to_numpy(zero_copy_only=False) & ~self._is_silent[ids]
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = ids[keep_mask]
        offsets = lengths_to_offsets(keep_mask)[lengths_to_offsets(lengths)]

        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        skip_space = self._has_added_space[
            np.append(ids, self._model.unknown_id)[offsets[:-1]]
        ]
        texts = [
            _decode_utf8(data[skip:])
            for data, skip in zip(as_list(joined), skip_space.tolist())
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
