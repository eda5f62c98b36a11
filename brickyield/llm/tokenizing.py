"""Fast tokenization that produces exactly the same token IDs as the underlying library.

Words repeat often in natural language. When a tokenizer is known to encode words independently,
each worker encodes a word once and assembles texts from the cached token IDs.
"""

import hashlib
import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from brickyield.llm.batches import WorkerSingleton, Words, as_list, to_raw_bytes

_MEMO_BYTES = 160 << 20
_BYTES_PER_CACHE_ENTRY = 130

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# An optional space followed by Latin or Cyrillic letters, which the byte-level regex never splits.
_PLAIN_WORD = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0400-\u0481]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """A cache of token IDs by word, cleared when its size exceeds `_MEMO_BYTES`."""

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[list[int]]]
    ) -> None:
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def encode(self, words: Words) -> pa.ListArray:
        """Encode each text by concatenating the token IDs of its words."""
        if self._bytes > _MEMO_BYTES:
            self._known, self._bytes = {}, 0
        distinct_words = as_list(words.distinct)
        packed_ids = list(map(self._known.get, distinct_words))
        misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        new_words = [distinct_words[i] for i in misses]
        new_ids = [array("i", ids).tobytes() for ids in self._encode_words(new_words)]
        for i, ids in zip(misses, new_ids):
            packed_ids[i] = ids
        self._known.update(zip(new_words, new_ids))
        self._bytes += _BYTES_PER_CACHE_ENTRY * len(misses) + sum(
            map(len, new_words + new_ids)
        )
        data, byte_offsets = to_raw_bytes(
            pa.array(packed_ids, pa.binary()).take(words.codes)
        )
        return pa.ListArray.from_arrays(
            byte_offsets[words.offsets] // 4, data.view(np.int32)
        )


class _JsonEncoder:
    """An encoder backed by `tokenizers`. Plain byte-level tokenizers use the word cache."""

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        config = json.loads(definition)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._opens_word = ~_byte_lookup_table(
            _WHITESPACE_LEAD_BYTES + bytes(token[0] for token in added_tokens)
        )
        self._ends_word = np.outer(
            _byte_lookup_table(ascii_letters.encode()), _byte_lookup_table(b".,;:!?")
        )
        self._ends_word[0x21:0x7F, ord("\n")] = True
        self._memo = (
            WordCache(self._encode_words) if self._splits_into_words(config) else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, without adding special tokens."""
        if self._memo is None:
            return pa.array(self._by_library(as_list(texts)), pa.list_(pa.int32()))
        return self._memo.encode(Words.cut(texts, self._starts_word))

    def _by_library(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Encode each word, calling the model directly for plain words, which is 3x faster."""
        tokenize = self._tokenizer.model.tokenize
        alphabet = _byte_alphabet()
        for word in words:
            if _PLAIN_WORD.fullmatch(word):
                byte_level_word, _ = charmap_decode(word.encode(), "strict", alphabet)
                yield [token.id for token in tokenize(byte_level_word)]
            else:
                yield from self._by_library([word])

    def _starts_word(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of positions where the byte-level regex splits regardless of context."""
        is_boundary = np.zeros(len(data), bool)
        symbols = np.flatnonzero((data[1:] < ord("A")) & (data[1:] != ord(" "))) + 1
        is_boundary[symbols] = self._ends_word[data[symbols - 1], data[symbols]]
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        return is_boundary

    def _splits_into_words(self, config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["model"].get("dropout")
            and not any(map(self._depends_on_cuts, config["added_tokens"]))
        )

    def _depends_on_cuts(self, token: dict) -> bool:
        content = token["content"].encode()
        has_boundary = (
            b" " in content or self._starts_word(np.frombuffer(content, np.uint8)).any()
        )
        return (
            has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]
        )


class _ModelEncoder:
    """An encoder backed by a `sentencepiece` model."""

    def __init__(self, definition: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, without BOS or EOS tokens."""
        return pa.array(
            self._processor.encode(as_list(texts), num_threads=1), pa.list_(pa.int32())
        )


def _byte_alphabet() -> str:
    """Map each byte to its own character if printable, otherwise to the next placeholder."""
    characters = set(ByteLevel.alphabet())
    placeholders = iter(sorted(char for char in characters if ord(char) > 0xFF))
    return "".join(
        chr(byte) if chr(byte) in characters else next(placeholders)
        for byte in range(256)
    )


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_BACKENDS_BY_SUFFIX = {
    ".json": ("tokenizers", _JsonEncoder),
    ".model": ("sentencepiece", _ModelEncoder),
}


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast to the executors, so they need no access to its vocabulary file.

    Attributes:
        version: A digest of the file contents and the tokenizer library version.
    """

    version: str
    encoder: WorkerSingleton

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load a tokenizer from a `.json` (`tokenizers`) or `.model` (`sentencepiece`) file."""
        file = Path(path)
        if file.suffix not in _BACKENDS_BY_SUFFIX:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        library, encoder_cls = _BACKENDS_BY_SUFFIX[file.suffix]
        definition = file.read_bytes()
        digest = hashlib.sha256(f"{library} {version(library)}\n".encode() + definition)
        return cls(
            digest.hexdigest()[:32], WorkerSingleton(spark, encoder_cls, definition)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts without special tokens, truncation or padding. For use in Spark tasks."""
        return self.encoder.get().encode(texts)
