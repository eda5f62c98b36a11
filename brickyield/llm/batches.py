"""Helpers for processing text with NumPy and Arrow in size-bounded batches on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. It must return one value per input text."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_slices(texts):
                yield func(texts[batch_slice].cast(pa.string()))
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so the optimizer cannot duplicate it or push it below a repartition.
    return arrow_udf(map_slices, result_type).asNondeterministic()(sanitize_text(text))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `2 * SLICE_BYTES`, unless the session already sets a limit.

    Spark's default suits short rows. With documents it uses about 100 MB of off-heap memory per
    task, which neither the JVM nor Python releases. The config is read at query execution time,
    so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of whole texts, each at most `SLICE_BYTES` plus one text in size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique((sizes.cumsum() - sizes) // SLICE_BYTES, return_index=True)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow array without copying the data buffer. Inverse of `to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        distinct: Dictionary of unique words.
        codes: Index into `distinct` for each word, in text order.
        offsets: Start offset of each text in `codes`, followed by the total word count.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on whitespace, dropping empty tokens."""
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        return cls._encoded(
            words.filter(is_nonempty),
            lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    @classmethod
    def cut(
        cls, texts: pa.Array, is_word_start: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Tokenize texts losslessly, splitting before each byte flagged by `is_word_start`.

        The predicate may look one byte behind and ahead. A text is never split before its last byte.
        """
        data, offsets = to_raw_bytes(texts)
        is_boundary = np.append(is_word_start(data), True)
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls._encoded(
            from_raw_bytes(pa.string(), data, boundaries),
            boundaries.searchsorted(offsets),
        )

    @classmethod
    def _encoded(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker for all its tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, creating it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
