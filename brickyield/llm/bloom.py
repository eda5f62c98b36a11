"""Bloom filters for pruning rows before a join or aggregation, without shuffling them.

Each key maps to four bits of one 64-bit word, one per 16-bit lane (a split-block filter; Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The low 16 bits
of the key's hash select those four bits, and the higher bits select the word.

The broadcast size never exceeds `max_bytes`. Larger filters are folded with bitwise OR, which
passes more false positives to the exact downstream step but introduces no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, shiftrightunsigned, xxhash64

MAX_FILTER_BYTES = 64 << 20

_BITS_PER_KEY = 4
_SEGMENT_WORDS = 1 << 16
_HASHES_PER_FLUSH = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter with a false positive rate below 0.1% before folding."""

    words: Broadcast

    @classmethod
    def of(
        cls, df: DataFrame, key: Column | str, max_bytes: int = MAX_FILTER_BYTES
    ) -> Self:
        """Build a filter of all keys in `df`. Scans the input twice."""
        hashes_df = df.select(xxhash64(key).alias("hash"))
        words_df = hashes_df.select(
            shiftrightunsigned("hash", 16).alias("word"),
            arrow_udf(_signed_bit_masks, "long")("hash").alias("bits"),
        )
        return cls._gathered(words_df, _next_power_of_two(df.count()), max_bytes)

    @classmethod
    def of_repeated(
        cls, df: DataFrame, key: Column | str, max_bytes: int = MAX_FILTER_BYTES
    ) -> Self:
        """Build a filter of the duplicate keys in `df`.

        Keeps the bits set at least twice in a counting Bloom filter of all keys. The counting
        filter grows with the table, so it stays on the executors, partitioned into segments.
        Each task sends truncated hashes to their segments, at four bytes per key and at most
        two copies per flush regardless of the key's frequency.
        """
        segment_count = _next_power_of_two(-(-df.count() // _SEGMENT_WORDS))
        cells_df = df.select(xxhash64(key)).mapInArrow(
            lambda batches: _partition_cells_by_segment(batches, segment_count),
            "segment long, cells binary",
        )
        words_df = cells_df.groupBy("segment").applyInArrow(
            _find_duplicate_bits, "word long, bits long"
        )
        return cls._gathered(words_df, segment_count * _SEGMENT_WORDS, max_bytes)

    @classmethod
    def _gathered(cls, words_df: DataFrame, word_count: int, max_bytes: int) -> Self:
        size = min(word_count, 1 << (max_bytes // 8).bit_length() - 1)
        folded = words_df.groupBy(col("word") % size).agg(bit_or("bits")).toArrow()
        bitset = np.zeros(size, np.int64)
        bitset[folded[0].to_numpy()] = folded[1].to_numpy()
        return cls(words_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint64)))

    def might_contain(self, key: Column | str) -> Column:
        """Test membership with no false negatives. The key type must match the build key type."""
        words = self.words

        def probe(keys: pa.Array) -> pa.Array:
            hashes = keys.to_numpy().view(np.uint64)
            masks = _bit_masks(hashes)
            return pa.array(
                words.value[(hashes >> 16) % len(words.value)] & masks == masks
            )

        return arrow_udf(probe, "boolean")(xxhash64(key))


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _bit_positions(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's bit positions within its word, one row per 16-bit lane."""
    lanes = np.arange(_BITS_PER_KEY, dtype=np.uint64)[:, None]
    return 16 * lanes + (hashes >> 4 * lanes & 15)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(np.uint64(1) << _bit_positions(hashes))


def _signed_bit_masks(hashes: pa.Array) -> pa.Array:
    return pa.array(_bit_masks(hashes.to_numpy().view(np.uint64)).view(np.int64))


def _partition_cells_by_segment(
    batches: Iterator[pa.RecordBatch], segment_count: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_count = [], 0
    for batch in batches:
        buffer.append(batch[0].to_numpy() & (segment_count << 32) - 1)
        buffered_count += len(batch)
        if buffered_count >= _HASHES_PER_FLUSH:
            yield _serialize_segments(np.concatenate(buffer))
            buffer, buffered_count = [], 0
    if buffered_count:
        yield _serialize_segments(np.concatenate(buffer))


def _serialize_segments(cells: np.ndarray) -> pa.RecordBatch:
    unique_cells, counts = np.unique(cells, return_counts=True)
    cells = np.repeat(unique_cells, np.minimum(counts, 2))
    segments, starts = np.unique(cells >> 32, return_index=True)
    chunks = np.split(cells.astype(np.uint32), starts[1:])
    return pa.record_batch(
        {"segment": segments, "cells": [chunk.tobytes() for chunk in chunks]}
    )


def _find_duplicate_bits(messages: pa.Table) -> pa.Table:
    """Return the 64-bit words of one segment that may contain a duplicate key."""
    cells = np.frombuffer(b"".join(messages["cells"].to_pylist()), np.uint32).astype(
        np.uint64
    )
    positions = (64 * (cells >> 16) + _bit_positions(cells)).ravel().view(np.int64)
    is_duplicate = np.bincount(positions, minlength=64 * _SEGMENT_WORDS) > 1
    words = np.packbits(is_duplicate, bitorder="little").view(np.uint64)
    candidates = np.flatnonzero(np.bitwise_count(words) >= _BITS_PER_KEY)
    word_offset = messages["segment"][0].as_py() * _SEGMENT_WORDS
    return pa.table(
        {"word": word_offset + candidates, "bits": words[candidates].view(np.int64)}
    )
