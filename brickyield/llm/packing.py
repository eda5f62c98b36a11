"""Pack documents into training sequences using shortest-pack-first histogram packing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing plan
is computed from the histogram of chunk lengths, whose size depends only on the sequence length.
The plan gives the number of sequences for each pattern of lengths, and each chunk is assigned a
slot by its rank among chunks of the same length.

Documents are normally split only when they exceed the sequence length, which leaves well under 1%
padding on typical text. Some length distributions pack poorly this way, such as many duplicates
just over half a sequence long. Some partial chunks are then split further to fill the gaps.
"""

import heapq
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    rpad,
    sequence,
    struct,
    substring,
    when,
)

from brickyield.llm.batches import (
    from_raw_bytes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from brickyield.llm.numbering import add_row_numbers
from brickyield.llm.selection import draw
from brickyield.llm.tokenizing import SharedTokenizer
from brickyield.sources.scratch import materialize

_ID_BYTES = 4
_FILLER_SIZES = 32
_SLOT_COLUMNS = (
    "key",
    "first_number",
    "end_number",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout shared by `count` sequences; `runs` holds its (chunk length, repeats) pairs."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> "Pattern":
        """Return a pattern for `count` sequences, each with `repeats` more chunks of `length`."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.filled + length * repeats, tuple(runs.items()), count)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into chunks of up to `max_length` tokens.

    A null or empty text yields one chunk containing only `eos_id`. Rows are not deduplicated.
    Returns one row per chunk with `doc_id`, `start`, `length`, `doc_tokens` and `token_ids`, the
    last encoded as little-endian unsigned 32-bit integers.
    """
    tokenizer = SharedTokenizer.load(documents.sparkSession, tokenizer_path)

    def chunk_texts(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
        lengths = np.diff(offsets).astype(np.int64) + 1
        counts = -(-lengths // max_length)
        starts = np.repeat(
            lengths_to_offsets(lengths)[:-1], counts
        ) + max_length * concat_ranges(0, counts)
        chunks = from_raw_bytes(
            pa.binary(), ids, _ID_BYTES * np.append(starts, len(ids))
        )
        chunks_per_text = pa.ListArray.from_arrays(lengths_to_offsets(counts), chunks)
        return pa.StructArray.from_arrays(
            [lengths, chunks_per_text], ["doc_tokens", "pieces"]
        )

    encoded = map_texts(chunk_texts, "struct<doc_tokens: long, pieces: array<binary>>")
    chunks = documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id",
        "encoded.doc_tokens",
        posexplode("encoded.pieces").alias("place", "token_ids"),
    )
    return chunks.select(
        "doc_id",
        (col("place").cast("long") * max_length).alias("start"),
        (F.length("token_ids") / _ID_BYTES).cast("long").alias("length"),
        "doc_tokens",
        "token_ids",
    )


def pack(chunks: DataFrame, max_length: int) -> DataFrame:
    """Assign each chunk a `sequence_id` (consecutive from 0) and an `offset`, without splitting.

    Chunks must have `doc_id`, `start` and a `length` from 1 to `max_length`. Other columns are
    passed through, except that existing `sequence_id` and `offset` columns are overwritten.
    """
    return _assign_to_sequences(*_plan_packing(chunks, max_length))


def pack_with_splitting(
    chunks: DataFrame,
    max_length: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_overhead: float = 0.02,
) -> DataFrame:
    """Like `pack`, but split the output of `tokenize_and_chunk` further if it packs poorly.

    Args:
        transform: Maps the final chunks to the rows to pack. Callers that do not need the token
            ids can drop them here to avoid materializing and shuffling them.
        max_overhead: Allowed fraction of extra sequences over the theoretical minimum.
            If exceeded, the chunks are recomputed and some are split.
    """
    materialized, patterns = _plan_packing(transform(chunks), max_length)
    num_sequences = sum(pattern.count for pattern in patterns)
    total_padding = sum(
        pattern.count * (max_length - pattern.filled) for pattern in patterns
    )
    min_sequences = num_sequences - total_padding // max_length
    if num_sequences > (1 + max_overhead) * min_sequences:
        split_chunks = _split_to_fill_gaps(chunks, patterns, max_length)
        materialized, patterns = _plan_packing(transform(split_chunks), max_length)
    return _assign_to_sequences(materialized, patterns)


def assemble_sequences(
    packed_chunks: DataFrame, max_length: int, pad_id: int
) -> DataFrame:
    """Concatenate packed chunks into sequences padded to exactly `max_length` tokens.

    Returns `sequence_id`, the padded `token_ids`, and the `piece_lengths` from which a trainer
    builds its attention mask. Each aggregation group holds at most `max_length` tokens.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "token_ids")))
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded = rpad(concatenated, _ID_BYTES * max_length, padding)
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def plan_patterns(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Assign chunk lengths, longest first, to the least-filled sequences with enough capacity."""
    patterns: list[Pattern] = []
    empty = Pattern(0, (), 0)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= max_length:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.count)
            remaining -= assigned
            heapq.heappush(patterns, shortest.extended(length, 1, assigned))
            if assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - assigned)
                )
        num_full, remainder = divmod(remaining, max_length // length)
        if num_full:
            heapq.heappush(
                patterns, empty.extended(length, max_length // length, num_full)
            )
        if remainder:
            heapq.heappush(patterns, empty.extended(length, remainder, 1))
    return sorted(patterns, reverse=True)


def _split_to_fill_gaps(
    chunks: DataFrame, patterns: list[Pattern], max_length: int
) -> DataFrame:
    """Split enough partial chunks into gap-sized ones to fill the patterns' unused capacity."""
    partial_patterns = [
        pattern for pattern in patterns if pattern.runs[0][0] < max_length
    ]
    gaps, counts = np.array(
        [(max_length - p.filled, p.count) for p in partial_patterns]
    ).T
    split_fraction = float(np.average(gaps, weights=counts)) / max_length
    quantiles = (np.arange(_FILLER_SIZES) + 0.5) / _FILLER_SIZES
    sizes = np.quantile(
        gaps, quantiles, method="inverted_cdf", weights=gaps * counts
    ).tolist()

    length = col("length")
    split_offset = col("skipped")
    gap_size = get(
        lit(sizes), (draw("doc_id") / split_fraction * _FILLER_SIZES).try_cast("int")
    )
    stride = coalesce(when(length < max_length, gap_size), length)
    splits = chunks.withColumn("skipped", explode(sequence(lit(0), length - 1, stride)))
    split_length = least(stride, length - split_offset)
    ids = substring("token_ids", _ID_BYTES * split_offset + 1, _ID_BYTES * split_length)
    updates = {
        "start": col("start") + split_offset,
        "length": split_length,
        "token_ids": ids,
    }
    return splits.withColumns(updates).drop("skipped")


def _plan_packing(
    chunks: DataFrame, max_length: int
) -> tuple[DataFrame, list[Pattern]]:
    """Return the materialized chunks and the packing patterns for their length histogram."""
    chunks = materialize(chunks)
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    return chunks, plan_patterns(histogram, max_length)


def _assign_to_sequences(chunks: DataFrame, patterns: list[Pattern]) -> DataFrame:
    # At most three patterns per length, each with fewer than sqrt(2 * max_length) distinct lengths.
    plan = np.array(list(_iter_slots(patterns)), np.int64)
    columns = dict(zip(_SLOT_COLUMNS, plan.reshape(-1, len(_SLOT_COLUMNS)).T))
    slots = broadcast(chunks.sparkSession.createDataFrame(pa.table(columns)))

    slot_index = col("number") - col("first_number")
    sequence_id = expr("first_sequence + (number - first_number) div repeats")
    offset = col("first_offset") + slot_index % col("repeats") * col("key")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        add_row_numbers(chunks, "length", ["doc_id", "start"])
        .join(slots, "key")
        .filter((slot_index >= 0) & (col("number") < col("end_number")))
        .select(packed_row.alias("piece"))
        .select("piece.*")
    )


def _iter_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range, first sequence and first offset for each run of each pattern."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.count
