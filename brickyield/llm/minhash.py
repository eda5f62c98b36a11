"""Word n-gram shingling and MinHash locality-sensitive hashing (LSH) for finding similar texts."""

from dataclasses import dataclass
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from brickyield.llm.batches import Words, as_list, lengths_to_offsets, concat_ranges

# Odd 64-bit multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def hash_shingles(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams and each text's offset into them.

    Texts are split on whitespace and lowercased. A text with fewer than `ngram_size` words yields
    a single shingle containing all of them, so all texts without words share the same shingle.
    """
    words = Words.split(texts)
    lowercased = as_list(pc.utf8_lower(words.distinct).cast(pa.binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
    )
    lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(lengths, ngram_size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = word_hashes[words.codes]

    ngram_hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
    for i in range(ngram_size):
        ngram_hashes *= _STEP
        ngram_hashes += padded[i : i + len(ngram_hashes)]
    counts = np.diff(offsets) - ngram_size + 1
    return _mix_hashes(
        ngram_hashes[concat_ranges(offsets[:-1], counts)]
    ), lengths_to_offsets(counts)


@dataclass(frozen=True)
class Banding:
    """LSH banding of `bands` * `rows` MinHash values; sets sharing a band are candidate pairs."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            match_prob = threshold**rows
            if 1 - (1 - match_prob) ** (max_hashes // rows) >= recall:
                return cls(
                    (
                        1
                        if match_prob == 1
                        else ceil(log(1 - recall) / log1p(-match_prob))
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return one hash per band for each shingle set. Different bands never share a value."""
        values = (hashes >> 32).astype(np.uint32)
        seeds = _mix_hashes(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * _STEP
        )
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.bands, self.rows)
        keys = np.tile(
            np.arange(self.bands, dtype=np.uint64)[:, None], len(offsets) - 1
        )
        permuted = np.empty_like(values)
        for band, row_multipliers in enumerate(multipliers):
            for multiplier in row_multipliers:
                np.multiply(values, multiplier, out=permuted)
                min_hashes = np.minimum.reduceat(permuted, offsets[:-1])
                keys[band] = _mix_hashes(keys[band] * _STEP + min_hashes)
        key_offsets = self.bands * np.arange(len(offsets))
        return pa.ListArray.from_arrays(key_offsets, keys.T.ravel().view(np.int64))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _SCRAMBLE
    return values ^ values >> 31
