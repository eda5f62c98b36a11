"""Helpers for filtering and deduplicating documents while shuffling only the affected rows.

Filters are keyed by a digest of the text, so they work even when ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    min_by,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

from brickyield.llm.batches import sanitize_text
from brickyield.llm.bloom import BloomFilter


def text_digest(text: Column | str = "text") -> Column:
    """Return a 128-bit digest of the text (truncated SHA-256)."""
    return unhex(substring(sha2(sanitize_text(text), 256), 1, 32))


def draw(value: Column | str) -> Column:
    """Hash a value to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(value), 11) / 2**53


def id_sort_key(id_col: str, *tiebreakers: Column | str) -> Column:
    """Build a sort key that orders by ascending id, nulls last, then by `tiebreakers`."""
    return struct(
        isnull(id_col).alias("unknown"), col(id_col).alias("doc_id"), *tiebreakers
    )


def first_document_per_key(documents: DataFrame, key: Column) -> DataFrame:
    """Return each distinct `key` with its lowest-id row as a `document` struct of all columns."""
    keyed = documents.select(key.alias("key"), struct("*").alias("document"))
    first_document = min_by("document", id_sort_key("document.doc_id"))
    return keyed.groupBy("key").agg(first_document.alias("document"))


def exclude_by_digest(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose text digest appears in the `digest` column of `exclusions`."""
    is_candidate = BloomFilter.of(exclusions, "digest").might_contain(text_digest())
    candidates = documents.filter(is_candidate).select(
        text_digest().alias("digest"), struct("*").alias("document")
    )
    false_positives = candidates.join(exclusions, "digest", "left_anti").select(
        "document.*"
    )
    return documents.filter(~is_candidate).union(false_positives)
