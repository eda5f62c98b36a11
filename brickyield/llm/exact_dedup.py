"""Two-pass exact deduplication that avoids shuffling most documents.

The first pass builds a Bloom filter of the hashes that may occur more than once. In the second,
rows not in the filter are known to be unique and skip the shuffle. The remaining candidates are
grouped by their full SHA-256, with map-side partial aggregation before the shuffle.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
Null and empty texts are treated as equal. Each duplicate group keeps the row with the smallest
id; if several rows share that id, exactly one is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
)

from brickyield.llm.batches import sanitize_text
from brickyield.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from brickyield.llm.selection import first_document_per_key, id_sort_key
from brickyield.operators.joins import lookup_join
from brickyield.sources.scratch import materialize

# Matches any run of ASCII whitespace that is not already a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalised_sha256() -> Column:
    """Return the hex SHA-256 digest of the whitespace-normalised text."""
    return sha2(regexp_replace(sanitize_text(), _IRREGULAR_SPACE, " "), 256)


def find_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    `keep_id` is the id of the row retained from the `group_size` rows with the same text.
    """
    hashed = materialize(
        documents.select(
            "doc_id",
            normalised_sha256().alias("text_sha256"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    duplicate_filter = BloomFilter.of_repeated(hashed, "text_sha256", max_filter_bytes)
    is_candidate = duplicate_filter.might_contain("text_sha256")
    sort_key = id_sort_key("doc_id", "row_no")

    candidates = hashed.filter(is_candidate)
    groups = candidates.groupBy("text_sha256").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    unique = hashed.filter(~is_candidate).withColumns(
        {"first": sort_key, "group_size": lit(1)}
    )
    return unique.unionByName(lookup_join(candidates, groups, ["text_sha256"])).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("first.row_no")).alias("kept"),
        "text_sha256",
    )


def deduplicate_documents(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Drop exact duplicates, leaving all columns of the retained rows unchanged."""
    digest = normalised_sha256()
    is_candidate = BloomFilter.of_repeated(
        documents, digest, max_filter_bytes
    ).might_contain(digest)
    deduplicated = first_document_per_key(
        documents.filter(is_candidate), digest
    ).select("document.*")
    return documents.filter(~is_candidate).union(deduplicated)
