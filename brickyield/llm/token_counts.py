"""Cache token counts so that no text is encoded twice by the same tokenizer."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, octet_length
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from brickyield.llm.batches import map_texts, sanitize_text
from brickyield.llm.bloom import BloomFilter
from brickyield.llm.selection import text_digest
from brickyield.llm.tokenizing import SharedTokenizer
from brickyield.operators.joins import lookup_join
from brickyield.sources.scratch import materialize, materialized
from brickyield.sources.stored import ParquetTable

_CACHE_SCHEMA = (
    StructType()
    .add("digest", BinaryType())
    .add("n_tokens", LongType())
    .add("tokenizer", StringType())
)


@dataclass(frozen=True)
class TokenCountCache:
    """A token count cache stored at `path`, keyed by content digest and tokenizer version.

    The table is bucketed by digest, so a lookup shuffles only the input documents' digests. It
    assumes a single writer, and each run's new counts are committed atomically.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> ParquetTable:
        """The backing table, with columns `digest`, `n_tokens` and `tokenizer`."""
        key = ["digest", "tokenizer"]
        return ParquetTable(
            self.spark, self.path, _CACHE_SCHEMA, key, bucket_by=["digest"]
        )

    def count_tokens(
        self, documents: DataFrame, tokenizer_path: str, text: Column | str = "text"
    ) -> DataFrame:
        """Return one row per document with `doc_id` and its full text's `n_bytes` and `n_tokens`.

        Uncached texts are first deduplicated and encoded, and their counts appended to the cache.
        Normalization never changes a token count: null becomes an empty string, which has no
        tokens. To count cleaned text instead, pass the cleaning expression as `text`.
        """
        tokenizer = SharedTokenizer.load(self.spark, tokenizer_path)
        texts = documents.select("doc_id", sanitize_text(text).alias("text"))
        texts = texts.withColumn("digest", text_digest())
        n_bytes = octet_length("text").cast("long").alias("n_bytes")
        digests = materialize(texts.select("doc_id", "digest", n_bytes))

        cached = self.table.read().filter(col("tokenizer") == tokenizer.version)
        joined = (
            digests.groupBy("digest")
            .count()
            .join(cached.drop("tokenizer"), "digest", "left")
        )
        with materialized(joined) as lookups:
            counts = lookups.filter(isnotnull("n_tokens")).drop("count")
            if not lookups.filter(isnull("n_tokens")).isEmpty():
                new_counts = self.table.append(
                    _compute_token_counts(
                        _distinct_cache_misses(texts, lookups), tokenizer
                    )
                )
                counts = counts.unionByName(new_counts.drop("tokenizer"))
            # Avoid joining the table directly: its bucketing would send a hot digest to one task.
            doc_counts = lookup_join(digests, counts, ["digest"], "inner")
        return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def _distinct_cache_misses(texts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the deduplicated uncached texts. Most occur only once and skip the shuffle."""
    is_miss = isnull("n_tokens")
    misses = lookups.filter(is_miss)
    cached_or_duplicate = BloomFilter.of(
        lookups.filter(~is_miss | (col("count") > 1)), "digest"
    )
    needs_check = cached_or_duplicate.might_contain("digest")
    might_be_miss = BloomFilter.of(misses, "digest").might_contain("digest")

    texts = texts.select("digest", "text")
    deduplicated = texts.filter(needs_check & might_be_miss).dropDuplicates(["digest"])
    return texts.filter(~needs_check).union(
        deduplicated.join(misses, "digest", "left_semi")
    )


def _compute_token_counts(texts: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        return pc.list_value_length(tokenizer.encode(batch)).cast(pa.int64())

    n_tokens = map_texts(count_batch_tokens, "long").alias("n_tokens")
    return texts.select("digest", n_tokens, lit(tokenizer.version).alias("tokenizer"))
