"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last return the retained documents with their columns unchanged, so extra columns of any name
pass through. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from brickyield.llm.exact_dedup import deduplicate_documents
from brickyield.llm.jaccard_join import JaccardJoin
from brickyield.llm.language import LanguageIdentifier, train_dictionaries
from brickyield.llm.packing import pack_with_splitting, tokenize_and_chunk
from brickyield.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    SEQUENCE_LENGTH,
    read_corpus_table,
    with_checksum,
)
from brickyield.llm.tokenizing import tokenizer_path
from brickyield.llm.toxicity import drop_toxic
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import repartition_to_cores


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous, including those with null or empty text.

    The identifier is trained on the input's `lang` column; unlabelled rows are still classified.
    """
    return LanguageIdentifier(spark, train_dictionaries(docs)).drop_rejected(
        repartition_to_cores(docs)
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5, using a model trained on `labels`."""
    return drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, including identical rows; keep the lowest ID."""
    return deduplicate_documents(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin().drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its sequence position and token IDs."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_path(BYTE_TOKENIZER), SEQUENCE_LENGTH, END_ID
    )
    packed = pack_with_splitting(chunks, SEQUENCE_LENGTH, with_checksum)
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("language_id", keep_clear_languages),
    ("toxicity", keep_non_toxic),
    ("exact_dedup", keep_first_copies),
    ("jaccard_join", keep_first_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
