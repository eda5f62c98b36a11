"""Queries that run each corpus operator on a data directory's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    lit,
    log,
    octet_length,
    transform,
    xxhash64,
)

from brickyield.llm.batches import sanitize_text
from brickyield.llm.exact_dedup import find_duplicates
from brickyield.llm.html_text import extract_text
from brickyield.llm.jaccard_join import JaccardJoin
from brickyield.llm.language import LanguageIdentifier, train_dictionaries
from brickyield.llm.packing import pack_with_splitting, tokenize_and_chunk
from brickyield.llm.sentence_pieces import SentencePieceTokenizer
from brickyield.llm.sharding import assign_shards
from brickyield.llm.token_counts import TokenCountCache
from brickyield.llm.tokenizing import tokenizer_path
from brickyield.llm.toxicity import score_toxicity
from brickyield.llm.vector_search import is_finite_vector, top_inner_products
from brickyield.sources.scratch import materialize, create_scratch_folder
from brickyield.sources.tables import repartition_to_cores, table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 1024
END_ID = 0
SHARD_COUNT = 24
RECORD_OVERHEAD_BYTES = 8
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
QUANTISATION_STEPS = 64
NUM_FOLDS = 5
TOKEN_CACHE_SETTING = "spark.brickyield.tokenCache.dir"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `pages` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a row's id is in the 20% holdout set, which is used only for evaluation.

    Returns null for a null id; those rows are also excluded from training.
    """
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantised = transform(
        "embedding", lambda x: floor(QUANTISATION_STEPS * x.cast("double"))
    )
    valid_embeddings = embeddings.filter(is_finite_vector(col("embedding")))
    vectors = valid_embeddings.select("vec_id", quantised.alias("embedding"))
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    matches = top_inner_products(queries, vectors, NUM_NEIGHBOURS)
    return matches.withColumn("score", col("score").try_cast("long"))


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    model_path = tokenizer_path(BYTE_TOKENIZER)
    chunks = tokenize_and_chunk(
        _read_documents(spark, data_dir), model_path, SEQUENCE_LENGTH, END_ID
    )
    return pack_with_splitting(
        chunks, SEQUENCE_LENGTH, lambda df: with_checksum(df).drop("token_ids")
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32` to each chunk so that readers can verify the token ids they load."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, decoded text and whether it matches the input."""
    tokenizer = SentencePieceTokenizer(spark, tokenizer_path(PIECE_TOKENIZER))
    encoded = _read_documents(spark, data_dir).withColumn(
        "piece_ids", tokenizer.encode("text")
    )
    return encoded.withColumn("decoded_text", tokenizer.decode("piece_ids")).select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "decoded_text",
        (col("decoded_text") == sanitize_text()).alias("round_trip"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 byte-balanced shards, stratified by language, source and length."""
    text = sanitize_text()
    size = octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        materialize(manifest),
        ["lang", "source", log("size")],
        "size",
        "doc_id",
        shard_count=SHARD_COUNT,
        group="text_hash",
    )
    # Shards are balanced by bytes, so a row's assignment under another shard count is unknown.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with evidence, training on labels outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = score_toxicity(_read_documents(spark, data_dir), labels)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on documents outside the holdout set."""
    training = read_corpus_table(spark, data_dir, "documents").filter(~is_held_out())
    prediction = LanguageIdentifier(spark, train_dictionaries(training)).identify()
    predictions = _read_documents(spark, data_dir).select(
        "doc_id", prediction.alias("verdict")
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.margin",
        "verdict.accepted",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin().classes(_read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length.

    Counts are cached across runs if `spark.brickyield.tokenCache.dir` is set to a directory.
    """
    path = spark.conf.get(TOKEN_CACHE_SETTING, None) or create_scratch_folder(
        spark, "token-counts"
    )
    cache = TokenCountCache(spark, path)
    counts = cache.count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text from each web page."""
    pages = repartition_to_cores(read_corpus_table(spark, data_dir, "pages"))
    extracted = pages.select("page_id", "url", extract_text("html").alias("page"))
    return extracted.select("page_id", "url", "page.title", "page.text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
