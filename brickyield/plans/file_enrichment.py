"""Enriching staged files and reading the result files."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, min_by

from brickyield import schemas
from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions.finance import rate_or_default
from brickyield.operators.joins import lookup_join
from brickyield.plans.enrichment import enrich, preview
from brickyield.registry import query
from brickyield.sources.batch_folders import (
    ENRICHED,
    LISTINGS,
    RATES,
    RISKS,
    BatchFolders,
    get_batch_ids,
    line_records,
    read_lines,
)
from brickyield.sources.scratch import materialize, materialized, create_scratch_folder
from brickyield.sources.tables import read_table

log = logging.getLogger(__name__)


def with_batch_rate(
    listings: DataFrame,
    rates: DataFrame,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Add `rate_pct`: the loan rate of the batch's first rate record, or the default rate."""
    first_rate = min_by("taux_nominal_20ans", "position").alias("rate_pct")
    listings_with_rate = lookup_join(
        listings, rates.groupBy("batch_id").agg(first_rate), ["batch_id"]
    )
    return listings_with_rate.withColumn(
        "rate_pct", rate_or_default(col("rate_pct"), terms)
    )


def enrich_batches(
    listings: DataFrame,
    risks: DataFrame,
    rates: DataFrame,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Enrich staged listings with the risks and rate from the same batch."""
    listings_with_rate = with_batch_rate(listings, rates, terms)
    enriched_df = enrich(
        listings_with_rate,
        risks,
        col("rate_pct"),
        ["batch_id", "code_insee"],
        terms=terms,
    )
    return to_result_records(enriched_df)


def to_result_records(enriched_df: DataFrame) -> DataFrame:
    """Select the result file columns and add the processing timestamp."""
    processed_at = current_timestamp().alias("spark_processed_at")
    return enriched_df.select(
        "batch_id", "position", *schemas.ENRICHED.names, processed_at
    )


def enrich_files(
    spark: SparkSession,
    listings_path: str,
    risks_path: str,
    rates_path: str,
    output_path: str,
    *,
    multiline_rates: bool = False,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> dict[str, int]:
    """Enrich staged JSON files, show a preview and return the input and output counts.

    The input paths point to the files of one batch, or are globs over many batch folders. Each
    batch's results overwrite its previous output in its folder under `output_path`.

    Args:
        multiline_rates: Read each rate file as one JSON object that may span several lines.
    """
    inputs = (
        read_lines(spark, listings_path),
        read_lines(spark, risks_path),
        read_lines(spark, rates_path, whole_files=multiline_rates),
    )
    record_schemas = (schemas.LISTING, schemas.RISK, schemas.RATE)
    listings, risks, rates = map(line_records, inputs, record_schemas)
    observation = Observation()
    observed_df = listings.observe(observation, count("*").alias("input"))
    with materialized(enrich_batches(observed_df, risks, rates, terms)) as enriched_df:
        BatchFolders(spark, output_path).write(
            {ENRICHED: enriched_df}, get_batch_ids(*inputs)
        )
        preview(enriched_df).show(truncate=False)
        counts = {**observation.get, "output": enriched_df.count()}
    log.info("Enriched staged listings: %s", counts)
    return counts


def read_results(folders: BatchFolders) -> DataFrame:
    """Read all result records with their `batch_id` and `position`, skipping malformed lines."""
    (lines,) = folders.read(ENRICHED)
    return line_records(lines, schemas.RESULT)


@query
def enrich_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the staged files of every archived batch and read the result files back."""
    folders = BatchFolders(spark, create_scratch_folder(spark, "batches"))
    input_feeds = (LISTINGS, RISKS, RATES)
    folders.restore(read_table(spark, data_dir, "batch_lines"), *input_feeds)
    enrich_files(spark, *(folders.path(feed) for feed in input_feeds), folders.root)
    return read_results(folders).drop("position")


@query
def read_enriched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the result files of all archived batches, skipping malformed lines."""
    folders = BatchFolders(spark, create_scratch_folder(spark, "batches"))
    folders.restore(read_table(spark, data_dir, "batch_lines"), ENRICHED)
    results = materialize(
        read_results(folders).select("batch_id", *schemas.ENRICHED.names)
    )
    log.info("Read %d enriched listings", results.count())
    return results
