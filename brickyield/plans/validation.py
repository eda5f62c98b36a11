"""Data quality checks for collected listings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from brickyield.functions import listing
from brickyield.functions.times import batch_id_of, day_of
from brickyield.operators.sets import sum_metrics
from brickyield.registry import query
from brickyield.sources.scratch import create_scratch_folder
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table

log = logging.getLogger(__name__)


def with_validation_result(listings: DataFrame) -> DataFrame:
    """Add batch metadata, an `is_valid` flag and a rejection `reason` for invalid listings.

    `batch_date` is set to the run date; the collector's value is kept in `source_batch_date`.
    """
    return listings.withColumns(
        {
            "source_batch_date": col("batch_date"),
            "batch_id": batch_id_of(col("run_ts")),
            "batch_date": day_of(col("run_ts")),
            "is_valid": listing.is_valid(),
            "reason": listing.rejection_reason(),
        }
    )


def write_validated_listings(listings: DataFrame, output_path: str) -> ParquetTable:
    """Write valid and rejected listings, with all columns, to a table partitioned by `is_valid`."""
    table = ParquetTable.holding(
        with_validation_result(listings), output_path, ["seq"], ["is_valid"]
    )
    is_valid = col("is_valid")
    counts = sum_metrics(table.read(), raw=lit(1), valid=is_valid, rejected=~is_valid)
    log.info("Validated listings: %s", counts)
    return table


def count_by_rule(listings: DataFrame) -> DataFrame:
    """Count listings by run and validation result. A row failing both rules counts under both."""
    return listings.groupBy("run_ts").agg(
        count("*").alias("n_raw"),
        count_if(listing.is_valid()).alias("n_valid"),
        count_if(~listing.is_valid()).alias("n_rejected"),
        count_if(~listing.has_valid_surface()).alias("n_bad_surface"),
        count_if(~listing.has_valid_price()).alias("n_bad_price"),
    )


@query
def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split collected listings into valid and rejected, and return each validation result."""
    table = write_validated_listings(
        read_table(spark, data_dir, "listings"), create_scratch_folder(spark, "split")
    )
    return table.read().select(
        "seq", "id", "surface", "price", "batch_id", "batch_date", "is_valid", "reason"
    )


@query
def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, valid and rejected listings per run, along with failures per rule."""
    return count_by_rule(read_table(spark, data_dir, "listings"))
