"""Derive loan rates from scraped interest index pages, or look them up in the rate feed."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, when

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.errors import DataQualityError
from brickyield.functions.finance import rate_or_default
from brickyield.functions.numbers import cents_nearest
from brickyield.functions.rate_page import scraped_index
from brickyield.functions.times import day_of
from brickyield.operators.sets import sum_metrics
from brickyield.registry import query
from brickyield.sources.scratch import (
    materialize,
    materialize_as_literal,
    create_scratch_folder,
)
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table

log = logging.getLogger(__name__)

# Lending parameters, in percent: the default index for pages without one, the bank's margin over
# the index, the usury ceiling's spread over the loan rate, and the range of valid rates.
FALLBACK_INDEX_PCT = 3.5
BANK_MARGIN_PCT = 1.2
USURY_MARGIN_PCT = 2.0
VALID_RATE_RANGE_PCT = (0.0, 20.0)


def derive_rates(indexes: DataFrame) -> DataFrame:
    """Add rate columns and a consistency flag to rows with a `run_ts` and a `scraped_index`."""
    used_fallback = ~_is_valid_rate("scraped_index")
    index = when(used_fallback, FALLBACK_INDEX_PCT).otherwise(col("scraped_index"))
    return (
        indexes.withColumn("date_valeur", day_of(col("run_ts")))
        .withColumns({"used_fallback": used_fallback, "taux_euribor_3m": index})
        .withColumn(
            "taux_nominal_20ans",
            cents_nearest(col("taux_euribor_3m") + BANK_MARGIN_PCT),
        )
        .withColumn(
            "taux_usure", cents_nearest(col("taux_nominal_20ans") + USURY_MARGIN_PCT)
        )
        .withColumn(
            "is_consistent",
            _is_valid_rate("taux_nominal_20ans") & _is_valid_rate("taux_usure"),
        )
    )


def extract_rates_per_page(pages: DataFrame) -> DataFrame:
    """Return one rate record per fetched page, using the fallback index if parsing fails."""
    return derive_rates(_scrape_index(pages))


def extract_rates_per_run(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one rate record per `run_ts` in `runs`, parsing only each run's latest page."""
    latest_ids = pages.groupBy("run_ts").agg(F.max("page_id").alias("page_id"))
    latest_pages = pages.join(
        materialize_as_literal(latest_ids), "page_id", "left_semi"
    )
    return derive_rates(runs.join(_scrape_index(latest_pages), "run_ts", "left"))


def write_rates(
    pages: DataFrame, output_path: str, strict: bool = False
) -> ParquetTable:
    """Write rate records to a table partitioned by `is_consistent`.

    Raises:
        DataQualityError: In strict mode, before anything is written, if a record is inconsistent.
    """
    records = extract_rates_per_page(pages)
    is_consistent = col("is_consistent")
    if strict:
        records = materialize(records)
        if page := records.filter(~is_consistent).orderBy("page_id").first():
            raise DataQualityError(
                f"Page {page.page_id} gives a usury rate of {page.taux_usure}%"
            )
    table = ParquetTable.holding(records, output_path, ["page_id"], ["is_consistent"])
    counts = sum_metrics(
        table.read(),
        consistent=is_consistent,
        inconsistent=~is_consistent,
        fallbacks=col("used_fallback"),
    )
    log.info("Derived rates: %s", counts)
    return table


def latest_rate(
    rate_feed: DataFrame, assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Return the last received loan rate, regardless of its date, as a scalar subquery."""
    last_received = max_by("taux_nominal_20ans", "seq")
    return rate_feed.agg(rate_or_default(last_received, assumptions)).scalar()


def last_rate_per_run(rate_feed: DataFrame) -> DataFrame:
    """Return the last received loan rate for each run, which may be null."""
    last_received = max_by("taux_nominal_20ans", "seq")
    return rate_feed.groupBy("run_ts").agg(last_received.alias("taux_nominal_20ans"))


def rate_history(rate_feed: DataFrame, time_col: str) -> DataFrame:
    """Return the last non-null loan rate per value of `time_col` (`date_valeur` or `run_ts`)."""
    non_null_rates = rate_feed.filter(
        isnotnull(time_col) & isnotnull("taux_nominal_20ans")
    )
    last_received = max_by("taux_nominal_20ans", "seq")
    return non_null_rates.groupBy(time_col).agg(
        last_received.alias("taux_nominal_20ans")
    )


def _scrape_index(pages: DataFrame) -> DataFrame:
    index = scraped_index(col("status"), col("html"))
    return pages.select("page_id", "run_ts", index.alias("scraped_index"))


def _is_valid_rate(rate_col: str) -> Column:
    return col(rate_col).isNotNull() & col(rate_col).between(*VALID_RATE_RANGE_PCT)


@query
def build_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index, loan rate and usury ceiling derived from each fetched page."""
    table = write_rates(
        read_table(spark, data_dir, "rate_pages"), create_scratch_folder(spark, "rates")
    )
    return table.read().select(
        "page_id",
        "date_valeur",
        "scraped_index",
        "used_fallback",
        "taux_euribor_3m",
        "taux_nominal_20ans",
        "taux_usure",
        "is_consistent",
    )
