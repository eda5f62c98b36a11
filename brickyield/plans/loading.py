"""Insert-only load of enriched listings into the fact table; existing ids are never updated."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)

from brickyield import schemas
from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions import listing
from brickyield.functions.times import batch_time, utc_wall_time
from brickyield.operators.joins import filter_new_rows, lookup_join
from brickyield.operators.picks import first_per_key
from brickyield.operators.sets import sum_metrics, union_all
from brickyield.plans.enrichment import RoundingMode, with_investment_metrics
from brickyield.plans.file_enrichment import with_batch_rate
from brickyield.registry import query
from brickyield.sources.batch_folders import (
    ENRICHED,
    FAILED,
    LISTINGS,
    DEFAULT_BATCH_ID,
    RATES,
    BatchFolders,
    archived_lines,
    line_records,
)
from brickyield.sources.scratch import materialize, create_scratch_folder
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table, read_tables
from brickyield.warehouse.tables import create_working_copy

log = logging.getLogger(__name__)

LOADED_METRICS = (
    "price",
    "loyer_estime",
    "rentabilite_brute",
    "cashflow",
    "score_investissement",
)
LOADED_FIELDS = ("id", "code_insee", *LOADED_METRICS)
OUTCOME_COUNTS = ("n_input", "n_inserted", "n_failed", "n_ignored")

_LOADED_SCHEMA = schemas.only(schemas.ENRICHED, *LOADED_FIELDS)


@dataclass(frozen=True)
class Load:
    """The validated input and pending inserts of a fact table load.

    Attributes:
        checked: All input rows, with a failure `reason` that is null for valid rows.
        new_facts: The fact rows to insert, each with its `batch_id`.
    """

    checked: DataFrame
    new_facts: DataFrame

    @classmethod
    def prepare(
        cls,
        results: DataFrame,
        existing_facts: DataFrame,
        run_time: Column | None = None,
    ) -> "Load":
        """Validate and deduplicate results without writing to the warehouse.

        The output is materialized, so later appends to `existing_facts` do not change it.

        Args:
            results: Enriched listings with a `batch_id` and a `position`. The first valid row
                for each id is kept.
            run_time: The facts' `date_creation`. Defaults to the timestamp in their batch id.
        """
        run_time = _batch_timestamp() if run_time is None else run_time
        order_cols = ("run_ts", "batch_id", "position")
        annotated = results.withColumns(
            {"run_ts": run_time, "reason": load_failure_reason()}
        )
        checked = materialize(annotated.select(*order_cols, *LOADED_FIELDS, "reason"))
        valid_rows = with_fact_columns(
            checked.filter(col("reason").isNull()), col("run_ts")
        )
        candidates = valid_rows.select(*order_cols, *schemas.LOADED_FACT.names)
        deduped = first_per_key(candidates, ["listing_id"], order_cols)
        return cls(
            checked,
            materialize(filter_new_rows(deduped, existing_facts, ["listing_id"])),
        )

    def failed(self) -> DataFrame:
        """Return the rows that failed validation, with their `reason`."""
        return self.checked.filter(col("reason").isNotNull())

    def report(self, batches: DataFrame | None = None) -> DataFrame:
        """Count rows by outcome per batch, including any of `batches` that have no rows."""
        dfs = [
            self.checked.select(
                "batch_id", col("reason").isNotNull().alias("is_failed")
            ),
            self.new_facts.select("batch_id", lit(True).alias("is_inserted")),
        ]
        events = union_all(
            dfs if batches is None else [*dfs, batches.select("batch_id")]
        )
        counts = events.groupBy("batch_id").agg(
            count("is_failed").alias("n_input"),
            count("is_inserted").alias("n_inserted"),
            count_if("is_failed").alias("n_failed"),
        )
        n_ignored = col("n_input") - col("n_inserted") - col("n_failed")
        return counts.withColumn("n_ignored", n_ignored)


def load_failure_reason() -> Column:
    """Return the reason an enriched listing cannot be loaded, or null if it is valid."""
    null_checks = (
        when(col(name).isNull(), f"missing_{name}") for name in LOADED_METRICS
    )
    return coalesce(listing.key_rejection_reason(), *null_checks)


def with_fact_columns(enriched: DataFrame, created_at: Column) -> DataFrame:
    """Add the fact table's listing id, purchase price and load timestamp columns."""
    return enriched.withColumns(
        {
            "listing_id": listing.listing_id(),
            "prix_acquisition": col("price"),
            "date_creation": created_at,
        }
    )


def load_results(
    results: DataFrame, facts: ParquetTable, folders: BatchFolders
) -> dict[str, int]:
    """Insert new listings, quarantine failed rows in their batch folders and count outcomes.

    The load is idempotent: a rerun, even after an interruption, inserts only the missing rows.
    """
    load = Load.prepare(results, facts.read())
    folders.write({FAILED: load.failed()}, load.checked.select("batch_id").distinct())
    facts.append(load.new_facts)
    counts = sum_metrics(load.report(), **{name: col(name) for name in OUTCOME_COUNTS})
    log.info("Loaded facts: %s", counts)
    return counts


def results_or_fallback(
    result_lines: DataFrame,
    listing_lines: DataFrame,
    rate_lines: DataFrame,
    assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each batch's results, or compute metrics from its staged listings if it has none.

    `origin` is 'primary' or 'fallback'. Listings are decoded only for the batches that need them.
    """
    results = materialize(line_records(result_lines, _LOADED_SCHEMA))
    enriched_batches = results.select("batch_id").distinct()
    pending = lookup_join(listing_lines, enriched_batches, ["batch_id"], "left_anti")
    listings = line_records(
        pending, schemas.only(schemas.LISTING, "id", "code_insee", "price")
    )
    rates = line_records(rate_lines, schemas.RATE)
    with_rate = with_batch_rate(listings.filter(col("price") > 0), rates, assumptions)
    fallback = with_investment_metrics(
        with_rate, col("rate_pct"), RoundingMode.AT_THE_END, assumptions
    )
    return union_all(
        df.select("batch_id", "position", lit(origin).alias("origin"), *LOADED_FIELDS)
        for origin, df in (("primary", results), ("fallback", fallback))
    )


def _batch_timestamp() -> Column:
    """Return the timestamp in the batch id, or the current UTC time for rows without a batch."""
    batch_id = col("batch_id")
    now = utc_wall_time(current_timestamp())
    return when(batch_id == DEFAULT_BATCH_ID, now).otherwise(batch_time(batch_id))


def _parse_archived_results(archive: DataFrame) -> DataFrame:
    return line_records(archived_lines(archive, ENRICHED), _LOADED_SCHEMA)


@query
def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived results into a copy of the fact table and return that table."""
    facts = create_working_copy(spark, data_dir, "fact_listings")
    results = _parse_archived_results(read_table(spark, data_dir, "batch_lines"))
    load_results(
        results, facts, BatchFolders(spark, create_scratch_folder(spark, "batches"))
    )
    return facts.read()


@query
def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would insert, reject and ignore as duplicates per archived batch."""
    archive, facts = read_tables(spark, data_dir, "batch_lines", "fact_listings")
    return Load.prepare(_parse_archived_results(archive), facts).report(archive)


@query
def load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived result lines that need fixing before loading, with the failure reason."""
    results = _parse_archived_results(read_table(spark, data_dir, "batch_lines"))
    line_id = col("position").alias("line_id")
    reason = load_failure_reason().alias("reason")
    return results.select("batch_id", line_id, "id", "code_insee", reason).dropna(
        subset="reason"
    )


@query
def load_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to load per archived batch, using fallback metrics if it has no results."""
    archive = read_table(spark, data_dir, "batch_lines")
    lines = (archived_lines(archive, feed) for feed in (ENRICHED, LISTINGS, RATES))
    load_input = results_or_fallback(*lines)
    return load_input.select(
        "batch_id", "origin", "id", "code_insee", "price", "loyer_estime"
    )
