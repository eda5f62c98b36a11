"""The hourly job: from raw listings, hazard responses and rate pages to new facts.

A range of runs is processed as one set of Spark jobs, not run by run. The job is idempotent:
every write either overwrites a batch's own files or inserts only missing rows, so rerunning a
completed or interrupted job neither loses nor duplicates data.
"""

import logging
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    lit,
    when,
)

from brickyield import schemas
from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.errors import DataQualityError
from brickyield.functions import listing
from brickyield.functions.times import epoch_micros, timestamp_literal
from brickyield.operators.picks import first_per_key
from brickyield.operators.sets import sum_metrics, union_all
from brickyield.plans.enrichment import enrich, with_investment_metrics
from brickyield.plans.feeds import Feeds, distinct_runs
from brickyield.plans.loading import OUTCOME_COUNTS, with_fact_columns
from brickyield.plans.publishing import PublicationLedger
from brickyield.plans.rates import extract_rates_per_run
from brickyield.plans.risks import select_best_responses, extract_risk_records
from brickyield.plans.staging import (
    find_empty_feeds,
    staged_records,
    with_file_position,
)
from brickyield.registry import query
from brickyield.selections import valid_listings
from brickyield.session import run_concurrently
from brickyield.sources.batch_folders import (
    ENRICHED,
    FILE_POSITION,
    LISTINGS,
    BatchFolders,
)
from brickyield.sources.brokers import Broker, FolderBroker
from brickyield.sources.scratch import (
    materialized,
    materialize_as_literal,
    create_scratch_folder,
)
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table, read_tables
from brickyield.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

RAW_TABLES = ("listings", "risk_responses", "rate_pages")

_REJECTED_SCHEMA = schemas.build_schema(
    schemas.TABLES["listings"], reason=schemas.STRING
)


class HourlyJob:
    """The hourly job and its outputs, stored under one root folder.

    Attributes:
        facts: The fact table of the warehouse in `<root>/warehouse`.
        folders: Staged feeds and enriched listings, by batch.
        broker: The broker that feeds are published to; defaults to a `FolderBroker`.
        ledger: Tracks what each run has published, so reruns do not send duplicates.
        set_aside: Quarantine table of rejected listings, with all columns and the reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        broker: Broker | None = None,
        terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
    ) -> None:
        self.facts = Warehouse(spark, f"{root}/warehouse").table("fact_listings")
        self.folders = BatchFolders(spark, f"{root}/batches")
        self.broker = broker or FolderBroker(spark, f"{root}/topics")
        self.ledger = PublicationLedger(spark, f"{root}/published")
        self.set_aside = ParquetTable(
            spark, f"{root}/set_aside", _REJECTED_SCHEMA, ["seq"]
        )
        self.terms = terms

    def run(
        self,
        listings: DataFrame,
        responses: DataFrame,
        pages: DataFrame,
        first_run: datetime | None = None,
        last_run: datetime | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Process the runs from `first_run` to `last_run` inclusive; by default all of them.

        A run with inconsistent rates still publishes its listings and risks, but skips staging
        and loading.

        Returns:
            One row per run, with `is_consistent` and its input, inserted, failed and ignored
            counts.

        Raises:
            DataQualityError: In strict mode, if a run has inconsistent rates. Raised before any
                output is written.
        """
        listings, responses, pages = (
            _filter_run_range(df, first_run, last_run)
            for df in (listings, responses, pages)
        )
        with ExitStack() as stack:
            risks, runs = run_concurrently(
                listings.sparkSession,
                lambda: stack.enter_context(materialized(_build_risk_feed(responses))),
                lambda: materialize_as_literal(
                    extract_rates_per_run(
                        distinct_runs(listings, responses, pages), pages
                    )
                ),
            )
            if strict and (
                failed_run := runs.filter("NOT is_consistent").orderBy("run_ts").first()
            ):
                raise DataQualityError(
                    f"Run {failed_run.run_ts} gives a usury rate of {failed_run.taux_usure}%"
                )

            rates = runs.filter("is_consistent").withColumn(
                "seq", epoch_micros(col("run_ts"))
            )
            feeds = Feeds(listings, risks, rates)
            sizes = feeds.sizes(
                n_failed=listing.is_valid() & listing.key_rejection_reason().isNotNull()
            )
            run_concurrently(
                listings.sparkSession,
                lambda: self._stage_and_enrich(feeds.validated(), sizes),
                lambda: self.ledger.publish(feeds.validated(), sizes, self.broker),
                lambda: self._set_aside(listings, runs, sizes),
            )
        report = materialize_as_literal(
            _build_run_report(runs, sizes, self._load(listings, rates))
        )
        outcomes = {name: col(name) for name in OUTCOME_COUNTS}
        log.info(
            "Hourly job: %s",
            sum_metrics(report, failed_runs=~col("is_consistent"), **outcomes),
        )
        return report

    def _set_aside(
        self, listings: DataFrame, runs: DataFrame, sizes: DataFrame
    ) -> None:
        reason = coalesce(
            listing.rejection_reason(),
            listing.key_rejection_reason(),
            when(~col("is_consistent"), "inconsistent_rate"),
        )
        listings_with_status = listings.join(
            runs.select("run_ts", "is_consistent"), "run_ts"
        )
        rejected_df = listings_with_status.withColumn("reason", reason).dropna(
            subset="reason"
        )
        seq_range = (
            _filter_listing_sizes(sizes)
            .agg(F.min("first_seq"), F.max("last_seq"))
            .first()
        )
        self.set_aside.insert_new(
            rejected_df, among=col("seq").between(*map(lit, seq_range))
        )

    def _stage_and_enrich(self, feeds: Feeds, sizes: DataFrame) -> None:
        """Write staged and enriched files for the runs that have a rate, reading listings once."""
        rates = feeds.rates.select("run_ts", "taux_nominal_20ans")
        sizes = sizes.join(rates, "run_ts", "left_semi")
        listings = with_file_position(feeds.listings, LISTINGS, sizes).join(
            rates, "run_ts"
        )
        rate_pct = col("taux_nominal_20ans")
        join_keys = ["run_ts", "code_insee"]
        enriched_df = enrich(
            listings, feeds.risks, rate_pct, join_keys, terms=self.terms
        )

        # Nulls are not written, so nulling a result's enrichment columns yields the staged listing.
        feed_col = explode(array(lit(LISTINGS), lit(ENRICHED)))
        enrichment_cols = set(schemas.RESULT.names) - set(schemas.LISTING.names)
        staged_and_enriched_df = (
            enriched_df.withColumn("spark_processed_at", current_timestamp())
            .withColumn("feed", feed_col)
            .withColumns(
                {
                    name: when(col("feed") == ENRICHED, col(name))
                    for name in enrichment_cols
                }
            )
            .select(*FILE_POSITION, *schemas.RESULT.names)
        )
        records_by_feed = staged_records(feeds, sizes) | {
            LISTINGS: staged_and_enriched_df
        }
        enriched_sizes = _filter_listing_sizes(sizes).withColumn("feed", lit(ENRICHED))
        empty_feeds = find_empty_feeds(
            sizes.union(enriched_sizes), [*records_by_feed, ENRICHED]
        )
        self.folders.write_records(union_all(records_by_feed.values()), empty_feeds)

    def _load(self, listings: DataFrame, rates: DataFrame) -> DataFrame:
        """Insert the first loadable listing per id, skipping existing ids; return the new facts."""
        loadable_df = valid_listings(listings).filter(
            listing.key_rejection_reason().isNull()
        )
        candidates = with_fact_columns(loadable_df, col("run_ts")).join(
            rates.drop("seq"), "run_ts"
        )
        required_cols = (
            "listing_id",
            "date_creation",
            "seq",
            "code_insee",
            "price",
            "taux_nominal_20ans",
        )
        deduplicated_df = first_per_key(
            candidates.select(*required_cols), ["listing_id"], ["date_creation", "seq"]
        )
        facts = with_investment_metrics(
            deduplicated_df, col("taux_nominal_20ans"), terms=self.terms
        )
        return self.facts.insert_new(
            facts.withColumnRenamed("price", "prix_acquisition")
        )


def _filter_run_range(
    df: DataFrame, first_run: datetime | None, last_run: datetime | None
) -> DataFrame:
    if first_run:
        df = df.filter(col("run_ts") >= timestamp_literal(first_run))
    if last_run:
        df = df.filter(col("run_ts") <= timestamp_literal(last_run))
    return df


def _build_risk_feed(responses: DataFrame) -> DataFrame:
    return extract_risk_records(select_best_responses(responses)).withColumnRenamed(
        "response_id", "seq"
    )


def _filter_listing_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.filter(col("feed") == LISTINGS)


def _build_run_report(
    runs: DataFrame, sizes: DataFrame, new_facts: DataFrame
) -> DataFrame:
    input_counts = _filter_listing_sizes(sizes).join(
        runs.filter("is_consistent"), "run_ts", "left_semi"
    )
    inserted_counts = new_facts.groupBy(col("date_creation").alias("run_ts")).count()
    return (
        runs.select("run_ts", "is_consistent")
        .join(input_counts.withColumnRenamed("n", "n_input"), "run_ts", "left")
        .join(
            inserted_counts.withColumnRenamed("count", "n_inserted"), "run_ts", "left"
        )
        .fillna(0)
        .withColumn("n_ignored", col("n_input") - col("n_inserted") - col("n_failed"))
        .select("run_ts", "is_consistent", *OUTCOME_COUNTS)
    )


def _run_on_scratch_copy(
    spark: SparkSession, data_dir: str
) -> tuple[HourlyJob, DataFrame]:
    job = HourlyJob(spark, create_scratch_folder(spark, "hourly"))
    job.facts.replace(read_table(spark, data_dir, "fact_listings"))
    return job, job.run(*read_tables(spark, data_dir, *RAW_TABLES))


@query
def hourly_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan rate that the hourly job applies to each run, and its source page."""
    listings, responses, pages = read_tables(spark, data_dir, *RAW_TABLES)
    return extract_rates_per_run(
        distinct_runs(listings, responses, pages), pages
    ).select(
        "run_ts", "page_id", "used_fallback", "taux_nominal_20ans", "is_consistent"
    )


@query
def hourly_run_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job for all runs on a copy of the fact table and return the inserted facts."""
    job, _ = _run_on_scratch_copy(spark, data_dir)
    return job.facts.appended().select(*schemas.LOADED_FACT.names)


@query
def hourly_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on a copy of the fact table and return each run's load counts."""
    _, report = _run_on_scratch_copy(spark, data_dir)
    return report.withColumnRenamed("is_consistent", "rates_consistent")
