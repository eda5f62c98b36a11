"""Full-table jobs that reprice the fact table and load it into the dashboard database."""

import logging
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions.finance import (
    factored_payment,
    investment_score,
    monthly_cashflow,
)
from brickyield.functions.numbers import cents_half_up, is_finite, is_positive
from brickyield.plans.rates import latest_rate
from brickyield.registry import query
from brickyield.sources.database import FactDatabase, embedded_database
from brickyield.sources.scratch import materialize
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table
from brickyield.warehouse.tables import create_working_copy

log = logging.getLogger(__name__)

DATABASE_URL_KEY = "spark.brickyield.database.url"


def has_price_and_rent() -> Column:
    """Return whether a row has the positive price and finite rent needed to reprice. Never null."""
    return is_positive(col("prix_acquisition")) & is_finite(col("loyer_estime"))


def recompute_at_rate(
    facts: DataFrame,
    rate_pct: Column,
    assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Recompute cashflow and score at a loan rate; rows without valid price or rent are unchanged."""

    def update_if_eligible(name: str, value: Column) -> dict[str, Column]:
        return {name: when(has_price_and_rent(), value).otherwise(col(name))}

    payment = factored_payment(col("prix_acquisition"), col("_rate_pct"), assumptions)
    balance = monthly_cashflow(
        col("loyer_estime"), cents_half_up(col("_payment")), assumptions
    )
    score = investment_score(col("cashflow"), col("rentabilite_brute"), assumptions)
    return (
        facts.withColumn("_rate_pct", rate_pct)
        .withColumn("_payment", payment)
        .withColumn("_balance", balance)
        .withColumns(update_if_eligible("cashflow", cents_half_up(col("_balance"))))
        .withColumns(update_if_eligible("score_investissement", score))
        .drop("_rate_pct", "_payment", "_balance")
    )


def reprice(
    facts: ParquetTable,
    rate_pct: Column,
    assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Reprice the fact table atomically and return each row's new and previous scores."""
    audit_columns = {
        "repriced": has_price_and_rent(),
        "previous_score": col("score_investissement"),
    }
    updated = recompute_at_rate(
        facts.read().withColumns(audit_columns), rate_pct, assumptions
    )
    facts.replace(updated)
    return updated.select(
        "listing_id", "repriced", "cashflow", "score_investissement", "previous_score"
    )


@query
def reprice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice a copy of the fact table at the most recently received loan rate."""
    rate_pct = latest_rate(read_table(spark, data_dir, "rate_feed"))
    return reprice(create_working_copy(spark, data_dir, "fact_listings"), rate_pct)


@query
def load_facts_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all facts into a SQL database twice to show idempotency, then read them back.

    Connects to `spark.brickyield.database.url` if set. Otherwise falls back to an embedded
    database, which executors in other processes cannot reach.
    """
    url = spark.conf.get(DATABASE_URL_KEY, None)
    facts = read_table(spark, data_dir, "fact_listings")
    with (
        nullcontext(FactDatabase(spark, url)) if url else embedded_database(spark)
    ) as database:
        for _ in range(2):
            inserted_count = database.load(facts)
            log.info("Inserted %d facts into %s", inserted_count, database.table)
        return materialize(database.read())
