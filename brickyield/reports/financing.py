"""Scenario analysis, amortization schedules and returns for loan-financed purchases."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions
from brickyield.functions import finance
from brickyield.functions.implied_rates import annual_return_factor, implied_rate_pct
from brickyield.functions.numbers import is_finite, is_positive
from brickyield.functions.times import day_of
from brickyield.operators.joins import as_of_join
from brickyield.registry import query
from brickyield.selections import valid_listings, with_department
from brickyield.sources.tables import read_table, read_tables
from brickyield.warehouse.facts import has_price_and_rent


@dataclass(frozen=True)
class ScenarioGrid:
    """Parameter grid of loan rates, loan terms and gross rent yields."""

    rate_pct: Sequence[float] = (1.5, 2.5, 3.5, 4.5, 5.5)
    n_months: Sequence[int] = (180, 240, 300)
    yield_pct: Sequence[int] = (5, 7, 9)

    def scenarios(self, spark: SparkSession) -> DataFrame:
        """Return one row per parameter combination.

        The first column, `margin`, is monthly rent minus loan payment per euro of price.
        """
        dimensions = asdict(self)
        combinations = spark.range(1, numPartitions=1)
        for name, values in dimensions.items():
            combinations = combinations.withColumn(name, explode(lit(list(values))))
        rent = finance.rent_at_yield(lit(1.0), col("yield_pct"))
        payment = finance.annuity_factor(col("rate_pct"), col("n_months"))
        return combinations.select((rent - payment).alias("margin"), *dimensions)


STRESS_GRID = ScenarioGrid()


def stress_test(
    listings: DataFrame,
    locations: DataFrame,
    grid: ScenarioGrid = STRESS_GRID,
    assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute valid listing counts by score and mean cashflow per department and scenario.

    Each scenario has a fixed margin per euro of price, so a listing is cashflow-positive in
    exactly the top N scenarios by margin. Listings are pre-aggregated by N, so only the
    aggregates are exploded per scenario.
    """
    scenarios = grid.scenarios(listings.sparkSession)
    charges = assumptions.monthly_charges

    def collect_descending(column: Column) -> Column:
        return scenarios.agg(sort_array(collect_list(column), asc=False)).scalar()

    profitable_margins = F.filter(
        "margins", lambda margin: col("price") * margin > charges
    )
    groups = (
        with_department(valid_listings(listings), locations)
        .withColumn("margins", collect_descending(col("margin")))
        .withColumn("n_paying", array_size(profitable_margins))
        .groupBy("departement", "n_paying")
        .agg(count("*").alias("n_listings"), F.sum("price").alias("total_price"))
        .withColumn("scenarios", collect_descending(struct("*")))
    )

    exploded = groups.select("*", posexplode("scenarios").alias("place", "scenario"))
    is_profitable = (col("place") < col("n_paying")).cast("double")
    score = finance.investment_score(
        is_profitable, col("yield_pct").cast("double"), assumptions
    )
    listing_count = col("n_listings")
    score_counts = (
        F.sum(when(score == value, listing_count).otherwise(0)).alias(
            f"n_score_{value:.0f}"
        )
        for value in (
            finance.SELF_FINANCING_SCORE,
            finance.GOOD_YIELD_SCORE,
            finance.BASE_SCORE,
        )
    )
    mean_cashflow = (
        F.sum(col("total_price") * col("margin")) / F.sum(listing_count) - charges
    )
    return (
        exploded.select("*", "scenario.*")
        .groupBy("departement", *asdict(grid))
        .agg(*score_counts, mean_cashflow.alias("cashflow_moyen"))
    )


def yearly_amortization_schedules(
    facts: DataFrame,
    stored_rates: DataFrame,
    assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute interest, principal and closing balance per fact and loan year.

    Each loan uses the rate as of the fact's load date. Balances have a closed form, so each
    year is computed independently.
    """
    valid_rates = stored_rates.filter(
        isnotnull("date_valeur") & isnotnull("taux_interet_moyen")
    )
    rates = valid_rates.groupBy("date_valeur").agg(
        max_by("taux_interet_moyen", "id").alias("rate_pct")
    )
    price = col("prix_acquisition")
    rate_pct = finance.rate_or_default(col("rate_pct"), assumptions)
    loans = as_of_join(
        facts.filter(is_positive(price)),
        rates,
        day_of(col("date_creation")),
        "date_valeur",
    ).withColumn("payment", finance.loan_payment(price, rate_pct, assumptions))

    year_starts = sequence(lit(0), lit(assumptions.loan_months - 1), lit(12))
    loan_years = loans.select(
        "*", posexplode(year_starts).alias("years_paid", "months_paid")
    )
    start_month = col("months_paid")
    end_month = least(start_month + 12, lit(assumptions.loan_months))
    opening_balance = price * finance.remaining_balance_ratio(
        rate_pct, start_month, assumptions
    )
    closing_balance = price * finance.remaining_balance_ratio(
        rate_pct, end_month, assumptions
    )
    interest = col("payment") * (end_month - start_month) - (
        opening_balance - closing_balance
    )
    return loan_years.select(
        "listing_id",
        (col("years_paid") + 1).alias("loan_year"),
        when(rate_pct > 0, interest).otherwise(0.0).alias("interest_paid"),
        (opening_balance - closing_balance).alias("principal_paid"),
        closing_balance.alias("closing_balance"),
    )


def break_even_rates(
    facts: DataFrame, assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the loan rate at which each fact's cashflow is zero; null if no positive solution."""
    payment = col("loyer_estime") - assumptions.monthly_charges
    rate_pct = implied_rate_pct(col("prix_acquisition"), payment, assumptions)
    return facts.filter(has_price_and_rent()).select(
        "listing_id",
        payment.alias("affordable_payment"),
        rate_pct.alias("break_even_pct"),
    )


def annualized_returns(
    facts: DataFrame, assumptions: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute each fact's purchase costs and the annual return factor on them through resale."""
    price = col("prix_acquisition")
    cashflow = col("cashflow")
    return facts.filter(
        is_positive(price) & is_finite(cashflow) & (price + cashflow > 0)
    ).select(
        "listing_id",
        (price * assumptions.purchase_cost_share).alias("outlay"),
        annual_return_factor(price, cashflow, assumptions).alias("annual_factor"),
    )


@query
def financing_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress-test all listings over a grid of loan rates, terms and yields, by department."""
    return stress_test(*read_tables(spark, data_dir, "listings", "dim_location"))


@query
def loan_schedule_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly loan amortization schedule for each stored listing."""
    return yearly_amortization_schedules(
        *read_tables(spark, data_dir, "fact_listings", "ref_taux")
    )


@query
def break_even_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest loan rate at which each stored listing's rent covers payment and charges."""
    return break_even_rates(read_table(spark, data_dir, "fact_listings"))


@query
def investment_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IRR of buying, renting out and reselling each stored listing."""
    return annualized_returns(read_table(spark, data_dir, "fact_listings"))
