"""Loan and rent calculations.

Operand order is deliberate: reordering changes some results by a cent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expm1, lit, log1p, nanvl, try_divide, when

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions

SELF_FINANCING_SCORE = 8.0
GOOD_YIELD_SCORE = 6.0
BASE_SCORE = 4.0


def rate_or_default(
    rate_pct: Column, terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Return the loan rate, falling back to the default rate when null."""
    return coalesce(rate_pct, lit(terms.default_rate_pct))


def monthly_rate(rate_pct: Column) -> Column:
    """Convert an annual rate in percent to a monthly decimal rate."""
    return rate_pct / 100 / 12


def _annuity_payment(
    principal: Column, rate_pct: Column, months: Column | int
) -> Column:
    """Build the annuity formula as a `when`; callers add `otherwise` for interest-free loans."""
    rate = monthly_rate(rate_pct)
    return when(1 + rate > 1, principal * rate / (1 - F.pow(1 + rate, -months)))


def loan_payment(
    price: Column, rate_pct: Column, terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Compute the unrounded monthly payment. A non-positive rate is treated as interest-free."""
    months = terms.loan_months
    return _annuity_payment(price, rate_pct, months).otherwise(price / months)


def factored_payment(
    price: Column, rate_pct: Column, terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Compute the payment like `loan_payment`, but as `price * (1 / months)` when interest-free.

    The result can differ from division in the last bit, which affects half-cent rounding.
    """
    months = terms.loan_months
    return _annuity_payment(price, rate_pct, months).otherwise(price * (1 / months))


def annuity_factor(rate_pct: Column, months: Column | int) -> Column:
    """Compute the monthly payment per euro borrowed."""
    return _annuity_payment(lit(1.0), rate_pct, months).otherwise(1 / months)


def remaining_balance_ratio(
    rate_pct: Column,
    months_paid: Column,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> Column:
    """Compute the fraction of principal outstanding: exactly 1 at origination, 0 at maturity."""
    rate = monthly_rate(rate_pct)
    remaining_months = terms.loan_months - months_paid
    log_growth = log1p(rate)
    ratio = expm1(-log_growth * remaining_months) / expm1(
        -log_growth * terms.loan_months
    )
    return when(1 + rate > 1, ratio).otherwise(remaining_months / terms.loan_months)


def estimated_rent(
    price: Column, terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Estimate the monthly rent from the assumed fixed yield."""
    return price * terms.rent_yield / 12


def rent_at_yield(price: Column, yield_pct: Column) -> Column:
    """Compute the monthly rent required for the given gross yield."""
    return price * yield_pct / 1200


def monthly_cashflow(
    rent: Column, payment: Column, terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Compute the monthly rent net of the loan payment and operating costs."""
    return rent - payment - terms.monthly_charges


def gross_yield(rent: Column, price: Column) -> Column:
    """Compute the annual rent as a percentage of the price."""
    return try_divide(rent * 12, price) * 100


def investment_score(
    cashflow: Column,
    yield_pct: Column,
    terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS,
) -> Column:
    """Return 8 if cashflow is positive, else 6 if the yield exceeds the threshold, else 4."""
    zero = lit(0.0)
    return (
        when(nanvl(cashflow, zero) > 0, SELF_FINANCING_SCORE)
        .when(nanvl(yield_pct, zero) > terms.good_yield_pct, GOOD_YIELD_SCORE)
        .otherwise(BASE_SCORE)
    )
