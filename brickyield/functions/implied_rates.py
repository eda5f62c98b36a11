"""Numerical solvers for per-row rates that have no closed-form solution.

Spark evaluates a loop written as a column expression in interpreted mode. Vectorized NumPy
iteration over Arrow batches is many times faster.
"""

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import exp, pandas_udf

from brickyield.assumptions import DEFAULT_ASSUMPTIONS, InvestmentAssumptions

_MAX_ITERATIONS = 100
# Rounding error can keep a residual above the solver tolerance, but never above this bound.
_RESIDUAL_TOLERANCE = 1e-9

# Pickle by value so executors can run the solvers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def implied_rate_pct(
    price: Column, payment: Column, terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Solve for the annual loan rate given `price` and monthly `payment`; null unless positive."""
    return 1200 * _make_solver_udf(_solve_monthly_loan_rate, terms.loan_months)(
        price, payment
    )


def annual_return_factor(
    price: Column, cashflow: Column, terms: InvestmentAssumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Compute one plus the annual internal rate of return (IRR) of a financed rental property.

    The investor pays the purchase costs, then receives `cashflow` every month of the loan and
    sells for `price` at maturity. Requires `price > 0` and `price + cashflow > 0`.
    """
    log_growth_udf = _make_solver_udf(
        _solve_monthly_log_growth, terms.loan_months, terms.purchase_cost_share
    )
    return exp(12 * log_growth_udf(price, cashflow))


def _solve_monthly_loan_rate(
    price: np.ndarray, payment: np.ndarray, months: int
) -> np.ndarray:
    def relative_payment_error(rate: np.ndarray) -> np.ndarray:
        return price * rate / -np.expm1(-months * np.log1p(rate)) / payment - 1

    # The payment is convex in the rate, so its tangent at zero gives an upper bound on the root.
    total_interest = np.where(
        payment * months > price, payment * months - price, np.nan
    )
    upper_bound = total_interest / price * 2 / (months + 1)
    return _solve_secant(
        relative_payment_error, 2 * upper_bound, upper_bound, tolerance=1e-15
    )


def _solve_monthly_log_growth(
    price: np.ndarray, cashflow: np.ndarray, months: int, purchase_cost_share: float
) -> np.ndarray:
    """Solve for log(1 + monthly IRR) using log present values: near-linear and overflow-safe."""
    log_outlay = np.log(purchase_cost_share)
    log_final_cashflow = np.log((price + cashflow) / price)
    log_monthly_cashflow = np.log(np.abs(cashflow) / price)

    def log_inflow_outflow_ratio(log_growth: np.ndarray) -> np.ndarray:
        log_sale_pv = log_final_cashflow - months * log_growth
        log_rental_pv = log_monthly_cashflow + _log_annuity_value(
            log_growth, months - 1
        )
        log_inflow = np.where(
            cashflow > 0, np.logaddexp(log_sale_pv, log_rental_pv), log_sale_pv
        )
        return log_inflow - np.where(
            cashflow < 0, np.logaddexp(log_outlay, log_rental_pv), log_outlay
        )

    guess = np.full(len(price), 0.005)
    return _solve_secant(log_inflow_outflow_ratio, 0.8 * guess, guess, tolerance=1e-13)


def _log_annuity_value(log_growth: np.ndarray, months: int) -> np.ndarray:
    """Compute the log of the sum of `exp(-log_growth * t)` for t from 1 to `months`."""
    decay = -np.abs(log_growth)
    geometric_sum = np.where(
        decay < 0, np.expm1(decay * months) / np.expm1(decay), months
    )
    return np.log(geometric_sum) - np.minimum(log_growth, log_growth * months)


def _solve_secant(
    residual: Callable[[np.ndarray], np.ndarray],
    prev_x: np.ndarray,
    x: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Find roots of monotone convex or concave residuals; about ten secant iterations suffice."""
    prev_y = residual(prev_x)
    for _ in range(_MAX_ITERATIONS):
        y = residual(x)
        is_active = (np.abs(y) > tolerance) & (y != prev_y)
        if not is_active.any():
            break
        prev_x, prev_y, x = (
            x,
            y,
            np.where(is_active, x - y * (x - prev_x) / (y - prev_y), x),
        )
    if unconverged_count := np.count_nonzero(np.abs(residual(x)) > _RESIDUAL_TOLERANCE):
        raise ArithmeticError(f"The rate of {unconverged_count} rows did not converge")
    return x


def _make_solver_udf(
    solver: Callable[..., np.ndarray], *solver_args: float
) -> Callable[..., Column]:
    def solve_batch(price: pd.Series, amount: pd.Series) -> pd.Series:
        with np.errstate(all="ignore"):
            return pd.Series(solver(price.to_numpy(), amount.to_numpy(), *solver_args))

    return pandas_udf(solve_batch, "double")
