"""Predicates on doubles, and two modes of rounding to cents.

The rounding functions reference their argument several times, so pass a precomputed column
rather than a complex expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when

_INFINITY = float("inf")
_VELTKAMP_SPLITTER = float(2**27 + 1)
_LARGEST_EXACT_INTEGER = float(2**53)
_HALF_CENT_PRECISION_LIMIT = 1e12


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    # Spark orders NaN above infinity, so the upper bound excludes it and still allows pushdown.
    return value.isNotNull() & (value > -_INFINITY) & (value < _INFINITY)


def is_positive(value: Column) -> Column:
    """Return true for finite positive numbers and false otherwise."""
    return value.isNotNull() & (value > 0) & (value < _INFINITY)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def cents_half_up(value: Column) -> Column:
    """Round the decimal representation to cents, ties away from zero: 2.675 becomes 2.68.

    Equivalent to `F.round(value, 2)` but much cheaper, as it avoids string conversion: the
    decimal representation is at or above a midpoint iff the value is at least the double
    nearest to that midpoint.
    """
    magnitude = F.abs(value)
    lower_cents = rint(magnitude * 100 - 0.5)
    cents = lower_cents + (magnitude >= (lower_cents + 0.5) / 100).cast("int")
    # Adding zero normalizes -0.0 to 0.0.
    rounded = signum(value) * cents / 100 + 0.0
    return when(magnitude < _HALF_CENT_PRECISION_LIMIT, rounded).otherwise(
        F.round(value, 2)
    )


def cents_nearest(value: Column) -> Column:
    """Round the exact binary value to cents, ties to even: 2.675 is 2.67499... and becomes 2.67.

    Matches Python's `round`, unlike `bround`. Multiplying by 100 can round a near-midpoint
    value to an exact midpoint, so apparent ties are broken using the rounding error of the
    product, computed exactly as in Dekker (1971).
    """
    scaled = value * 100
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    error = (high * 100 - scaled) + (value - high) * 100
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    cents = rint(when(is_tie, scaled + signum(error) / 2).otherwise(scaled))
    return when(F.abs(scaled) < _LARGEST_EXACT_INTEGER, cents / 100).otherwise(value)
