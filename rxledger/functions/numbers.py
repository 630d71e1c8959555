"""Numeric parsing, division and rounding."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, exponent and surrounding spaces.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number and propagate it through sums."""
    return F.when(~F.isnan(value), value)


def is_known(value: Column) -> Column:
    """Check whether a double is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def exceeds(value: Column, threshold: float) -> Column:
    """Check whether a double is strictly above ``threshold`` and not NaN. Supports Parquet predicate pushdown."""
    return (value > threshold) & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, or return null. A plain cast would also accept 'NaN' and '1d'."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def _fast_round(
    value: Column, scale: int, exact_round: Callable[[Column, int], Column]
) -> Column:
    """Round arithmetically where safe. Spark's rounding formats and parses each value, which only matters near ties."""
    scaled = value * 10**scale
    nearest = F.rint(scaled)
    use_fast_path = (
        (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e11) & (nearest != 0)
    )
    return F.when(use_fast_path, nearest / 10**scale).otherwise(
        exact_round(value, scale)
    )


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double's shortest decimal representation half up. Matches Spark's ``round``, but is faster."""
    return _fast_round(value, scale, F.round)


def round_decimal_half_even(value: Column, scale: int) -> Column:
    """Round a double's shortest decimal representation half to even. Matches Spark's ``bround``, but is faster."""
    return _fast_round(value, scale, F.bround)


def round_half_even(value: Column, scale: int) -> Column:
    """Round as NumPy and pandas do: scale up, round to the nearest integer with ties to even, scale down."""
    return F.rint(value * 10**scale) / 10**scale
