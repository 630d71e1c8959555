"""Monetary aggregations.

Amounts are scaled to cents and summed as doubles. Most scaled values are exact integers, but the rest carry
floating-point error, so the low-order bits of a sum can depend on row order. ``spend`` rounds this error away.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(amount: str) -> Column:
    """Sum a dollar column without rounding. Return null if it has no non-null values."""
    return F.sum(F.col(amount) * 100) / 100


def spend_cents(amount: str | Column = "total_drug_cost") -> Column:
    """Sum a dollar column, treating nulls as zero, and return the total in whole cents."""
    return F.rint(F.sum(F.coalesce(amount, F.lit(0.0)) * 100))


def spend(amount: str | Column = "total_drug_cost") -> Column:
    """Return the ``spend_cents`` aggregate in dollars."""
    return spend_cents(amount) / 100


def row_spend(amount: str = "total_drug_cost") -> Column:
    """Return a single row's amount, with the same rounding and null handling as ``spend``."""
    return F.rint(F.coalesce(amount, F.lit(0.0)) * 100) / 100
