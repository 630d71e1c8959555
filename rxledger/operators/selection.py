"""Exact order statistics without a global sort.

Spark's exact ``percentile`` and a large ``limit`` both gather their input in a single task. Here a quantile
sketch brackets the target rank and exact counts verify the bounds, which shrinks the search space about
1000x per iteration. Tasks return only aggregates.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.runtime import coalesce_for_sketches, materialize

# Switch to a top-k once few values remain and the rank is close to either end of the sort order.
TOP_K_VALUES = 1_000_000
TOP_K_LIMIT = 5_000
SKETCH_ACCURACY = 10_000


def _values_at_ranks(values: DataFrame, ranks: Sequence[int], count: int) -> list:
    """Return the ``value`` at each of a few nearby, ascending ranks among the ``count`` rows of ``values``."""
    value = F.col("value")
    from_bottom = ranks[-1]
    from_top = count - ranks[0] + 1
    if count <= TOP_K_VALUES and min(from_bottom, from_top) <= TOP_K_LIMIT:
        if from_bottom <= from_top:
            lowest = values.orderBy(value).take(from_bottom)
            return [lowest[rank - 1].value for rank in ranks]
        highest = values.orderBy(value.desc()).take(from_top)
        return [highest[count - rank].value for rank in ranks]

    margin = 2 / SKETCH_ACCURACY
    quantiles = [
        max(0.0, ranks[0] / count - margin),
        min(1.0, ranks[-1] / count + margin),
    ]
    low, high = (
        coalesce_for_sketches(values)
        .agg(F.percentile_approx(value, quantiles, SKETCH_ACCURACY))
        .first()[0]
    )
    # Each bound gets its own bucket, so the search terminates even when one value dominates the table.
    buckets = [
        (value < low, None),
        (value == low, low),
        ((value > low) & (value < high), None),
        ((value > low) & (value == high), high),
        (value > high, None),
    ]
    sizes = values.agg(*(F.count_if(in_bucket) for in_bucket, _ in buckets)).first()
    results, offset = [], 0
    for (in_bucket, constant_value), size in zip(buckets, sizes):
        bucket_ranks = [
            rank - offset for rank in ranks if offset < rank <= offset + size
        ]
        if constant_value is not None:
            results += [constant_value] * len(bucket_ranks)
        elif bucket_ranks:
            results += _values_at_ranks(
                materialize(values.filter(in_bucket)), bucket_ranks, size
            )
        offset += size
    return results


def _non_null_values(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).select(F.col(column).alias("value"))


def kth_smallest(df: DataFrame, column: str, k: int, count: int) -> float:
    """Return the k-th smallest (1-based) of the ``count`` non-null values in a numeric column."""
    if not 1 <= k <= count:
        raise ValueError(f"There is no rank {k} among {count} values.")
    return _values_at_ranks(_non_null_values(df, column), [k], count)[0]


def exact_quantile(df: DataFrame, column: str, q: float) -> float | None:
    """Return the linearly interpolated quantile of a column's non-null values, or None if there are none."""
    values = _non_null_values(df, column)
    count = values.count()
    if count == 0:
        return None
    position = Fraction(str(q)) * (count - 1)
    lower, upper = _values_at_ranks(
        values, [math.floor(position) + 1, math.ceil(position) + 1], count
    )
    return lower if lower == upper else lower + (upper - lower) * float(position % 1)


def head_sample(df: DataFrame, n: int, position: str) -> DataFrame:
    """Return the first ``n`` rows by a unique numeric ``position`` without shuffling them; 0 means all rows."""
    if n < 0:
        raise ValueError("The sample size can't be negative.")
    if n == 0 or (count := df.count()) <= n:
        return df
    return df.filter(F.col(position) <= kth_smallest(df, position, n, count))
