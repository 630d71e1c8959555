"""Ranks, running totals and shares over groups of any size."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.runtime import materialize


def sort_report(df: DataFrame, by: str, keys: Sequence[str]) -> DataFrame:
    """Sort by a measure in descending order with nulls last, breaking ties by ``keys``."""
    return df.orderBy(F.desc_nulls_last(by), *keys)


def top_k(df: DataFrame, by: str, keys: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows in ``sort_report`` order without a full sort."""
    return sort_report(df, by, keys).limit(n)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Aggregate all of ``df`` as a scalar subquery. This rescans ``df``, so materialize it if it is expensive."""
    return df.agg(aggregate).scalar()


def add_share_of_total(df: DataFrame, measure: str, output_column: str) -> DataFrame:
    """Add each row's share of the sum of ``measure``, or null if that sum is 0."""
    return df.withColumn(
        output_column, F.try_divide(measure, global_aggregate(df, F.sum(measure)))
    )


def add_running_totals(
    df: DataFrame,
    measure: str,
    key: str,
    by: Sequence[str] = (),
    slices: int | None = None,
    rank_by: str | None = None,
) -> DataFrame:
    """Add ``rank``, ``running_total``, ``group_rows`` and ``group_total`` within each ``by`` group.

    Rows are ordered by ``measure`` descending (or ``rank_by`` ascending), then ``key``. A plain window would
    sort a whole group in one task. Instead, rows are range-partitioned evenly, regardless of group sizes and
    ties; each partition is ranked independently and then offset by the totals of the preceding partitions.
    ``slices`` sets the number of partitions; by default Spark derives it from the data size.
    """
    order_by = [F.asc(rank_by) if rank_by else F.desc(measure), F.asc(key)]
    repartitioned = df.repartitionByRange(*([slices] if slices else []), *by, *order_by)
    # Range boundaries are sampled, so materialize to ensure that totals and ranks use the same partitions.
    materialized = materialize(
        repartitioned.withColumns(
            {
                "_group": F.struct(*by) if by else F.lit(0),
                "_slice": F.spark_partition_id(),
            }
        )
    )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = materialized.groupBy("_group", "_slice").agg(
        F.count("*").alias("rows"), F.sum(measure).alias("total")
    )
    offsets = totals.select(
        "_group",
        "_slice",
        F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)).alias(
            "_rows_before"
        ),
        F.coalesce(F.sum("total").over(preceding_window), F.lit(0)).alias(
            "_total_before"
        ),
        F.sum("rows").over(group_window).alias("group_rows"),
        F.sum("total").over(group_window).alias("group_total"),
    )

    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialized.join(offsets, ["_group", "_slice"]).select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("rank"),
        (F.col("_total_before") + F.sum(measure).over(running_window)).alias(
            "running_total"
        ),
        "group_rows",
        "group_total",
    )


def is_below_share(value: Column, total: Column, share: float) -> Column:
    """Check whether ``value`` is less than ``share`` of ``total``. The comparison is exact for integers."""
    fraction = Fraction(str(share))
    return value * fraction.denominator < total * fraction.numerator


def rows_in_share(row_count: int, share: float) -> int:
    """Return the number of rows that make up ``share`` of ``row_count``, rounded up."""
    return math.ceil(Fraction(str(share)) * row_count)
