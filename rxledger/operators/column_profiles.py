"""Exact column profiling to detect missing, shifted or implausible values before cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.generators import unpivot_values
from rxledger.functions.numbers import nan_to_null
from rxledger.functions.text import is_blank
from rxledger.operators.keys import null_safe_join
from rxledger.operators.ranking import add_running_totals
from rxledger.runtime import materialize


def _medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact median per group from the value counts in ``rows``, averaging the two middle values."""
    ranked = add_running_totals(
        counts.filter(F.col("number").isNotNull()),
        "rows",
        "number",
        by=keys,
        rank_by="number",
    )
    cumulative_count = F.col("running_total")
    midpoint = F.col("group_total") / 2
    middle_values = ranked.filter(
        (cumulative_count - F.col("rows") <= midpoint) & (cumulative_count >= midpoint)
    )
    return middle_values.groupBy(*keys).agg(F.avg("number").alias("median_value"))


def profile_columns(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Profile each column of ``df`` per source: counts, plus range, mean and median for numeric columns.

    The columns of ``sources`` identify a source, and its rows list the sources to include even when empty. ``df`` is
    scanned once to build value counts, from which all other statistics are derived. NaN is treated as null.
    """
    source_cols = sources.columns
    keys = [*sources.columns, "column_name"]
    string_cols = [
        name for name, dtype in df.drop(*source_cols).dtypes if dtype == "string"
    ]
    padded = df.withColumn("_is_row", F.lit(True)).unionByName(
        sources, allowMissingColumns=True
    )
    unpivoted = padded.select(
        *source_cols,
        "_is_row",
        unpivot_values(
            string_cols, df.drop(*source_cols, *string_cols).columns, "column_name"
        )
    )
    grouped = unpivoted.groupBy(
        *keys, "text", nan_to_null(F.col("number")).alias("number")
    )
    counts = materialize(grouped.agg(F.count("_is_row").alias("rows")))

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_string = F.col("column_name").isin(string_cols)
    is_null = F.col("text").isNull() & F.col("number").isNull()
    profiles = counts.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        count_where(is_null).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(F.col("rows"))).alias("top_count"),
        F.when(is_string, count_where(is_blank(F.col("text")))).alias("blank_count"),
        F.when(~is_string, count_where(F.col("number") < 0)).alias("negative_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.try_divide(
            F.sum(F.col("number") * F.col("rows")), count_where(~is_null)
        ).alias("mean_value"),
    )
    return null_safe_join(profiles, _medians(counts, keys), keys, "left")
