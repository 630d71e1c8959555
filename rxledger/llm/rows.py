"""Helpers for building document keys and joining results back to their input rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.operators.keys import broadcast_if_small

DOC_KEY_TYPE = "struct<id: bigint, digest: bigint>"

NewColumns = Callable[[Column], Mapping[str, Column]]


def doc_key(id_col: str, *content: str | Column) -> Column:
    """Build a null-safe join key that identifies a document even if its id is null or duplicated. Keys sort by id."""
    return F.struct(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(*content).alias("digest")
    )


def sanitize_text(text_col: str) -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def temp_column_name(df: DataFrame, name: str = "_result") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame, value: Column, columns_fn: NewColumns
) -> DataFrame:
    """Evaluate ``value`` once per row, regardless of downstream filters, and add the columns ``columns_fn`` derives."""
    name = temp_column_name(df, "_value")
    return (
        df.select("*", F.explode(F.array(value)).alias(name))
        .withColumns(columns_fn(F.col(name)))
        .drop(name)
    )


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    columns_fn: NewColumns,
    may_broadcast: bool = True,
) -> DataFrame:
    """Left join ``df`` on ``key`` to the first column of ``results``, and add the columns ``columns_fn`` derives.

    ``columns_fn`` receives the matching row as a struct, or null. ``results`` should be materialized, with one row
    per key. Disable ``may_broadcast`` for results that grow with the text, to skip the size check and shuffle instead.
    """
    result_col = temp_column_name(df, "_found")
    key_col = temp_column_name(df, "_key")
    packed = results.select(F.struct("*").alias(result_col))
    lookup = broadcast_if_small(packed) if may_broadcast else packed.hint("merge")
    # Project the key before the join, so text that is needed only for the key is not shuffled.
    joined = df.withColumn(key_col, key).join(
        lookup, F.col(key_col) == F.col(result_col)[results.columns[0]], "left"
    )
    return joined.withColumns(columns_fn(F.col(result_col))).drop(result_col, key_col)


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, listed: bool
) -> DataFrame:
    """Semi join (if ``listed``) or anti join ``df`` on ``key`` to the first column of the materialized ``keys``."""
    key_col = temp_column_name(df)
    lookup = broadcast_if_small(keys.select(F.col(keys.columns[0]).alias(key_col)))
    return df.join(
        lookup, key == F.col(key_col), "left_semi" if listed else "left_anti"
    )


def grid_row(item_col: str, height: Column, width: Column) -> Column:
    """Return the cell ids of the grid row selected by the hash of ``item_col``.

    A skewed bucket is salted over a grid: one side of the comparison is replicated across a row and the other across
    a ``grid_column``, so each pair of items shares exactly one cell, and each cell can run in a separate task.
    """
    first_cell = F.pmod(F.xxhash64(item_col), height) * width
    return F.sequence(first_cell, first_cell + width - 1)


def grid_column(item_col: str, height: Column, width: Column) -> Column:
    """Return the cell ids of the grid column selected by the hash of ``item_col``; see ``grid_row``."""
    first_cell = F.pmod(F.xxhash64(item_col), width)
    return F.sequence(first_cell, first_cell + (height - 1) * width, width)
