"""Helpers for comparing query results and running DuckDB SQL."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rxledger.schema import INPUT_SCHEMAS


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def index_by(key: str, records: Iterable[dict]) -> dict:
    """Index records by a column that must be unique."""
    records = list(records)
    index = {record[key]: record for record in records}
    assert len(index) == len(records), f"{key} repeats"
    return index


def run_sql(statement: str, tables_dir: str) -> list[dict]:
    """Run a DuckDB statement against the input tables present in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(
            _normalize_value(field_value) for _, field_value in sorted(value.items())
        )
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return "(" + ",".join(map(_sort_key, value)) + ")"
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _values_match(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-8)
    return one == other


def assert_same_rows(
    actual: list[dict], expected: list[dict], ignore: Iterable[str] = ()
) -> None:
    """Assert that the rows match in any order, comparing the columns of ``expected`` not listed in ``ignore``."""
    assert len(actual) == len(expected)
    columns = [name for name in expected[0] if name not in ignore] if expected else []
    actual_counts, expected_counts = (
        Counter(_normalize_value([row[name] for name in columns]) for row in records)
        for records in (actual, expected)
    )
    unmatched_rows = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    for actual_row, expected_row in zip(*unmatched_rows, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{dict(zip(columns, actual_row))} instead of {dict(zip(columns, expected_row))}"
