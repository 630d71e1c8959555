"""Test data builders for small input tables. All names, numbers and requests are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rxledger.schema import INPUT_SCHEMAS, RAW_COLUMNS

HEADER = ",".join(name.title() for name in RAW_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after the test base date."""
    return datetime(2025, 9, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def make_claim(
    npi="1",
    drug="Alpha",
    claims=10.0,
    cost=100.0,
    state="CA",
    specialty="Cardiology",
    brand=None,
    **extra,
):
    """Build a raw claims row. Unspecified columns without a default are null."""
    return {
        "prscrbr_npi": npi,
        "gnrc_name": drug,
        "tot_clms": claims,
        "tot_drug_cst": cost,
        "prscrbr_state_abrvtn": state,
        "prscrbr_type": specialty,
        "brnd_name": brand,
        **extra,
    }


def make_revision(revision_id: int, on_day: float, **overrides) -> dict:
    """Build a ``claim_revisions`` row."""
    return make_claim(revision_id=revision_id, revised_at=day(on_day), **overrides)


def make_csv_line(**overrides) -> str:
    """Build a claim as a CSV line. Values are written verbatim, without quoting."""
    row = make_claim(**overrides)
    return ",".join(
        "" if row.get(name) is None else str(row[name]) for name in RAW_COLUMNS
    )


def make_delivery(
    file_id: int, year: int, on_day: float = 0, header: str = HEADER
) -> dict:
    """Build a ``claim_files`` row."""
    name = f"claims_{year}.csv"
    return {
        "file_id": file_id,
        "data_year": year,
        "file_name": name,
        "delivered_at": day(on_day),
        "header": header,
    }


def make_claim_lines(lines_by_file: dict[int, list[str]], start: int = 1) -> list[dict]:
    """Build ``claim_lines`` rows with sequential line IDs."""
    records = [
        {"file_id": file_id, "line_text": line}
        for file_id, lines in lines_by_file.items()
        for line in lines
    ]
    return add_sequential_ids(records, "line_id", start)


def make_request(**overrides) -> dict:
    """Build a request from valid defaults and the given overrides."""
    return {
        "state": "CA",
        "specialty": "Cardiology",
        "drug_type": "brand",
        "total_claims": 100,
        **overrides,
    }


def make_request_log(id_column: str, bodies: Iterable, start: int = 1) -> list[dict]:
    """Build request log rows. String and None bodies are used as is; others are serialized to JSON."""
    payloads = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    ]
    return add_sequential_ids(
        [{"sent_at": day(i / 50), "body": text} for i, text in enumerate(payloads)],
        id_column,
        start,
    )


def add_sequential_ids(
    records: Iterable[dict], id_column: str = "row_id", start: int = 1
) -> list[dict]:
    """Add a sequential ID to each record, in input order."""
    return [
        {id_column: record_id, **record}
        for record_id, record in enumerate(records, start)
    ]


def to_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Convert records to an Arrow table with the given input table's schema."""
    fields = (field.split() for field in INPUT_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def to_dataframe(
    spark: SparkSession, table_name: str, records: Iterable[dict]
) -> DataFrame:
    """Convert records to a DataFrame with the given input table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, records))


def add_file(
    tables_dir: Path, table_name: str, records: Iterable[dict], days_old: int = 0
) -> None:
    """Add a Parquet file to an input table, backdating its modification time by ``days_old`` days."""
    folder = tables_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(table_name, records), path)
    mtime = path.stat().st_mtime - timedelta(days=days_old).total_seconds()
    os.utime(path, (mtime, mtime))
