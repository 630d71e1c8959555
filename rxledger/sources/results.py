"""Idempotent writers for result tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxledger.runtime import get_shared_folder
from rxledger.sources import files


def write_partitioned_by_outcome(
    rows: DataFrame, path: str, outcome_column: str, format: str = "parquet"
) -> DataFrame:
    """Overwrite ``path`` with ``rows``, partitioned by ``outcome_column``, and return the data read back.

    Valid and rejected rows are written in a single pass and can be read independently.
    JSON records also include the outcome, since each line may be consumed on its own.
    """
    if format == "json":
        writer = rows.select(F.to_json(F.struct("*")), outcome_column).write.format(
            "text"
        )
    else:
        writer = rows.write.format(format)
    writer.partitionBy(outcome_column).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).save(path)
    return (
        rows.sparkSession.read.format(format)
        .schema(rows.schema)
        .load(path)
        .select(rows.columns)
    )


@contextmanager
def stored_by_column(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet files for the duration of the block.

    For large, repeatedly scanned data this is faster than a checkpoint, which is row-based and always read in full.
    """
    spark = rows.sparkSession
    with files.staging_folder(
        spark, f"{get_shared_folder(spark)}/columns"
    ) as staging_path:
        rows.write.parquet(f"{staging_path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_path}/rows")


def _list_snapshots(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Return (version, path) for both snapshot slots in ``folder``, oldest first. Version 0 means uncommitted."""
    paths = [f"{folder}/{slot}" for slot in ("a", "b")]
    return sorted((files.read_json(spark, f"{path}.json") or 0, path) for path in paths)


def write_snapshot(rows: DataFrame, folder: str) -> None:
    """Overwrite a small, frequently updated table.

    Writes alternate between two slots, so the previous snapshot survives a failed write.
    """
    spark = rows.sparkSession
    (_, path), (latest_version, _) = _list_snapshots(spark, folder)
    files.write_json(spark, f"{path}.json", None)
    rows.write.mode("overwrite").parquet(path)
    files.write_json(spark, f"{path}.json", latest_version + 1)


def read_snapshot(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest snapshot committed by ``write_snapshot``, or return an empty DataFrame if there is none."""
    version, path = _list_snapshots(spark, folder)[-1]
    return spark.read.schema(schema).parquet(*[path] * bool(version))


def append_new_rows(rows: DataFrame, path: str, key_column: str) -> None:
    """Append ``rows`` to the Parquet table at ``path``, skipping keys that are already in the table."""
    spark = rows.sparkSession
    if files.exists(spark, path):
        rows = rows.join(
            spark.read.schema(rows.schema).parquet(path).select(key_column),
            key_column,
            "left_anti",
        )
    rows.write.mode("append").parquet(path)
