"""Ingest a plain claims CSV file into the input tables used by downstream jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rxledger.schema import RAW_COLUMNS
from rxledger.sources import files
from rxledger.sources.claim_csv import row_index_in_partition, scan_typed_csv
from rxledger.sources.tables import read_table, table_path


def _check_is_single_file(spark: SparkSession, path: str) -> None:
    """Require a single file, since row IDs (split byte offset plus row index) are only unique within one file."""
    if len(spark.read.text(path).inputFiles()) != 1:
        raise ValueError(f"{path} must be a single file.")


def _get_column_max(
    spark: SparkSession, tables_dir: str, table: str, column: str
) -> int:
    if not files.exists(spark, table_path(tables_dir, table)):
        return 0
    return read_table(spark, tables_dir, table).agg(F.max(column)).first()[0] or 0


def import_claims(spark: SparkSession, csv_file: str, tables_dir: str) -> int:
    """Create the ``raw_claims`` table from a CSV file with the expected header and return its row count."""
    _check_is_single_file(spark, csv_file)
    claims = scan_typed_csv(
        spark, csv_file, position="position", check_header=True, line_end=None
    )
    row_id = (F.col("position.split") + F.col("position.row")).alias("row_id")
    claims.select(row_id, *RAW_COLUMNS).write.parquet(
        table_path(tables_dir, "raw_claims")
    )
    return read_table(spark, tables_dir, "raw_claims").count()


def add_delivery(spark: SparkSession, csv_file: str, tables_dir: str, year: int) -> int:
    """Ingest a file as the latest delivery for ``year`` and return its ``file_id``.

    The delivery is registered in ``claim_files`` only after its lines are written, so orphaned lines from an
    interrupted run are never used.
    """
    _check_is_single_file(spark, csv_file)
    position = F.col("_metadata.file_block_start") + row_index_in_partition()
    raw_lines = spark.read.text(csv_file).select(position.alias("place"), "value")
    header = raw_lines.filter(F.col("place") == 0).first()
    if header is None:
        raise ValueError(f"{csv_file} is empty.")

    file_id = 1 + max(
        _get_column_max(spark, tables_dir, table, "file_id")
        for table in ("claim_files", "claim_lines")
    )
    file_id_col = F.lit(file_id).cast("bigint").alias("file_id")
    line_id_col = (
        F.col("place") + _get_column_max(spark, tables_dir, "claim_lines", "line_id")
    ).alias("line_id")
    lines = raw_lines.filter(F.col("place") > 0).select(
        line_id_col, file_id_col, F.col("value").alias("line_text")
    )
    lines.write.mode("append").parquet(table_path(tables_dir, "claim_lines"))

    file_metadata = spark.range(1, numPartitions=1).select(
        file_id_col,
        F.lit(year).alias("data_year"),
        F.lit(csv_file.rpartition("/")[2]).alias("file_name"),
        F.current_timestamp().alias("delivered_at"),
        F.lit(header.value).alias("header"),
    )
    file_metadata.write.mode("append").parquet(table_path(tables_dir, "claim_files"))
    return file_id
