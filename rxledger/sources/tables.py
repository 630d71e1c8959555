"""Batch and streaming readers for the input tables, each a Parquet file or folder with a declared schema."""

import re

from pyspark.sql import DataFrame, SparkSession

from rxledger.schema import INPUT_SCHEMAS

BATCH_BYTES_PER_CORE = 2**30
# By default, the file source ignores files modified more than a week before the latest file it has seen.
UNLIMITED_FILE_AGE = "365000d"


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``tables_dir``."""
    return f"{str(tables_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read the current contents of an input table as a batch DataFrame."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(tables_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, regardless of file age. A backlog is split across micro-batches."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source rejects a literal path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(
        re.sub(r"[^/]+$", r"{\g<0>}", table_path(tables_dir, table_name))
    )
