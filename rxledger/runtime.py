"""Helpers for jobs that run multiple Spark actions: shared storage, concurrency and small result sets."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8
MAX_SKETCH_TASKS = 8_192

T = TypeVar("T")
R = TypeVar("R")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            root = tempfile.mkdtemp(prefix="rxledger-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{new_id()}"


def new_id() -> str:
    """Generate a random ID for a run or folder."""
    return uuid.uuid4().hex[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the catalog and config of ``spark`` plus ``overrides``. Concurrent jobs are unaffected."""
    session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - session.conf.getAll.items()),
        *overrides.items(),
    ]:
        session.conf.set(key, value)
    return session


def limit_shuffle_partition_size(df: DataFrame, shuffle_bytes: int) -> DataFrame:
    """Rebind ``df`` to a session with an advisory partition size of ``shuffle_bytes``, or less if so configured."""
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if size_match := re.match(
        r"\s*(\d+)([kmgtp]?)",
        df.sparkSession.conf.get(conf_key, None) or "",
        re.IGNORECASE,
    ):
        shuffle_bytes = min(
            shuffle_bytes,
            int(size_match[1]) * 1024 ** "bkmgtp".index(size_match[2].lower() or "b"),
        )
    session = clone_session(df.sparkSession, {conf_key: str(shuffle_bytes)})
    # A union runs in the session of its first input.
    empty_df = (
        session.range(0)
        .limit(0)
        .select(*(F.lit(None).cast(field.dataType) for field in df.schema))
    )
    return empty_df.toDF(*df.columns).union(df)


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it has fewer partitions than cores. Otherwise, skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the task count of a very large scan, as each task emits a sketch per group and one task merges them."""
    return df.coalesce(MAX_SKETCH_TASKS)


def choose_task_count(
    row_count: int, preferred: int, min_rows: int, max_rows: int
) -> int:
    """Return ``preferred``, clamped so that each task gets roughly ``min_rows`` or more and at most ``max_rows``."""
    return max(
        min(preferred, math.ceil(row_count / min_rows)), math.ceil(row_count / max_rows)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Returns the results in input order. All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item, such as a year or report, using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(func, item) for item in items))


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Convert a small set of summary records to a DataFrame, ignoring keys that are not in ``schema``."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def utc_now() -> str:
    """Return the current UTC time as an ISO-8601 string."""
    return datetime.now(timezone.utc).isoformat(timespec="microseconds")
