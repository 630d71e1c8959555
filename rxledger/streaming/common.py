"""Shared streaming helpers for starting queries and deduplicating request logs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# RocksDB allows state larger than the JVM heap. Changelog checkpointing uploads only the changes on each commit.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and deduplication settings for a streaming query.

    ``every`` is the trigger interval, such as '1 minute'; None processes the available data and stops.
    ``remember_for`` is how long deduplication state is retained after a request first arrives; None means forever.
    """

    checkpoint: str
    every: str | None = None
    remember_for: str | None = None


@dataclass(frozen=True)
class StreamedTable:
    """A running query and a ``read`` function returning its output table as of the last committed micro-batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def await_rows(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    """Start a streaming query.

    Unless overridden in the session config, state is stored in RocksDB with one partition per core. The query
    copies the config at startup, so the session's original config is restored afterwards.
    """
    trigger = (
        {"processingTime": settings.every} if settings.every else {"availableNow": True}
    )
    defaults = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return (
            writer.option("checkpointLocation", settings.checkpoint)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(
    log_df: DataFrame, id_column: str, settings: StreamSettings
) -> DataFrame:
    """Deduplicate a request stream by ``id_column``. Only the IDs are kept in state.

    Streaming deduplication shuffles every input row, so duplicates within each Arrow batch are
    dropped first. Otherwise a retry storm for one request would skew the shuffle onto a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_column].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    prefiltered_df = log_df.mapInArrow(deduplicate_batches, log_df.schema)
    if settings.remember_for is None:
        return prefiltered_df.dropDuplicates([id_column])
    # Watermark on processing time rather than event time, so late requests are never dropped.
    watermarked_df = prefiltered_df.withColumn(
        "_arrived", F.current_timestamp()
    ).withWatermark("_arrived", settings.remember_for)
    return watermarked_df.dropDuplicatesWithinWatermark([id_column]).drop("_arrived")
