"""Score cost prediction requests as they arrive.

The model is loaded once at startup. Spark's file sink commits each micro-batch atomically, which together
with deduplication gives each request exactly one response, even across restarts.
"""

from pyspark.sql import DataFrame

from rxledger.operators.requests import explode_request_batches
from rxledger.operators.scoring import score_items, score_requests
from rxledger.sources.model_store import load_cost_model
from rxledger.streaming.common import (
    StreamedTable,
    StreamSettings,
    deduplicate_stream,
    start,
)


def _start_append_stream(
    df: DataFrame, outcome_column: str, path: str, settings: StreamSettings
) -> StreamedTable:
    spark = df.sparkSession
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(outcome_column)
        .option("path", path)
    )
    reader = spark.read.schema(df.schema)
    return StreamedTable(
        start(spark, writer, settings), lambda: reader.parquet(path).select(df.columns)
    )


def score_request_stream(
    log_df: DataFrame, model_folder: str, folder: str, settings: StreamSettings
) -> StreamedTable:
    """Append one response per single request to a table in ``folder``. Rejections include their invalid fields."""
    model = load_cost_model(log_df.sparkSession, model_folder)
    responses_df = score_requests(
        deduplicate_stream(log_df, "request_id", settings), model
    )
    return _start_append_stream(
        responses_df, "status", f"{folder}/streamed_responses", settings
    )


def score_batch_stream(
    log_df: DataFrame, model_folder: str, folder: str, settings: StreamSettings
) -> StreamedTable:
    """Append one result per batch item to a table in ``folder``. Invalid batches are kept with a rejection reason."""
    model = load_cost_model(log_df.sparkSession, model_folder)
    scored_items_df = score_items(
        explode_request_batches(deduplicate_stream(log_df, "batch_id", settings)), model
    )
    return _start_append_stream(
        scored_items_df, "batch_status", f"{folder}/streamed_item_responses", settings
    )
