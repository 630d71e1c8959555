"""Streaming aggregations, each written to its own table under ``folder`` and readable with ``read_snapshot``."""

from pyspark.sql import DataFrame

from rxledger.operators.curation import rename_columns
from rxledger.operators.reports import drug_spend
from rxledger.operators.requests import hourly_outcomes, request_outcomes
from rxledger.sources.results import read_snapshot, write_snapshot
from rxledger.streaming.common import (
    StreamedTable,
    StreamSettings,
    deduplicate_stream,
    start,
)


def _start_aggregate_stream(
    totals_df: DataFrame, path: str, settings: StreamSettings
) -> StreamedTable:
    """Overwrite ``path`` with the complete aggregation result after each micro-batch, so replays are idempotent."""

    def write_batch(snapshot_df: DataFrame, _batch_id: int) -> None:
        write_snapshot(snapshot_df, path)

    spark = totals_df.sparkSession
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return StreamedTable(
        start(spark, writer, settings),
        lambda: read_snapshot(spark, path, totals_df.schema),
    )


def track_drug_spend(
    raw_df: DataFrame, folder: str, settings: StreamSettings
) -> StreamedTable:
    """Maintain running claim and spend totals by drug and drug type. State holds one row per group."""
    return _start_aggregate_stream(
        drug_spend(rename_columns(raw_df)), f"{folder}/drug_spend", settings
    )


def track_request_outcomes(
    log_df: DataFrame, folder: str, settings: StreamSettings
) -> StreamedTable:
    """Maintain hourly counts of accepted and rejected requests. Late requests count toward their event-time hour."""
    # Validate request bodies before deduplicating, so only IDs, hours and outcomes are shuffled.
    outcomes_df = deduplicate_stream(request_outcomes(log_df), "request_id", settings)
    return _start_aggregate_stream(
        hourly_outcomes(outcomes_df), f"{folder}/request_outcomes", settings
    )
