"""Incrementally update the curated tables as deliveries and revisions arrive.

Both jobs delegate each micro-batch to the batch job, which compares incoming data with the target table.
Replayed, duplicate and stale input is therefore a no-op, and the streams are stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rxledger.plans.revisions import merge_revisions
from rxledger.plans.yearly_load import load_deliveries
from rxledger.sources.deliveries import get_latest_deliveries
from rxledger.sources.lake import Lake
from rxledger.sources.tables import read_table
from rxledger.streaming.common import StreamSettings, start


def start_delivery_load_stream(
    claim_files_df: DataFrame, tables_dir: str, lake: Lake, settings: StreamSettings
) -> StreamingQuery:
    """Load each delivery in the ``claim_files_df`` stream, unless a newer one for its year is already loaded.

    A delivery's lines must be in the ``claim_lines`` table under ``tables_dir`` before it appears in the stream.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        claim_lines_df = read_table(lake.spark, tables_dir, "claim_lines")
        load_deliveries(claim_lines_df, get_latest_deliveries(batch_df), lake)

    return start(
        lake.spark, claim_files_df.writeStream.foreachBatch(load_batch), settings
    )


def start_revision_upsert_stream(
    revisions_df: DataFrame, lake: Lake, year: int, settings: StreamSettings
) -> StreamingQuery:
    """Upsert a stream of revisions into a year's curated table."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_revisions(batch_df, lake, year)

    return start(
        lake.spark, revisions_df.writeStream.foreachBatch(upsert_batch), settings
    )
