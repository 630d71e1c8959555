"""Streaming queries. Each processes all available input, then returns the output it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.cohorts import cohort_totals
from rxledger.operators.scoring import REJECTION_COLUMNS
from rxledger.plans.scoring import filter_accepted_items
from rxledger.plans.yearly_load import read_receipt
from rxledger.queries.inputs import (
    CLAIMS_YEAR,
    build_curated_lake,
    ensure_trained_model,
)
from rxledger.runtime import new_folder, records_to_dataframe, union_all
from rxledger.schema import CURATED_TYPES, to_ddl
from rxledger.sources.deliveries import get_latest_deliveries
from rxledger.sources.lake import Lake
from rxledger.sources.tables import read_table, stream_table
from rxledger.streaming import loads, scoring, totals
from rxledger.streaming.common import StreamSettings


def _new_stream_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(new_folder(spark, "progress"))


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score a stream of single requests with exactly-once semantics."""
    requests_df = stream_table(spark, tables_dir, "cost_requests")
    model = ensure_trained_model(spark, tables_dir)
    stream = scoring.score_request_stream(
        requests_df, model, new_folder(spark, "stream"), _new_stream_settings(spark)
    )
    return stream.await_rows().drop(*REJECTION_COLUMNS)


def stream_score_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the items in a stream of batch requests with exactly-once semantics."""
    batches_df = stream_table(spark, tables_dir, "cost_request_batches")
    model = ensure_trained_model(spark, tables_dir)
    stream = scoring.score_batch_stream(
        batches_df, model, new_folder(spark, "stream"), _new_stream_settings(spark)
    )
    return filter_accepted_items(stream.await_rows())


def stream_drug_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain running totals per drug from the claims stream."""
    raw_df = stream_table(spark, tables_dir, "raw_claims")
    return totals.track_drug_spend(
        raw_df, new_folder(spark, "stream"), _new_stream_settings(spark)
    ).await_rows()


def stream_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain hourly counts of accepted requests, and of rejected requests by their first validation error."""
    df = stream_table(spark, tables_dir, "cost_requests")
    return totals.track_request_outcomes(
        df, new_folder(spark, "stream"), _new_stream_settings(spark)
    ).await_rows()


def stream_merge_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the curated table, then upsert revisions into it as they arrive."""
    lake = build_curated_lake(spark, tables_dir)
    revisions_df = stream_table(spark, tables_dir, "claim_revisions")
    loads.start_revision_upsert_stream(
        revisions_df, lake, CLAIMS_YEAR, _new_stream_settings(spark)
    ).awaitTermination()
    return lake.revised(CLAIMS_YEAR).read().drop("revised_at")


def stream_load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load claims files as their delivery records arrive, then aggregate the curated tables by year and state."""
    lake = Lake.scratch(spark)
    deliveries_df = stream_table(spark, tables_dir, "claim_files")
    loads.start_delivery_load_stream(
        deliveries_df, tables_dir, lake, _new_stream_settings(spark)
    ).awaitTermination()
    years = [
        delivery.data_year
        for delivery in get_latest_deliveries(
            read_table(spark, tables_dir, "claim_files")
        )
    ]
    yearly_dfs = [
        lake.curated(year)
        .read()
        .withColumn("file_id", F.lit(read_receipt(lake, year).file_id))
        for year in years
    ]
    loaded_df = union_all(
        [
            records_to_dataframe(spark, [], f"{to_ddl(CURATED_TYPES)}, file_id bigint"),
            *yearly_dfs,
        ]
    )
    return cohort_totals(loaded_df, ["data_year", "prescriber_state", "file_id"])
