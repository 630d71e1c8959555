"""Score logged cost prediction requests.

Each job writes responses and rejections in a single pass to its own table under ``output_dir`` and returns that table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators.requests import deduplicate_calls, explode_request_batches
from rxledger.operators.scoring import (
    add_batch_counts,
    score_items,
    score_requests,
    score_whole_batches,
)
from rxledger.sources.model_store import load_cost_model
from rxledger.sources.results import write_partitioned_by_outcome


def run_request_scoring(
    request_log: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Deduplicate and score single requests. Rejected requests are stored with their invalid fields and body."""
    model = load_cost_model(request_log.sparkSession, model_dir)
    responses = score_requests(deduplicate_calls(request_log, "request_id"), model)
    return write_partitioned_by_outcome(responses, f"{output_dir}/responses", "status")


def run_batch_scoring(
    batch_log: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Write one JSON line per batch call, with either all its scored items or the reason the batch was rejected."""
    model = load_cost_model(batch_log.sparkSession, model_dir)
    responses = score_whole_batches(batch_log, model)
    return write_partitioned_by_outcome(
        responses, f"{output_dir}/batch_responses", "status", "json"
    )


def run_batch_item_scoring(
    batch_log: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score batch items individually, and quarantine malformed and oversized batches."""
    model = load_cost_model(batch_log.sparkSession, model_dir)
    items = add_batch_counts(
        explode_request_batches(deduplicate_calls(batch_log, "batch_id"))
    )
    return write_partitioned_by_outcome(
        score_items(items, model), f"{output_dir}/item_responses", "batch_status"
    )


def run_batch_validation(batch_log: DataFrame, output_dir: str) -> DataFrame:
    """Validate batch items without scoring them, and quarantine malformed and oversized batches."""
    items = explode_request_batches(deduplicate_calls(batch_log, "batch_id"))
    return write_partitioned_by_outcome(
        items, f"{output_dir}/batch_items", "batch_status"
    )


def filter_accepted_items(batch_results: DataFrame) -> DataFrame:
    """Return the items from accepted batches in a batch job's output."""
    return batch_results.filter(F.col("batch_status") == "accepted").drop(
        "batch_status", "rejected_body"
    )
