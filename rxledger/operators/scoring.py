"""Score cost requests with a fitted model.

Each request body is parsed once, whether it is scored or rejected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.predictions import BAND_WIDTH, fixed_band, round_predicted_cost
from rxledger.operators.cost_model import CostModel
from rxledger.operators.requests import (
    MAX_BATCH_SIZE,
    REQUEST_FIELDS,
    deduplicate_calls,
    parse_batches,
    validate_items,
    validate_requests,
)
from rxledger.runtime import materialize

CONFIDENCE_NOTE = f"The bounds are a fixed {BAND_WIDTH:.0%} band around the prediction, not a confidence interval."

# Columns used only to debug rejected requests.
REJECTION_COLUMNS = ("errors", "rejected_body")


def _add_predictions(validated: DataFrame, model: CostModel) -> DataFrame:
    """Add the rounded predicted ``cost`` and the request fields as ``input``. Both are null for invalid requests."""
    is_valid = F.col("is_valid")
    return model.predict(validated).withColumns(
        {
            "cost": F.when(is_valid, round_predicted_cost(F.col("prediction"))),
            "input": F.when(is_valid, F.struct(*REQUEST_FIELDS)),
        }
    )


def _query_time() -> Column:
    """Return the start time of the query or micro-batch as an ISO-8601 string in UTC."""
    # Unlike date_format, to_csv accepts a time zone, so the result is independent of the session time zone.
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}
    return F.to_csv(F.struct(F.current_timestamp()), options)


def score_requests(
    calls: DataFrame, model: CostModel, predicted_at: str | None = None
) -> DataFrame:
    """Return one response per call in a table or stream. Rejected calls retain their ``errors`` and body."""
    is_valid = F.col("is_valid")
    lower, upper = fixed_band(F.col("cost"))
    return _add_predictions(validate_requests(calls), model).select(
        "request_id",
        F.when(is_valid, "success").otherwise("rejected").alias("status"),
        F.col("cost").alias("predicted_cost_per_claim"),
        lower.alias("prediction_lower_bound"),
        upper.alias("prediction_upper_bound"),
        F.when(is_valid, CONFIDENCE_NOTE).alias("confidence_note"),
        F.col("input").alias("input_features"),
        F.when(is_valid, model.version).alias("model_version"),
        F.when(is_valid, predicted_at or _query_time()).alias("predicted_at"),
        "errors",
        F.when(~is_valid, F.col("body")).alias("rejected_body"),
    )


def score_items(items: DataFrame, model: CostModel) -> DataFrame:
    """Score ``explode_request_batches`` rows, preserving other columns. An invalid item does not fail its batch."""
    return _add_predictions(items, model).select(
        "batch_id",
        "item_index",
        F.when(F.col("is_valid"), "success").otherwise("error").alias("status"),
        "errors",
        F.col("cost").alias("predicted_cost_per_claim"),
        "input",
        *items.drop(
            "batch_id", "item_index", "is_valid", "errors", *REQUEST_FIELDS
        ).columns,
    )


def add_batch_counts(items: DataFrame) -> DataFrame:
    """Add each batch's ``total``, ``succeeded`` and ``failed`` counts to its items. Batch size bounds the window.

    Every valid item can be scored, so this runs before scoring, while the items are still partitioned by batch.
    """
    batch_window = Window.partitionBy("batch_id")
    total = F.count("item_index").over(batch_window)
    succeeded = F.count_if("is_valid").over(batch_window)
    counts = {"total": total, "succeeded": succeeded, "failed": total - succeeded}
    return items.withColumns(
        {name: count.cast("int") for name, count in counts.items()}
    )


def validate_batches(calls: DataFrame, max_size: int = MAX_BATCH_SIZE) -> DataFrame:
    """Return each deduplicated batch call with its ``status`` and either a rejection ``reason`` or its ``requests``.

    A single invalid item makes a batch 'invalid', which takes precedence over 'too_large'. The items of an
    oversized batch are therefore validated, but never collected into an array.
    """
    batches = parse_batches(deduplicate_calls(calls, "batch_id"))
    items = validate_items(
        batches.select("batch_id", F.array_size("items").alias("size"), "items")
    )
    size, is_valid = F.col("size"), F.col("is_valid")
    aggregated = items.groupBy("batch_id", "size").agg(
        F.collect_list(
            F.when(
                is_valid & (size <= max_size), F.struct("item_index", *REQUEST_FIELDS)
            )
        ).alias("requests"),
        F.min(F.when(~is_valid & (size > 0), F.struct("item_index", "errors"))).alias(
            "fault"
        ),
    )
    has_errors = F.col("fault").isNotNull()
    reason = (
        F.when(
            size.isNull(), 'the body is no JSON object with an array under "requests"'
        )
        .when(
            has_errors,
            F.format_string(
                "item %d: %s", "fault.item_index", F.array_join("fault.errors", ", ")
            ),
        )
        .when(
            size > max_size,
            F.format_string(f"%d items, but at most {max_size} are allowed", size),
        )
    )
    status = (
        F.when(size.isNull() | has_errors, "invalid")
        .when(size > max_size, "too_large")
        .otherwise("scored")
    )
    requests = F.when(status == "scored", F.col("requests"))
    return aggregated.select(
        "batch_id",
        status.alias("status"),
        reason.alias("reason"),
        requests.alias("requests"),
    )


def score_whole_batches(
    calls: DataFrame, model: CostModel, max_size: int = MAX_BATCH_SIZE
) -> DataFrame:
    """Return one response per batch, with either all of its items scored or a rejection ``reason``.

    Batches are validated first, so items from duplicate or rejected batches are never scored.
    """
    validated = materialize(validate_batches(calls, max_size))
    accepted = validated.select("batch_id", "status", F.inline("requests")).withColumn(
        "is_valid", F.lit(True)
    )
    result = F.struct(
        "item_index",
        F.lit("success").alias("status"),
        F.col("cost").alias("predicted_cost_per_claim"),
        "input",
    )
    results = F.sort_array(F.collect_list(result)).alias("results")
    scored = (
        _add_predictions(accepted, model).groupBy("batch_id", "status").agg(results)
    )
    empty_or_rejected = validated.filter(
        F.coalesce(F.array_size("requests"), F.lit(0)) == 0
    ).select(
        "batch_id",
        "status",
        F.when(F.col("status") == "scored", F.array()).alias("results"),
        "reason",
    )
    total = F.array_size("results")
    counts = (
        total.alias("total"),
        total.alias("succeeded"),
        F.when(total.isNotNull(), 0).alias("failed"),
    )
    responses = scored.unionByName(empty_or_rejected, allowMissingColumns=True)
    return responses.select("batch_id", "status", *counts, "results", "reason")
