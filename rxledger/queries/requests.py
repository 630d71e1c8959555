"""Queries for validating, encoding and scoring logged cost service requests.

Scoring queries load the saved model, training it first if it does not exist yet.
"""

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import drift, requests
from rxledger.operators.features import (
    build_category_codes,
    encode,
    build_training_set,
    find_unseen_categories,
    unseen_features,
)
from rxledger.operators.scoring import REJECTION_COLUMNS
from rxledger.plans.scoring import (
    filter_accepted_items,
    run_batch_item_scoring,
    run_batch_scoring,
    run_request_scoring,
    run_batch_validation,
)
from rxledger.queries.inputs import ensure_trained_model, read_uncleaned_claims
from rxledger.runtime import materialize, new_folder
from rxledger.sources.tables import read_table


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each single request and return its normalized fields or a list of its invalid fields."""
    deduplicated_df = requests.deduplicate_calls(
        read_table(spark, tables_dir, "cost_requests"), "request_id"
    )
    return requests.validate_requests(deduplicated_df).drop("sent_at", "body")


def explode_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode and validate well-formed batches of at most 100 items; quarantine all other batches."""
    batch_log = read_table(spark, tables_dir, "cost_request_batches")
    return filter_accepted_items(
        run_batch_validation(batch_log, new_folder(spark, "batch_items"))
    )


def encode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each valid request as six numeric features and list the features with unseen categories."""
    category_codes = materialize(
        build_category_codes(
            build_training_set(read_uncleaned_claims(spark, tables_dir))
        )
    )
    valid_df = validate_requests(spark, tables_dir).filter("is_valid")
    return encode(valid_df, category_codes).select(
        "request_id", "features", unseen_features().alias("unseen")
    )


def unseen_request_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count valid requests for each category missing from the training set. Predictions for these are unreliable."""
    category_codes = build_category_codes(
        build_training_set(read_uncleaned_claims(spark, tables_dir))
    )
    unseen_df = find_unseen_categories(
        validate_requests(spark, tables_dir).filter("is_valid"), category_codes
    )
    return unseen_df.withColumnRenamed("row_count", "request_count")


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure daily per-feature drift of valid single and batch requests against the training set."""
    logs = (
        read_table(spark, tables_dir, name)
        for name in ("cost_requests", "cost_request_batches")
    )
    return drift.request_drift(
        drift.daily_requests(*logs),
        build_training_set(read_uncleaned_claims(spark, tables_dir)),
    )


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each single request with a predicted cost and lower and upper bounds, or reject it."""
    request_log = read_table(spark, tables_dir, "cost_requests")
    responses = run_request_scoring(
        request_log,
        ensure_trained_model(spark, tables_dir),
        new_folder(spark, "responses"),
    )
    return responses.drop(*REJECTION_COLUMNS)


def score_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each batch atomically: either all of its items are scored or none are."""
    batch_log = read_table(spark, tables_dir, "cost_request_batches")
    responses = run_batch_scoring(
        batch_log,
        ensure_trained_model(spark, tables_dir),
        new_folder(spark, "responses"),
    )
    return responses.drop("reason")


def score_batch_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score batch items independently, so that an invalid item doesn't fail the rest of its batch."""
    batch_log = read_table(spark, tables_dir, "cost_request_batches")
    items = run_batch_item_scoring(
        batch_log,
        ensure_trained_model(spark, tables_dir),
        new_folder(spark, "responses"),
    )
    return filter_accepted_items(items)
