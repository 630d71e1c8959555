"""Tests that every query expressible in SQL matches the result of its reference SQL in DuckDB."""

import pytest
from rxledger.queries.requests import request_drift
from rxledger.schema import INPUT_SCHEMAS
from tests.builders import add_file, make_request_log, make_request
from tests.compare import rows
from tests.conftest import QueryResultCache

# The reference SQL can't reproduce run metadata (paths, platform, timestamps) or model predictions.
IGNORED_COLUMNS = {
    "landed_path",
    "output_path",
    "uploaded_at",
    "processed_at",
    "job_platform",
    "predicted_at",
    "results",
    "predicted_cost_per_claim",
    "prediction_lower_bound",
    "prediction_upper_bound",
    "confidence_note",
}


@pytest.fixture(scope="module")
def results_without_rows(spark, tmp_path_factory, pool) -> QueryResultCache:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        add_file(tables_dir, name, [])
    return QueryResultCache(spark, str(tables_dir), pool)


def test_drift_is_null_without_training_rows(spark, tmp_path):
    add_file(
        tmp_path, "cost_requests", make_request_log("request_id", [make_request()])
    )
    for name in ("raw_claims", "cost_request_batches"):
        add_file(tmp_path, name, [])
    actual = rows(request_drift(spark, str(tmp_path)))
    assert [
        (row["request_count"], row["distance"], row["outside_count"]) for row in actual
    ] == [(1, None, None)] * 6
