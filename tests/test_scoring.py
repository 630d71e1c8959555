"""Tests for request scoring, first with a hand-built model with known predictions, then with the trained model.

The requests are synthetic, and some are intentionally invalid.
"""

import json
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pandas as pd
import pytest

from rxledger.operators.requests import validate_requests
from rxledger.operators.scoring import score_whole_batches
from rxledger.plans.scoring import (
    filter_accepted_items,
    run_batch_item_scoring,
    run_batch_scoring,
    run_request_scoring,
)
from rxledger.sources.model_store import ModelNotFoundError, load_cost_model
from tests.builders import make_request_log, to_dataframe, make_request
from tests.compare import assert_same_rows, index_by, rows

THREE_REQUESTS = [
    make_request(),
    make_request(drug_type="generic", total_claims=200),
    make_request(total_claims=50),
]


def test_scores_valid_requests_and_rejects_invalid_ones(
    spark, price_list_model, tmp_path
):
    bodies = [
        make_request(total_beneficiaries=45),
        make_request(
            state=" ny", specialty="Never seen", drug_type="Generic", total_claims="200"
        ),
        make_request(drug_type="generic", total_claims=1),
        make_request(drug_type="premium"),
        make_request(total_claims=0),
        {"state": "CA"},
        '{"state": "CA", "spec',
    ]
    requests_df = to_dataframe(
        spark, "cost_requests", make_request_log("request_id", bodies) * 2
    )
    responses = index_by(
        "request_id",
        rows(run_request_scoring(requests_df, price_list_model, str(tmp_path))),
    )

    prediction_columns = (
        "prediction_lower_bound",
        "predicted_cost_per_claim",
        "prediction_upper_bound",
    )
    predictions = [
        [responses[key][name] for name in prediction_columns] for key in (1, 2, 3)
    ]
    assert predictions == [[408, 510, 612], [56, 70, 84], [0, 0, 0]]
    assert responses[2]["input_features"] == {
        "state": "NY",
        "specialty": "Never seen",
        "drug_type": "generic",
        "total_claims": 200,
        "total_beneficiaries": 0,
        "drug_name": "Unknown",
    }
    assert (
        responses[1]["model_version"] == "0.0.1-test"
        and "20%" in responses[1]["confidence_note"]
    )
    predicted_at = datetime.fromisoformat(responses[1]["predicted_at"])
    assert predicted_at.utcoffset() == timedelta(0) and abs(
        datetime.now(timezone.utc) - predicted_at
    ) < timedelta(minutes=20)

    rejected = [
        {name: value for name, value in responses[key].items() if value is not None}
        for key in range(4, 8)
    ]
    assert all(
        set(row) == {"request_id", "status", "errors", "rejected_body"}
        for row in rejected
    )
    assert [row["errors"] for row in rejected] == [
        ["drug_type"],
        ["total_claims"],
        ["specialty", "drug_type", "total_claims"],
        ["body"],
    ]


def test_validation_handles_parser_dependent_json_edge_cases(spark):
    json_prefix = json.dumps(make_request())[:-1]
    expected = {
        json_prefix + ', "total_claims": 0}': ["total_claims"],
        json_prefix + ', "extra": {"a": 1, "a": 2}}': [],
        json_prefix + ', "total_beneficiaries": NaN}': ["body"],
        json_prefix + ', "total_beneficiaries": 1e999}': ["total_beneficiaries"],
        json_prefix + ', "total_beneficiaries": 01}': ["body"],
        json_prefix + ', "drug_name": null}': ["drug_name"],
        json_prefix + ', "note": "' + "x" * 1_000_000 + '"}': [],
        json_prefix + ",}": ["body"],
        json_prefix + "}, 7] and more": ["body"],
        "[" * 100_000: ["body"],
    }
    validated = index_by(
        "request_id",
        rows(
            validate_requests(
                to_dataframe(
                    spark, "cost_requests", make_request_log("request_id", expected)
                )
            )
        ),
    )
    assert [validated[key]["errors"] for key in sorted(validated)] == list(
        expected.values()
    )


@pytest.fixture(scope="module")
def batch_log(spark):
    bodies = [
        {"requests": THREE_REQUESTS},
        {"requests": []},
        {"requests": [make_request()] * 101},
        {"requests": [make_request(), make_request(total_claims=0, state=None), 17]},
        "not JSON",
    ]
    return to_dataframe(
        spark, "cost_request_batches", make_request_log("batch_id", bodies) * 2
    )


def test_batch_scoring_writes_one_json_response_per_batch(
    batch_log, price_list_model, tmp_path
):
    responses = index_by(
        "batch_id", rows(run_batch_scoring(batch_log, price_list_model, str(tmp_path)))
    )
    summary_columns = ("status", "total", "succeeded", "failed")
    assert [
        tuple(responses[key][name] for name in summary_columns) for key in range(1, 6)
    ] == [
        ("scored", 3, 3, 0),
        ("scored", 0, 0, 0),
        ("too_large", None, None, None),
        ("invalid", None, None, None),
        ("invalid", None, None, None),
    ]
    predictions = [
        (item["item_index"], item["predicted_cost_per_claim"])
        for item in responses[1]["results"]
    ]
    assert predictions == [(0, 510), (1, 70), (2, 505)]
    assert (responses[2]["results"], responses[3]["results"]) == ([], None)
    assert responses[4]["reason"] == "item 1: state, total_claims"
    output_lines = [
        line
        for part in tmp_path.glob("batch_responses/*/part-*")
        for line in part.read_text().splitlines()
    ]
    statuses = sorted(
        (response["batch_id"], response["status"])
        for response in map(json.loads, output_lines)
    )
    assert statuses == [(key, responses[key]["status"]) for key in range(1, 6)]


def test_items_from_duplicate_or_rejected_batches_are_not_scored(
    spark, batch_log, price_list_model
):
    model = load_cost_model(spark, price_list_model)
    model_inputs = []
    score_whole_batches(
        batch_log,
        SimpleNamespace(
            predict=lambda df: model_inputs.append(df) or model.predict(df)
        ),
    )
    [items_df] = model_inputs
    assert sorted((item.batch_id, item.item_index) for item in items_df.collect()) == [
        (1, 0),
        (1, 1),
        (1, 2),
    ]


def test_item_failures_are_isolated_and_rejected_batches_are_retained(
    batch_log, price_list_model, tmp_path
):
    output_df = run_batch_item_scoring(batch_log, price_list_model, str(tmp_path))
    items_df = (
        filter_accepted_items(output_df).where("batch_id = 4").drop("batch_id", "input")
    )
    assert sorted(map(tuple, items_df.collect())) == [
        (0, "success", [], 510, 3, 1, 2),
        (1, "error", ["state", "total_claims"], None, 3, 1, 2),
        (2, "error", ["body"], None, 3, 1, 2),
    ]
    rejected = index_by("batch_id", rows(output_df.where("batch_status != 'accepted'")))
    assert {key: row["batch_status"] for key, row in rejected.items()} == {
        2: "empty",
        3: "too_large",
        5: "malformed",
    }
    assert rejected[5]["rejected_body"] == "not JSON"


def test_missing_model_raises_without_writing_output(batch_log, tmp_path):
    with pytest.raises(ModelNotFoundError):
        run_batch_scoring(batch_log, str(tmp_path / "model"), str(tmp_path / "output"))
    assert not list(tmp_path.iterdir())


def test_trained_model_predictions_are_consistent_across_scoring_jobs(results):
    batch_items = [
        item
        for batch in results["score_request_batches"]
        for item in batch["results"] or []
    ]
    responses = [
        *results["score_requests"],
        *results["score_batch_items"],
        *batch_items,
    ]
    predictions = {
        (
            str(row.get("input") or row.get("input_features")),
            row["predicted_cost_per_claim"],
        )
        for row in responses
    }
    assert len(predictions) == len(dict(predictions))
    assert all(
        cost is None if features == "None" else cost >= 0
        for features, cost in predictions
    )


def test_streaming_scoring_matches_batch_scoring(results):
    assert_same_rows(
        results["score_requests"],
        results["stream_score_requests"],
        ignore=["predicted_at"],
    )
    assert_same_rows(results["score_batch_items"], results["stream_score_batches"])


def test_predictions_correlate_with_actual_drug_costs(results):
    mean_costs = (
        pd.DataFrame(results["prepare_training_set"])
        .groupby(["drug_name", "drug_type"])["cost_per_claim"]
        .mean()
    )
    scored_rows = [
        row for row in results["score_requests"] if row["status"] == "success"
    ]
    predictions_pdf = pd.DataFrame(
        {**row["input_features"], "quote": row["predicted_cost_per_claim"]}
        for row in scored_rows
    )
    joined_pdf = predictions_pdf.merge(mean_costs.reset_index())
    assert joined_pdf["quote"].corr(joined_pdf["cost_per_claim"]) > 0.8
