"""Streaming tests across multiple micro-batches, including recovery from a failure between write and commit."""

import json
from collections.abc import Callable
from pathlib import Path

import pytest

from rxledger.plans.curation import curate_year
from rxledger.plans.yearly_load import read_receipt
from rxledger.queries import streams_sql
from rxledger.sources.model_store import ModelNotFoundError
from rxledger.sources.results import read_snapshot, write_snapshot
from rxledger.sources.tables import read_table, stream_table
from rxledger.streaming.common import StreamSettings
from rxledger.streaming.loads import (
    start_delivery_load_stream,
    start_revision_upsert_stream,
)
from rxledger.streaming.scoring import score_batch_stream, score_request_stream
from rxledger.streaming.totals import track_drug_spend, track_request_outcomes
from tests.builders import (
    add_file,
    make_request_log,
    make_claim,
    day,
    make_delivery,
    make_csv_line,
    make_claim_lines,
    add_sequential_ids,
    make_request,
    make_revision,
)
from tests.compare import assert_same_rows, index_by, rows, run_sql

REQUESTS = make_request_log(
    "request_id",
    [
        make_request(),
        make_request(total_claims=0),
        None,
        make_request(total_claims=50),
        make_request(),
    ],
)
# The second micro-batch duplicates requests from the first and adds a late request sent years earlier.
REQUEST_MICRO_BATCHES = [
    REQUESTS[:3] * 2,
    [*REQUESTS, {**REQUESTS[0], "request_id": 0, "sent_at": day(-900)}],
]


@pytest.fixture
def run_in_waves(spark, tmp_path) -> Callable:
    """Return a runner that adds each micro-batch and restarts the job as if it crashed just before its last commit.

    Each input file has a modification time 40 days earlier than the previous file's.
    """

    def run(table: str, micro_batches: list[list[dict]], job: Callable):
        checkpoint = tmp_path / "checkpoint"
        settings = StreamSettings(str(checkpoint))
        for i, batch in enumerate(micro_batches):
            for commit in sorted(checkpoint.glob("commits/[0-9]*"))[-1:]:
                commit.unlink()
                commit.with_name(f".{commit.name}.crc").unlink()
            add_file(tmp_path, table, batch, days_old=40 * i)
            result = job(
                stream_table(spark, str(tmp_path), table, files_per_batch=1), settings
            )
        assert len(list(checkpoint.glob("commits/[0-9]*"))) == len(micro_batches)
        return result

    return run


def test_each_request_gets_exactly_one_response(
    run_in_waves, price_list_model, tmp_path
):
    def run_job(stream_df, settings):
        return score_request_stream(
            stream_df, price_list_model, str(tmp_path / "out"), settings
        ).await_rows()

    responses = index_by(
        "request_id",
        rows(run_in_waves("cost_requests", REQUEST_MICRO_BATCHES, run_job)),
    )
    actual = {
        key: row["predicted_cost_per_claim"] or row["errors"]
        for key, row in responses.items()
    }
    assert actual == {0: 510, 1: 510, 2: ["total_claims"], 3: ["body"], 4: 505, 5: 510}
    assert responses[1]["predicted_at"] < responses[5]["predicted_at"]


def test_each_batch_item_gets_exactly_one_response(
    run_in_waves, price_list_model, tmp_path
):
    def run_job(stream_df, settings):
        return score_batch_stream(
            stream_df, price_list_model, str(tmp_path / "out"), settings
        ).await_rows()

    batches = make_request_log(
        "batch_id",
        [
            {"requests": [make_request(), make_request(), 5]},
            "{",
            {"requests": [make_request()] * 101},
        ],
    )
    responses_df = run_in_waves(
        "cost_request_batches", [batches[:2], batches * 2], run_job
    )
    items_df = responses_df.select(
        "batch_id", "batch_status", "item_index", "predicted_cost_per_claim"
    )
    assert sorted(map(tuple, items_df.collect())) == [
        (1, "accepted", 0, 510),
        (1, "accepted", 1, 510),
        (1, "accepted", 2, None),
        (2, "malformed", None, None),
        (3, "too_large", None, None),
    ]


def test_scoring_stream_fails_to_start_without_model(spark, tmp_path):
    add_file(tmp_path, "cost_requests", REQUESTS)
    stream_df = stream_table(spark, str(tmp_path), "cost_requests")
    with pytest.raises(ModelNotFoundError):
        score_request_stream(
            stream_df,
            str(tmp_path / "model"),
            str(tmp_path / "out"),
            StreamSettings(str(tmp_path)),
        )


def test_outcome_counts_deduplicate_and_window_late_requests_by_event_time(
    run_in_waves, tmp_path
):
    def run_job(stream_df, settings):
        return track_request_outcomes(
            stream_df, str(tmp_path / "out"), settings
        ).await_rows()

    counts = rows(run_in_waves("cost_requests", REQUEST_MICRO_BATCHES, run_job))
    assert sum(row["request_count"] for row in counts) == 6
    assert_same_rows(
        counts, run_sql(streams_sql.STREAM_REQUEST_OUTCOMES, str(tmp_path))
    )


def test_watermark_evicts_deduplication_state_without_dropping_late_requests(
    spark, tmp_path
):
    settings = StreamSettings(
        str(tmp_path / "checkpoint"), remember_for="1 millisecond"
    )
    for i in range(4):
        add_file(
            tmp_path,
            "cost_requests",
            [{**REQUESTS[0], "request_id": i, "sent_at": day(-99 * i)}] * 2,
        )
    stream_df = stream_table(spark, str(tmp_path), "cost_requests", files_per_batch=1)
    counts = track_request_outcomes(stream_df, str(tmp_path / "out"), settings)
    assert [row["request_count"] for row in rows(counts.await_rows())] == [1] * 4
    state_rows = {
        operator.operatorName: operator.numRowsTotal
        for operator in counts.query.lastProgress.stateOperators
    }
    assert state_rows["dedupeWithinWatermark"] < 4


def test_drug_totals_do_not_double_count_replayed_rows(run_in_waves, tmp_path):
    def run_job(stream_df, settings):
        return track_drug_spend(stream_df, str(tmp_path / "out"), settings).await_rows()

    claims = add_sequential_ids(
        [
            make_claim(),
            make_claim(drug=None),
            make_claim(cost=None),
            make_claim(),
            make_claim(claims=1, cost=2e5),
        ]
    )
    totals = rows(run_in_waves("raw_claims", [claims[:3], claims[3:]], run_job))
    assert index_by("generic_name", totals)["Alpha"]["row_count"] == 3
    assert_same_rows(totals, run_sql(streams_sql.STREAM_DRUG_SPEND, str(tmp_path)))


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    assert read_snapshot(spark, str(tmp_path), "id bigint").count() == 0
    for row_count in (1, 2, 3):
        write_snapshot(spark.range(row_count, numPartitions=1), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(
            spark.range(1).filter("raise_error('stopped') IS NULL"), str(tmp_path)
        )
    assert read_snapshot(spark, str(tmp_path), "id bigint").count() == 3


def test_late_revision_does_not_overwrite_newer_revision(
    spark, run_in_waves, lake, tmp_path
):
    def run_job(stream_df, settings):
        start_revision_upsert_stream(stream_df, lake, 2023, settings).awaitTermination()

    add_file(
        tmp_path,
        "raw_claims",
        add_sequential_ids([make_claim("1"), make_claim("2", None, state="NY")]),
    )
    curate_year(read_table(spark, str(tmp_path), "raw_claims"), lake, 2023)
    first_batch = [
        make_revision(1, 5, state="TX"),
        make_revision(2, 5, npi="2", drug=None, cost=2),
        make_revision(3, 5, npi=None),
    ]
    second_batch = [
        make_revision(4, 1, state="WA"),
        make_revision(5, 5, npi="2", drug=None, cost=3),
        make_revision(6, 1, claims=-1),
        *first_batch,
    ]
    run_in_waves("claim_revisions", [first_batch, second_batch], run_job)

    merged_rows = rows(lake.revised(2023).read())
    assert {row["prescriber_npi"]: row["revision_id"] for row in merged_rows} == {
        "1": 1,
        "2": 5,
    }
    assert_same_rows(
        merged_rows, run_sql(streams_sql.STREAM_MERGE_REVISIONS, str(tmp_path))
    )
    ignored_df = spark.read.parquet(lake.ignored_revisions_path(2023))
    assert sorted(row.revision_id for row in ignored_df.collect()) == [3, 6]


def test_stale_delivery_is_skipped_and_newer_delivery_overwrites_year(
    run_in_waves, lake, tmp_path
):
    def run_job(stream_df, settings):
        start_delivery_load_stream(
            stream_df, str(tmp_path), lake, settings
        ).awaitTermination()

    add_file(
        tmp_path,
        "claim_lines",
        make_claim_lines(
            {file_id: [make_csv_line(state=f"S{file_id}")] for file_id in range(1, 5)}
        ),
    )
    first_batch = [make_delivery(1, 2020, on_day=5), make_delivery(2, 2021, on_day=1)]
    run_in_waves(
        "claim_files",
        [
            first_batch,
            [make_delivery(3, 2020, on_day=4), make_delivery(4, 2021, on_day=1)],
        ],
        run_job,
    )

    for year, file_id in {2020: 1, 2021: 4}.items():
        assert read_receipt(lake, year).file_id == file_id
        assert [
            row.prescriber_state for row in lake.curated(year).read().collect()
        ] == [f"S{file_id}"]
    logs = [
        json.loads(path.read_text()) for path in Path(lake.root, "logs").glob("*.json")
    ]
    transforms = [
        step
        for log in logs
        for step in log["activities"]
        if step["name"] == "transform"
    ]
    assert sorted(
        step["file_id"] for step in transforms if step["status"] == "success"
    ) == [1, 2, 4]
