"""Yearly load tests covering failure recovery, reloads and run logs."""

import json
from pathlib import Path

import pytest
from rxledger.plans.yearly_load import load_years, read_receipt
from rxledger.sources.catalog import RowCountMismatchError, PartitionedTable
from tests.builders import make_delivery, to_dataframe, make_csv_line, make_claim_lines

DELIVERIES = [make_delivery(1, 2020), make_delivery(2, 2021)]
TEXTS = {
    1: [
        make_csv_line(cost=1),
        "",
        make_csv_line(cost=2),
        make_csv_line(npi="2", cost=4, state="NY"),
    ],
    2: [make_csv_line(cost=8)],
    3: [make_csv_line(cost=16, state="TX"), make_csv_line(npi="2", cost=32)],
}


def load(lake, deliveries=DELIVERIES, **options):
    tables = to_dataframe(lake.spark, "claim_files", deliveries), to_dataframe(
        lake.spark, "claim_lines", make_claim_lines(TEXTS)
    )
    receipts = load_years(*tables, lake, **options)
    return [
        (receipt.file_id, receipt.input_rows, receipt.output_rows, receipt.total_spend)
        for receipt in receipts
    ]


def read_latest_run_log(lake) -> dict:
    logs = [
        json.loads(path.read_text()) for path in Path(lake.root, "logs").glob("*.json")
    ]
    return max(logs, key=lambda log: log["triggered_at"])


def get_activity_statuses(lake, year: int) -> list[str]:
    return [
        activity["status"]
        for activity in read_latest_run_log(lake)["activities"]
        if activity["data_year"] == year
    ]


def test_rerun_resumes_failed_year_and_skips_completed_year(lake, monkeypatch):
    original_overwrite = PartitionedTable.overwrite

    def overwrite_with_2021_count_mismatch(table, df):
        return original_overwrite(table, df) + ("2021" in table.table)

    with monkeypatch.context() as patch, pytest.raises(RowCountMismatchError):
        patch.setattr(PartitionedTable, "overwrite", overwrite_with_2021_count_mismatch)
        load(lake)
    assert read_latest_run_log(lake)["status"] == "failed"
    assert (get_activity_statuses(lake, 2020), get_activity_statuses(lake, 2021)) == (
        ["success"] * 3,
        ["success", "failed"],
    )
    assert read_receipt(lake, 2021) is None

    completed_year_files = set(Path(lake.curated(2020).path).rglob("*.parquet"))
    assert load(lake) == [(1, 3, 2, 5.0), (2, 1, 1, 8.0)]
    assert (get_activity_statuses(lake, 2020), get_activity_statuses(lake, 2021)) == (
        ["skipped"] * 3,
        ["skipped", "success", "success"],
    )
    assert set(Path(lake.curated(2020).path).rglob("*.parquet")) == completed_year_files
    log = read_latest_run_log(lake)
    assert (log["status"], log["parameters"]) == (
        "success",
        {"years": [2020, 2021], "sample_rows": 0},
    )
    assert all(
        activity["duration_ms"] > 0
        for activity in log["activities"]
        if activity["status"] == "success"
    )


def test_full_load_overwrites_sample_and_newer_delivery_overwrites_full_load(lake):
    assert load(lake, years=[2020], sample_rows=2) == [(1, 2, 1, 1.0)]
    assert load(lake, years=[2020]) == [(1, 3, 2, 5.0)]
    assert load(
        lake, [*DELIVERIES, make_delivery(3, 2020, on_day=1)], years=[2020]
    ) == [(3, 2, 2, 48.0)]
    assert {row.prescriber_state for row in lake.curated(2020).read().collect()} == {
        "CA",
        "TX",
    }
