"""Tests for reloading a year one delivery at a time. Readers must still see the last good table if a load fails."""

import pytest

from rxledger.plans.reload import reload_years
from rxledger.sources import files
from rxledger.sources.catalog import RowCountMismatchError, PartitionedTable
from tests.builders import make_delivery, to_dataframe, make_csv_line, make_claim_lines
from tests.failures import SimulatedCrash, crash_on_call

LINES = make_claim_lines(
    {
        1: [make_csv_line(cost=1)],
        2: [
            make_csv_line(cost=2, state="NY"),
            make_csv_line(npi="2", cost=3, state="TX"),
        ],
    }
)


@pytest.fixture
def reload(spark, lake):
    def run_reload(*file_ids: int):
        deliveries_df = to_dataframe(
            spark,
            "claim_files",
            [make_delivery(file_id, 2020, on_day=file_id) for file_id in file_ids],
        )
        return reload_years(
            deliveries_df, to_dataframe(spark, "claim_lines", LINES), lake
        )

    run_reload(1)
    return run_reload


def read_curated_costs(lake) -> list[float]:
    return sorted(row.total_drug_cost for row in lake.curated(2020).read().collect())


def test_load_with_row_count_mismatch_is_not_published(reload, lake, monkeypatch):
    original_write = PartitionedTable._write
    with monkeypatch.context() as patch, pytest.raises(RowCountMismatchError):
        patch.setattr(
            PartitionedTable, "_write", lambda *args: original_write(*args) + 1
        )
        reload(1, 2)
    assert read_curated_costs(lake) == [1]
    attempts = [
        (attempt.status, attempt.previous_rows, attempt.served_file_id)
        for attempt in reload(1, 2)
    ]
    assert attempts == [("skipped", 1, 1), ("published", 1, 2)] and read_curated_costs(
        lake
    ) == [2, 3]


def test_reload_recovers_from_crash_between_renames(reload, lake, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", crash_on_call(2, files.move))
        reload(1, 2)
    assert [attempt.served_file_id for attempt in reload(1, 2)] == [
        2,
        2,
    ] and read_curated_costs(lake) == [2, 3]


def test_new_state_partitions_are_visible_immediately_after_directory_swap(
    reload, lake, monkeypatch
):
    def crash_before_registration(table):
        table._finish_moves()
        if table.origin()["file_id"] == 2:
            raise SimulatedCrash

    monkeypatch.setattr(PartitionedTable, "recover", crash_before_registration)
    with pytest.raises(SimulatedCrash):
        reload(2)
    assert read_curated_costs(lake) == [2, 3]
