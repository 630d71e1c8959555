"""Tests for upserting revisions into the stored tables, including recovery from interrupted merges."""

from dataclasses import replace
from pathlib import Path

import pytest

from rxledger.operators.cohorts import prescriber_profiles
from rxledger.operators.curation import curate
from rxledger.plans.curation import curate_year
from rxledger.plans.revisions import merge_revisions, refresh_profiles, write_profiles
from rxledger.sources import files
from rxledger.sources.catalog import PartitionedTable
from tests.builders import make_claim, to_dataframe, add_sequential_ids, make_revision
from tests.compare import assert_same_rows, rows
from tests.failures import SimulatedCrash, crash_on_call

CLAIMS = [
    make_claim("1"),
    make_claim("1", "Beta"),
    make_claim("2", state="NY"),
    make_claim("3", state="TX"),
    make_claim("4", None, state=None),
]
REVISIONS = [
    make_revision(1, 3, npi="2", state="ca", cost=7),
    make_revision(2, 1, npi="2", state="WA", cost=6),
    make_revision(3, 1, npi="4", drug=None, cost=None),
    make_revision(4, 1, npi="5", state="OR"),
    *[make_revision(5, 9, npi="3", claims=0)] * 2,
    make_revision(6, 9, npi=None),
]
EXPECTED_MERGED_ROWS = {
    ("1", "Alpha", "CA", 100, None),
    ("1", "Beta", "CA", 100, None),
    ("2", "Alpha", "CA", 7, 1),
    ("3", "Alpha", "TX", 100, None),
    ("4", None, "CA", None, 3),
    ("5", "Alpha", "OR", 100, 4),
}


@pytest.fixture
def revisions(spark, lake):
    curate_year(
        to_dataframe(spark, "raw_claims", add_sequential_ids(CLAIMS)), lake, 2023
    )
    return to_dataframe(spark, "claim_revisions", REVISIONS)


def assert_merged(lake):
    columns = (
        "prescriber_npi",
        "generic_name",
        "prescriber_state",
        "total_drug_cost",
        "revision_id",
    )
    stored_rows = [
        tuple(row) for row in lake.revised(2023).read().select(*columns).collect()
    ]
    assert (
        len(stored_rows) == len(EXPECTED_MERGED_ROWS)
        and set(stored_rows) == EXPECTED_MERGED_ROWS
    )


def data_files(lake, state="*") -> set[Path]:
    return set(
        Path(lake.curated(2023).path).glob(f"prescriber_state={state}/*.parquet")
    )


def test_merge_rewrites_only_affected_files_and_is_idempotent(lake, revisions):
    unaffected_files = data_files(lake, "TX") | data_files(lake, "CA")
    assert set(merge_revisions(revisions, lake, 2023)) == {"CA", "NY", "OR", None}
    assert_merged(lake)
    assert data_files(lake) > unaffected_files
    assert not list(Path(lake.root, "work").glob("**/staging/*"))

    files_after_merge = data_files(lake)
    assert merge_revisions(revisions, lake, 2023) == []
    assert data_files(lake) == files_after_merge
    ignored_df = lake.spark.read.parquet(lake.ignored_revisions_path(2023)).select(
        "revision_id", "reason"
    )
    assert sorted(map(tuple, ignored_df.collect())) == [
        (5, "no_claims"),
        (6, "missing_npi"),
    ]


def test_single_revision_rewrites_one_file_in_its_partition_once(
    spark, lake, monkeypatch
):
    lake, original_write, written_row_counts = (
        replace(lake, rows_per_file=5),
        PartitionedTable._write,
        [],
    )
    curate_year(
        to_dataframe(
            spark,
            "raw_claims",
            add_sequential_ids(make_claim(f"{npi:02}") for npi in range(40)),
        ),
        lake,
        2023,
    )
    original_files = data_files(lake, "CA")
    monkeypatch.setattr(
        PartitionedTable,
        "_write",
        lambda *args: written_row_counts.append(original_write(*args)),
    )
    merge_revisions(
        to_dataframe(spark, "claim_revisions", [make_revision(1, 1, npi="17", cost=1)]),
        lake,
        2023,
    )
    assert (
        len(original_files),
        len(original_files & data_files(lake, "CA")),
        written_row_counts,
    ) == (8, 7, [5])
    assert (
        sorted(row.total_drug_cost for row in lake.curated(2023).read().collect())
        == [1] + [100] * 39
    )


def test_merge_recovers_from_crash_during_file_swap_without_data_loss(
    lake, revisions, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", crash_on_call(3, files.move))
        merge_revisions(revisions, lake, 2023)
    with pytest.raises(RuntimeError, match="unfinished"):
        lake.curated(2023).open()

    merge_revisions(revisions, lake, 2023)
    assert_merged(lake)


def test_profile_refresh_matches_full_rebuild_and_is_idempotent(lake, revisions):
    write_profiles(lake.curated(2023).read(), lake, 2023)
    merge_revisions(revisions, lake, 2023)
    merged_df = lake.curated(2023).read()
    rebuilt = rows(prescriber_profiles(merged_df))

    refreshed = rows(refresh_profiles(merged_df, revisions, lake, 2023))
    assert_same_rows(refreshed, rebuilt)
    assert {
        row["prescriber_npi"]: (row["refresh_status"], row["previous_spend"])
        for row in refreshed
    } == {
        "1": ("unchanged", 200),
        "2": ("updated", 100),
        "3": ("unchanged", 100),
        "4": ("updated", 100),
        "5": ("inserted", None),
    }
    assert_same_rows(rows(refresh_profiles(merged_df, revisions, lake, 2023)), rebuilt)


def test_profile_refresh_recovers_from_crash_during_file_swap(
    lake, revisions, monkeypatch
):
    write_profiles(lake.curated(2023).read(), lake, 2023)
    merged_df = to_dataframe(
        lake.spark, "raw_claims", add_sequential_ids([*REVISIONS, *CLAIMS])
    ).transform(curate, 2023)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", crash_on_call(2, files.move))
        refresh_profiles(merged_df, revisions, lake, 2023)
    assert_same_rows(
        rows(refresh_profiles(merged_df, revisions, lake, 2023)),
        rows(prescriber_profiles(merged_df)),
    )
