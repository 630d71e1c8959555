"""Tests for claim curation, table registration and the run summary."""

import json
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxledger.operators.audit import reconcile_counts
from rxledger.operators.curation import curate
from rxledger.plans.curation import curate_year, quarantine_year
from rxledger.schema import CURATED_TYPES, RAW_COLUMNS
from rxledger.sources.catalog import PartitionedTable
from tests.builders import make_claim, to_dataframe, add_sequential_ids
from tests.compare import index_by, rows
from tests.odd_rows import EXAMPLE_CLAIMS


@pytest.fixture(scope="module")
def raw(spark):
    return to_dataframe(
        spark, "raw_claims", reversed(add_sequential_ids(EXAMPLE_CLAIMS))
    )


def test_curated_rows_match_hand_calculated_values(raw):
    curated_df = curate(raw, 2023, processed_at="then")
    assert curated_df.dtypes == list(CURATED_TYPES.items())
    rows_by_key = {
        (row["prescriber_npi"], row["generic_name"]): row for row in rows(curated_df)
    }
    columns = (
        "prescriber_state",
        "cost_per_claim",
        "cost_per_beneficiary",
        "senior_claim_rate",
        "drug_type",
    )
    assert {
        key: tuple(row[name] for name in columns) for key, row in rows_by_key.items()
    } == {
        ("1001", "Alpha"): ("CA", 5.0, 25.0, None, "brand"),
        ("1002", "Alpha"): ("CA", 20.0, None, None, "brand"),
        ("1002", "Beta"): ("CA", 0.13, None, 0.25, "generic"),
        ("1003", "Gamma"): ("NY", 5.0, None, None, "generic"),
        ("1003", "Omega"): ("NY", 100000.0, None, None, "brand"),
        ("1004", "Omega"): (None, 100001.0, None, None, "generic"),
        ("1005", "Beta"): ("TX", None, None, None, "generic"),
    }
    assert rows_by_key["1002", "Alpha"]["senior_suppression_flag"] == "suppressed"
    assert {
        (row["data_year"], row["processed_at"]) for row in rows_by_key.values()
    } == {(2023, "then")}


def test_run_uses_single_utc_timestamp(results):
    [processed_at] = {row["processed_at"] for row in results["curate_claims"]}
    assert datetime.fromisoformat(processed_at).utcoffset() == timedelta(0)


def test_rerun_removes_stale_partitions_even_in_dynamic_overwrite_mode(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    lake = replace(lake, spark=session)
    raw_df = to_dataframe(
        session, "raw_claims", reversed(add_sequential_ids(EXAMPLE_CLAIMS))
    )
    assert curate_year(raw_df, lake, 2023).output_rows == 7

    summary = curate_year(raw_df, lake, 2023, sample_rows=5)
    assert (
        summary.input_rows,
        summary.last_row_id,
        summary.removed_rows,
        summary.output_rows,
    ) == (5, 5, 2, 3)
    assert [
        row[0] for row in session.sql(f"SHOW PARTITIONS {summary.table}").collect()
    ] == ["prescriber_state=CA"]
    assert json.loads(Path(summary.output_path, "_summary.json").read_text()) == asdict(
        summary
    )


def test_does_not_overwrite_table_registered_at_another_location(raw, lake, tmp_path):
    curate_year(raw, replace(lake, format="orc"), 2023)
    with pytest.raises(ValueError, match="is registered at"):
        curate_year(raw, replace(lake, root=str(tmp_path / "other")), 2023)
    assert lake.curated(2023).read().count() == 7


def test_failed_overwrite_leaves_table_unchanged(raw, lake, monkeypatch):
    def inject_write_failure(_table, curated_df):
        return curated_df.withColumn(
            "prescriber_city", F.raise_error(F.lit("stopped")).cast("string")
        )

    curate_year(raw, lake, 2023)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(PartitionedTable, "_lay_out", inject_write_failure)
        curate_year(raw, lake, 2023)
    assert lake.curated(2023).read().count() == lake.curated(2023).open().count() == 7
    assert curate_year(raw, lake, 2023, sample_rows=5).output_rows == 3


def test_quarantine_preserves_all_raw_columns(raw, lake):
    quarantined = index_by("row_id", rows(quarantine_year(raw, lake, 2023)))
    assert {
        key: (row["reason"], row["kept_row_id"]) for key, row in quarantined.items()
    } == {
        4: ("duplicate", 3),
        5: ("missing_npi", None),
        9: ("no_claims", None),
    }
    assert [quarantined[4][name] for name in RAW_COLUMNS] == [
        EXAMPLE_CLAIMS[3].get(name) for name in RAW_COLUMNS
    ]


def test_reconciliation_detects_missing_and_unexpected_rows(spark, raw):
    modified_df = to_dataframe(
        spark,
        "raw_claims",
        add_sequential_ids([*EXAMPLE_CLAIMS[1:], make_claim(state="ZZ")]),
    )
    statuses = {
        row["prescriber_state"]: row["status"]
        for row in rows(reconcile_counts(raw, curate(modified_df, 2023)))
    }
    assert statuses == {
        "CA": "mismatch",
        "ZZ": "mismatch",
        "NY": "success",
        "TX": "success",
        None: "success",
    }
