"""Tests for weighted and row-mean reports (hand-computed values, sort order, export) and approximate aggregates."""

import csv
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pytest

from rxledger.operators.curation import rename_columns
from rxledger.operators.reports import ROW_MEAN_REPORTS, WEIGHTED_REPORTS
from rxledger.plans.exports import export_reports
from rxledger.queries.cohorts_sql import PRESCRIBER_PROFILES
from rxledger.queries.inputs_sql import CLAIMS, HAS_COST
from rxledger.runtime import map_concurrently, records_to_dataframe
from rxledger.sources.report_csv import write_report
from tests.builders import to_dataframe, add_sequential_ids
from tests.compare import assert_same_rows, index_by, rows, run_sql
from tests.odd_rows import EXAMPLE_CLAIMS


@pytest.fixture(scope="module")
def claims(spark):
    return rename_columns(
        to_dataframe(spark, "raw_claims", add_sequential_ids(EXAMPLE_CLAIMS))
    )


def collect_report_variants(claims_df, name):
    reports = [WEIGHTED_REPORTS[name], ROW_MEAN_REPORTS[name]]
    return map_concurrently(
        claims_df.sparkSession,
        lambda report: [tuple(row) for row in report(claims_df).collect()],
        reports,
    )


def read_part_files(path) -> list[list[list[str]]]:
    texts = (
        part.read_text(encoding="utf-8") for part in sorted(Path(path).glob("*.csv"))
    )
    return [list(csv.reader(text.splitlines(keepends=True))) for text in texts]


def test_report_variants_differ_in_averaging_and_drug_classification(claims):
    weighted, row_mean = collect_report_variants(claims, "top_drugs_by_cost")
    assert {
        ("Alpha", "brand", 2, 400, 3600, 9.0),
        ("Beta", "generic", 1, 8, 1, 0.13),
    } < set(weighted)
    assert {
        ("Alpha", "brand", 2, 400, 3600, 10.33),
        ("Beta", "generic", 1, 8, 1, 0.12),
    } < set(row_mean)
    assert ("Gamma", "brand", 1, 10, 50, 5) in weighted and (
        "Gamma",
        "generic",
        1,
        10,
        50,
        5,
    ) in row_mean


def test_only_weighted_summary_includes_state_without_costed_rows(claims):
    weighted, row_mean = collect_report_variants(claims, "state_summary")
    assert weighted[-1] == ("TX", 1, 2, 5, 10, None)
    assert [row[0] for row in row_mean] == ["NY", "CA", " ca "]


def test_high_volume_threshold_excludes_exactly_100_claims(claims):
    assert (
        collect_report_variants(claims, "specialty_analysis")
        == [[("Cardiology", 1, 200, 1000, 5)]] * 2
    )


def test_only_weighted_report_includes_outliers_with_null_keys(claims):
    weighted, row_mean = collect_report_variants(claims, "high_cost_outliers")
    assert (weighted, row_mean) == (
        [("Omega", None, "Oncology", None, 2, 200002, 100001)],
        [],
    )


@pytest.mark.parametrize(
    ("name", "measure"),
    [
        ("top_drugs_by_cost", "total_spend"),
        ("state_summary", "total_spend"),
        ("specialty_analysis", "total_spend"),
        ("brand_vs_generic", "total_spend"),
        ("high_cost_outliers", "avg_cost_per_claim"),
        ("top_drugs_by_cost_rowmean", "total_spend"),
        ("state_summary_costed", "total_spend"),
        ("specialty_analysis_rowmean", "total_spend"),
        ("high_cost_outliers_rowmean", "avg_cost_per_claim"),
    ],
)
def test_reports_are_sorted_descending_with_nulls_last(results, name, measure):
    values = [row[measure] for row in results[name]]
    assert values == sorted(values, key=lambda value: (value is None, -(value or 0)))


def test_export_overwrites_previous_output_and_writes_header_for_empty_report(
    claims, tmp_path
):
    export_reports(claims, 2023, str(tmp_path), WEIGHTED_REPORTS)
    exported = index_by(
        "report", export_reports(claims, 2023, str(tmp_path), ROW_MEAN_REPORTS)
    )
    outliers = exported["high_cost_outliers"]
    assert outliers["output_path"] == str(tmp_path / "high_cost_outliers_2023")
    assert (outliers["row_count"], outliers["reported_spend"]) == (0, 0)
    [[header]] = read_part_files(outliers["output_path"])
    assert header[0] == "gnrc_name"
    [drug_type_rows] = read_part_files(exported["brand_vs_generic"]["output_path"])
    assert [row[0] for row in drug_type_rows] == ["drug_type", "brand", "generic"]


def test_multi_file_export_preserves_text_and_row_order(tiny_partitions, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a, "b"',
        "two\nlines",
        "é\xa0",
        "#first",
        "back\\",
        "\t",
        "NA",
    ]
    records = [
        {"text": text, "place": i, "amount": 1e7 * i or None}
        for i, text in enumerate(texts)
    ]
    report_df = records_to_dataframe(
        tiny_partitions, reversed(records), "text string, place int, amount double"
    )
    assert_same_rows(
        rows(write_report(report_df.orderBy("place"), str(tmp_path / "report"))),
        records,
    )
    parts = read_part_files(tmp_path / "report")
    assert len(parts) > 1
    assert [row[0] for part in parts for row in part[1:]] == [
        text or "" for text in texts
    ]


@pytest.fixture(scope="module")
def costed(results):
    results.start(
        ["approx_prescriber_counts", "approx_cost_quantiles", "approx_spend_deciles"]
    )
    query = f"""
        SELECT prescriber_npi, total_claims, total_drug_cost, generic_name AS drug, prescriber_state AS state,
               prescriber_specialty AS specialty, 'all' AS "all"
        FROM {CLAIMS} WHERE {HAS_COST}"""
    return run_sql(query, results.tables_dir)


def test_approx_prescriber_counts_are_within_tolerance(results, costed):
    groups = defaultdict(list)
    for row in costed:
        for dimension in ("drug", "state", "specialty", "all"):
            if row[dimension] is not None:
                groups[dimension, row[dimension]].append(row)
    estimates = results["approx_prescriber_counts"]
    assert len(estimates) == len(groups)
    num_within_tolerance = 0
    for estimate in estimates:
        group_rows = groups[estimate["dimension"], estimate["category"]]
        assert estimate["row_count"] == len(group_rows)
        assert estimate["total_spend"] == pytest.approx(
            sum(row["total_drug_cost"] for row in group_rows)
        )
        exact_count = len({row["prescriber_npi"] for row in group_rows} - {None})
        error = abs(estimate["approx_prescribers"] - exact_count)
        assert error <= max(0.1 * exact_count, 3)
        num_within_tolerance += error <= max(0.05 * exact_count, 2)
    assert num_within_tolerance >= 0.99 * len(estimates)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(results, costed):
    groups = defaultdict(list)
    for row in costed:
        for key in {("all", None), ("drug", row["drug"])} - {("drug", None)}:
            groups[key].append(row["total_drug_cost"] / row["total_claims"])
    assert len(results["approx_cost_quantiles"]) == len(groups)
    for estimate in results["approx_cost_quantiles"]:
        values = sorted(groups[estimate["scope"], estimate["generic_name"]])
        assert estimate["row_count"] == len(values)
        for name, q in {"p50": 0.5, "p90": 0.9, "p995": 0.995}.items():
            min_rank = bisect_left(values, estimate[name]) + 1
            max_rank = bisect_right(values, estimate[name])
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * len(values) <= max_rank + tolerance
            )


def test_deciles_are_ordered_by_spend_and_approximately_equal_in_size(results):
    ranked = sorted(
        results["approx_spend_deciles"], key=lambda row: -row["total_spend"]
    )
    expected = run_sql(
        f"SELECT prescriber_npi, total_spend FROM ({PRESCRIBER_PROFILES})",
        results.tables_dir,
    )
    assert_same_rows(ranked, expected)
    deciles = [row["decile"] for row in ranked]
    assert deciles == sorted(deciles)
    for decile in range(1, 11):
        assert (
            abs(bisect_right(deciles, decile) - decile * len(ranked) / 10)
            <= 0.002 * len(ranked) + 1
        )
    assert all(row["is_top_fifth"] == (row["decile"] <= 2) for row in ranked)
