"""Exporting the spend reports as CSV."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.money import spend
from rxledger.operators.curation import filter_costed_claims, rename_columns
from rxledger.operators.reports import ROW_MEAN_REPORTS, WEIGHTED_REPORTS
from rxledger.runtime import map_concurrently, materialize
from rxledger.sources.claim_csv import scan_header_csv
from rxledger.sources.report_csv import write_report

EXPORT_SCHEMA = "report string, data_year int, status string, row_count bigint, reported_spend double, output_path string"

Reports = Mapping[str, Callable[[DataFrame], DataFrame]]


def export_reports(
    claims: DataFrame, year: int, output_dir: str, reports: Reports = WEIGHTED_REPORTS
) -> list[dict]:
    """Write each report to ``output_dir/{report}_{year}``, and return the row count and spend read back from it."""

    def export_report(name: str) -> dict:
        path = f"{output_dir}/{name}_{year}"
        written = write_report(reports[name](claims), path)
        row_count, reported_spend = written.agg(
            F.count("*"), spend("total_spend")
        ).first()
        return {
            "report": name,
            "data_year": year,
            "status": "success",
            "row_count": row_count,
            "reported_spend": reported_spend or 0.0,
            "output_path": path,
        }

    return map_concurrently(claims.sparkSession, export_report, reports)


def export_file_reports(
    spark: SparkSession, csv_by_year: Mapping[int, str], output_dir: str
) -> list[dict]:
    """Export the row-mean reports directly from each year's CSV, which is parsed once for all five reports."""

    def export_year(year: int) -> list[dict]:
        claims = rename_columns(scan_header_csv(spark, csv_by_year[year])).drop(
            "total_beneficiaries"
        )
        return export_reports(
            materialize(filter_costed_claims(claims)),
            year,
            output_dir,
            ROW_MEAN_REPORTS,
        )

    return [
        record
        for records in map_concurrently(spark, export_year, csv_by_year)
        for record in records
    ]
