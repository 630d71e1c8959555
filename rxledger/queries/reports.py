"""Spend reports on the uncleaned claims, report exports and approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import reports, sketches
from rxledger.plans.exports import EXPORT_SCHEMA, export_file_reports, export_reports
from rxledger.plans.landing import unpack_deliveries
from rxledger.queries.inputs import (
    CLAIMS_YEAR,
    build_curated_lake,
    read_delivered_files,
    read_uncleaned_claims,
)
from rxledger.runtime import new_folder, records_to_dataframe
from rxledger.sources.deliveries import get_latest_deliveries


def top_drugs_by_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 drugs by spend, with their claim-weighted cost per claim."""
    return reports.top_drugs_by_cost(read_uncleaned_claims(spark, tables_dir))


def state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize prescribers, drugs, claims, spend and spend per patient by state."""
    return reports.state_summary(read_uncleaned_claims(spark, tables_dir))


def specialty_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 specialties by spend on rows with over 100 claims."""
    return reports.specialty_analysis(read_uncleaned_claims(spark, tables_dir))


def brand_vs_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare total spend and cost per claim for brand and generic drugs."""
    return reports.brand_vs_generic(read_uncleaned_claims(spark, tables_dir))


def high_cost_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate rows costing over $100,000 per claim by drug, brand, specialty and state."""
    return reports.high_cost_outliers(read_uncleaned_claims(spark, tables_dir))


def top_drugs_by_cost_rowmean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 drugs by spend, with their unweighted mean cost per claim."""
    return reports.top_drugs_by_cost_rowmean(read_uncleaned_claims(spark, tables_dir))


def state_summary_costed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return state totals over rows with a positive claim count and a non-null cost."""
    return reports.state_summary_costed(read_uncleaned_claims(spark, tables_dir))


def specialty_analysis_rowmean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 specialties by spend on high-volume rows with a cost, using unweighted mean cost per claim."""
    return reports.specialty_analysis_rowmean(read_uncleaned_claims(spark, tables_dir))


def brand_vs_generic_rowmean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare brand and generic drugs over rows with a cost, using unweighted mean cost per claim."""
    return reports.brand_vs_generic_rowmean(read_uncleaned_claims(spark, tables_dir))


def high_cost_outliers_rowmean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return high-cost outliers with a non-null drug, brand, specialty and state."""
    return reports.high_cost_outliers_rowmean(read_uncleaned_claims(spark, tables_dir))


def export_spend_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the five claim-weighted reports on the uncleaned claims to CSV and return one summary row per report."""
    summaries = export_reports(
        read_uncleaned_claims(spark, tables_dir),
        CLAIMS_YEAR,
        new_folder(spark, "reports"),
    )
    return records_to_dataframe(spark, summaries, EXPORT_SCHEMA)


def export_curated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate and register the claims, then export the five reports from that catalog table."""
    table = build_curated_lake(spark, tables_dir).curated(CLAIMS_YEAR)
    summaries = export_reports(table.read(), CLAIMS_YEAR, new_folder(spark, "reports"))
    return records_to_dataframe(spark, summaries, EXPORT_SCHEMA)


def export_yearly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the five row-mean reports from each prior year's CSV and return one summary row per report and year."""
    claim_files, claim_lines = read_delivered_files(spark, tables_dir)
    deliveries = get_latest_deliveries(claim_files)
    paths = unpack_deliveries(claim_lines, deliveries, new_folder(spark, "deliveries"))
    csv_by_year = {
        delivery.data_year: path for delivery, path in zip(deliveries, paths)
    }
    summaries = export_file_reports(spark, csv_by_year, new_folder(spark, "reports"))
    return records_to_dataframe(spark, summaries, EXPORT_SCHEMA)


def approx_prescriber_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate distinct prescriber counts for each drug, state and specialty."""
    return sketches.approx_prescriber_counts(read_uncleaned_claims(spark, tables_dir))


def approx_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate cost-per-claim quantiles, per drug and overall."""
    return sketches.approx_cost_quantiles(read_uncleaned_claims(spark, tables_dir))
