"""Profile, cohort and spend concentration queries on the curated claims."""

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import cohorts, concentration, sketches
from rxledger.queries.inputs import build_curated_claims
from rxledger.runtime import materialize
from rxledger.schema import CLAIM_KEY


def prescriber_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the six behavioural metrics per prescriber that are used for segmentation."""
    return cohorts.prescriber_profiles(build_curated_claims(spark, tables_dir))


def specialty_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute spend per prescriber, distinct drug count and brand claim share by specialty."""
    return cohorts.specialty_cohort(build_curated_claims(spark, tables_dir))


def state_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate claims by state, flagging states with high volume or few claims per prescriber."""
    return cohorts.state_cohort(build_curated_claims(spark, tables_dir))


def withheld_patients_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much the suppression of small patient counts inflates each state's spend per patient."""
    return cohorts.suppressed_patients_by_state(build_curated_claims(spark, tables_dir))


def specialty_drug_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each specialty's claims and spend by drug."""
    return cohorts.specialty_drug_mix(build_curated_claims(spark, tables_dir))


def brand_premium_by_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the potential savings per drug if its brand claims were paid at the generic price."""
    return cohorts.brand_premium_by_drug(build_curated_claims(spark, tables_dir))


def drug_prescriber_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure spend concentration across prescribers for each drug."""
    costs = build_curated_claims(spark, tables_dir).select(
        *CLAIM_KEY, "total_drug_cost"
    )
    return concentration.drug_prescriber_concentration(materialize(costs))


def drug_spend_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all drugs by spend and flag those that account for the first 80% of cumulative spend."""
    return concentration.spend_pareto(
        build_curated_claims(spark, tables_dir), "generic_name"
    )


def prescriber_spend_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all prescribers by spend and flag those that account for the first 80% of cumulative spend."""
    return concentration.spend_pareto(
        build_curated_claims(spark, tables_dir), "prescriber_npi"
    )


def top_prescriber_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of total spend from the top 20% of prescribers."""
    return concentration.top_fraction_share(build_curated_claims(spark, tables_dir))


def state_spend_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure spend concentration across prescribers in each state."""
    return concentration.state_spend_concentration(
        build_curated_claims(spark, tables_dir)
    )


def top_prescribers_by_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 prescribers by spend for each drug."""
    claims = (
        build_curated_claims(spark, tables_dir)
        .select(*cohorts.COHORT_INPUT_COLUMNS)
        .drop("drug_type")
    )
    return concentration.top_prescribers_by_drug(materialize(claims))


def approx_spend_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign prescribers to approximate spend deciles for targeting, without a full ranking."""
    return sketches.approx_spend_deciles(build_curated_claims(spark, tables_dir))
