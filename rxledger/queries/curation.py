"""Queries for building the curated table, auditing dropped rows and applying revisions."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.claims import senior_claim_rate
from rxledger.operators import audit, revisions
from rxledger.operators.cohorts import COHORT_INPUT_COLUMNS, cohort_totals
from rxledger.plans.curation import curate_year, quarantine_year
from rxledger.plans.landing import SAMPLE_ROWS
from rxledger.plans.revisions import merge_revisions, refresh_profiles, write_profiles
from rxledger.queries.inputs import (
    CLAIMS_YEAR,
    build_curated_claims,
    build_curated_lake,
    raw_claims,
)
from rxledger.runtime import materialize, records_to_dataframe
from rxledger.schema import CLAIM_KEY
from rxledger.sources.lake import Lake
from rxledger.sources.tables import read_table


def curate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and register the curated table, partitioned by state, and return it."""
    return build_curated_lake(spark, tables_dir).curated(CLAIMS_YEAR).read()


def curate_trial_run(
    spark: SparkSession, tables_dir: str, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Smoke-test curation on the first ``sample_rows`` rows of the claims file and return the run summary."""
    summary = curate_year(
        raw_claims(spark, tables_dir), Lake.scratch(spark), CLAIMS_YEAR, sample_rows
    )
    schema = (
        "status string, input_rows bigint, last_row_id bigint, clean_rows bigint, removed_rows bigint, "
        "output_rows bigint, output_path string"
    )
    return records_to_dataframe(spark, [asdict(summary)], schema)


def quarantine_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by curation; return each with its reason and, for duplicates, the kept row ID."""
    quarantined_df = quarantine_year(
        raw_claims(spark, tables_dir), Lake.scratch(spark), CLAIMS_YEAR
    )
    return quarantined_df.select(
        "row_id",
        "reason",
        "kept_row_id",
        "prscrbr_npi",
        "gnrc_name",
        "brnd_name",
        "tot_clms",
        "tot_drug_cst",
    )


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the curated table and reconcile raw and written row counts by state."""
    curated_df = build_curated_lake(spark, tables_dir).curated(CLAIMS_YEAR).read()
    return audit.reconcile_counts(raw_claims(spark, tables_dir), curated_df)


def dedupe_spend_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the spend lost per drug by deduplicating on prescriber and drug."""
    return audit.dedupe_spend_loss(raw_claims(spark, tables_dir))


def read_curated_state(
    spark: SparkSession, tables_dir: str, state: str = "EX"
) -> DataFrame:
    """Return city totals for one state, reading only that state's partition of the registered table."""
    table = build_curated_lake(spark, tables_dir).curated(CLAIMS_YEAR)
    state_df = table.read().filter(F.col("prescriber_state") == state)
    return cohort_totals(state_df, ["prescriber_state", "prescriber_city"])


def senior_claim_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each curated row's senior claim rate and a corrected rate that treats a null flag as not suppressed."""
    corrected_rate = senior_claim_rate(null_flag_is_clear=True).alias("corrected_rate")
    curated_df = build_curated_claims(spark, tables_dir)
    return curated_df.select(
        *CLAIM_KEY, "senior_suppression_flag", "senior_claim_rate", corrected_rate
    )


def revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the merge and report how the revisions would change each state's row count and spend."""
    latest_revisions = revisions.get_latest_revisions(
        read_table(spark, tables_dir, "claim_revisions"), CLAIMS_YEAR
    )
    return revisions.compute_revision_impact(
        build_curated_claims(spark, tables_dir), latest_revisions
    )


def merge_claim_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the curated table, upsert all revisions into it, and return it with each row's revision ID."""
    lake = build_curated_lake(spark, tables_dir)
    merge_revisions(read_table(spark, tables_dir, "claim_revisions"), lake, CLAIMS_YEAR)
    return lake.revised(CLAIMS_YEAR).read().drop("revised_at")


def refresh_prescriber_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prescriber profiles, then incrementally refresh those affected by revisions."""
    lake = Lake.scratch(spark)
    revisions_df = read_table(spark, tables_dir, "claim_revisions")
    curated_df = materialize(
        build_curated_claims(spark, tables_dir).select(*COHORT_INPUT_COLUMNS)
    )
    write_profiles(curated_df, lake, CLAIMS_YEAR)
    latest_revisions = materialize(
        revisions.get_latest_revisions(revisions_df, CLAIMS_YEAR).select(
            *COHORT_INPUT_COLUMNS
        )
    )
    return refresh_profiles(
        revisions.apply_revisions(curated_df, latest_revisions),
        revisions_df,
        lake,
        CLAIMS_YEAR,
    )
