"""Input readers and setup helpers shared across queries."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.curation import curate, rename_columns
from rxledger.plans.curation import curate_year
from rxledger.plans.training import train_model
from rxledger.runtime import get_shared_folder
from rxledger.sources import files
from rxledger.sources.claim_csv import parse_typed_lines
from rxledger.sources.deliveries import get_latest_deliveries, filter_delivery_lines
from rxledger.sources.lake import Lake
from rxledger.sources.model_store import has_cost_model
from rxledger.sources.tables import read_table, table_path

# The year that the raw_claims and claim_revisions tables cover.
CLAIMS_YEAR = 2023
CLAIMS_SOURCE = f"CMS Medicare Part D {CLAIMS_YEAR}"

_TRAINING_LOCK = threading.Lock()


def raw_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw claims table as delivered."""
    return read_table(spark, tables_dir, "raw_claims")


def read_uncleaned_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all raw claims and rename their columns to match the curated schema."""
    return rename_columns(raw_claims(spark, tables_dir))


def build_curated_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the claims without writing them, so that column pruning limits what is read and shuffled."""
    return curate(raw_claims(spark, tables_dir), CLAIMS_YEAR)


def build_curated_lake(spark: SparkSession, tables_dir: str) -> Lake:
    """Create a scratch lake and write the curated table to it."""
    lake = Lake.scratch(spark)
    curate_year(raw_claims(spark, tables_dir), lake, CLAIMS_YEAR)
    return lake


def read_delivered_files(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the file metadata and raw lines of prior-year deliveries."""
    return read_table(spark, tables_dir, "claim_files"), read_table(
        spark, tables_dir, "claim_lines"
    )


def build_curated_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and curate the latest delivery of each prior year directly from its raw lines."""
    claim_files, claim_lines = read_delivered_files(spark, tables_dir)
    raw_df = parse_typed_lines(
        filter_delivery_lines(claim_lines, get_latest_deliveries(claim_files))
    )
    return curate(raw_df, F.col("data_year"), "line_id", within=["data_year"])


def get_model_folder(spark: SparkSession, tables_dir: str) -> str:
    """Return this application's cost model folder, keyed by a fingerprint so changed claims files get a new one."""
    return f"{get_shared_folder(spark)}/cost_model-{files.fingerprint(spark, table_path(tables_dir, 'raw_claims'))}"


def ensure_trained_model(
    spark: SparkSession, tables_dir: str, anew: bool = False
) -> str:
    """Return the model folder, first running full training if ``anew`` is set or this application has no saved model."""
    folder = get_model_folder(spark, tables_dir)
    with _TRAINING_LOCK:
        if anew or not has_cost_model(spark, folder):
            train_model(read_uncleaned_claims(spark, tables_dir), folder, CLAIMS_SOURCE)
    return folder
