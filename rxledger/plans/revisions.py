"""Apply revisions incrementally to the curated claims and prescriber profile tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators.cohorts import prescriber_profiles
from rxledger.operators.curation import clean_claims
from rxledger.operators.keys import broadcast_if_small
from rxledger.operators.revisions import (
    apply_revisions,
    get_invalid_revisions,
    get_latest_revisions,
    filter_newer_revisions,
)
from rxledger.runtime import materialize, run_concurrently
from rxledger.sources.lake import Lake
from rxledger.sources.results import append_new_rows


def _collect_distinct(df: DataFrame) -> list[str | None]:
    """Collect the distinct values of a state or file column, bounded by the table's partition or file count."""
    return [value for (value,) in df.distinct().collect()]


def merge_revisions(revisions: DataFrame, lake: Lake, year: int) -> list[str | None]:
    """Upsert revisions into a year's curated table, unless the existing row comes from a newer revision.

    Files containing a replaced row are rewritten once, along with at most one small file in the same state partition
    to hold the new rows. Unchanged rows in large files are copied without a shuffle or sort. The merge is idempotent:
    replaying the same revisions writes nothing. Invalid revisions are quarantined. Returns the states that changed.
    """
    table = lake.revised(year)
    latest_revisions, *_ = run_concurrently(
        lake.spark,
        lambda: materialize(get_latest_revisions(revisions, year)),
        lambda: append_new_rows(
            get_invalid_revisions(revisions),
            lake.ignored_revisions_path(year),
            "revision_id",
        ),
        table.recover,
    )
    changes = materialize(
        filter_newer_revisions(latest_revisions, table.read_with_files())
    )
    changed_states = _collect_distinct(changes.select(F.explode("states")))
    if changed_states:
        stale_files = _collect_distinct(changes.select("file").dropna())
        stale_files += table.files_to_fill(stale_files)
        table.replace_files(
            stale_files,
            apply_revisions(
                table.read_for_rewrite(stale_files), changes.drop("file", "states")
            ),
        )
    return changed_states


def write_profiles(curated: DataFrame, lake: Lake, year: int) -> int:
    """Fully rebuild a year's profile table and return the prescriber count."""
    return lake.profiles(year).overwrite(prescriber_profiles(curated))


def refresh_profiles(
    merged_claims: DataFrame, revisions: DataFrame, lake: Lake, year: int
) -> DataFrame:
    """Recompute and write only the profiles affected by ``revisions``, using ``merged_claims``.

    Returns the full table with each prescriber's ``refresh_status`` and ``previous_spend``.
    """
    table, npi = lake.profiles(year), "prescriber_npi"
    table.recover()
    affected_npis = broadcast_if_small(
        materialize(clean_claims(revisions).select(npi).distinct())
    )
    new_rows, old_rows = run_concurrently(
        lake.spark,
        lambda: materialize(
            prescriber_profiles(merged_claims.join(affected_npis, npi, "left_semi"))
        ),
        lambda: materialize(
            table.read_with_files().join(affected_npis, npi, "left_semi")
        ),
    )
    stale_files = _collect_distinct(old_rows.select("file"))
    if stale_files or not new_rows.isEmpty():
        table.replace_files(
            stale_files,
            table.read_files(stale_files)
            .join(affected_npis, npi, "left_anti")
            .unionByName(new_rows),
        )

    old_spend = old_rows.select(npi, F.col("total_spend").alias("previous_spend"))
    status = F.when(F.col("previous_spend").isNull(), "inserted").otherwise("updated")
    changes = (
        new_rows.select(npi)
        .join(old_spend, npi, "left")
        .select(npi, status.alias("refresh_status"), "previous_spend")
    )
    refreshed = table.read().join(changes, npi, "left")
    previous_spend = F.when(
        F.col("refresh_status").isNull(), F.col("total_spend")
    ).otherwise(F.col("previous_spend"))
    return refreshed.withColumn("previous_spend", previous_spend).fillna(
        {"refresh_status": "unchanged"}
    )
