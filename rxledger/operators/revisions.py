"""Upsert late-arriving and restated claim rows, keyed by prescriber and drug."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.money import spend_cents
from rxledger.operators.curation import (
    add_lineage,
    add_measures,
    claim_rejection_reason,
    clean_claims,
    rename_columns,
)
from rxledger.operators.keys import (
    broadcast_if_small,
    first_per_key,
    null_safe_join,
    prefilter_by_keys,
)
from rxledger.runtime import materialize
from rxledger.schema import CLAIM_KEY, CURATED_TYPES, IN_PLACE, REVISION_TYPES


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions that fail claim validation, deduplicated by ID, with their rejection ``reason``."""
    validated = rename_columns(revisions).withColumn("reason", claim_rejection_reason())
    return validated.filter(F.col("reason").isNotNull()).dropDuplicates(["revision_id"])


def get_latest_revisions(
    revisions: DataFrame, year: int, processed_at: str | None = None
) -> DataFrame:
    """Return the latest valid revision per prescriber and drug, as a curated row with its revision timestamp and ID."""
    latest = first_per_key(
        clean_claims(revisions), CLAIM_KEY, *map(F.desc, REVISION_TYPES)
    )
    return add_lineage(add_measures(latest), year, processed_at).select(
        *CURATED_TYPES, *REVISION_TYPES
    )


def filter_newer_revisions(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the revisions in ``latest`` that are newer than the matching stored row, or have no match.

    ``latest`` should be materialized. Adds the stored row's ``file``, and ``states``: the prescriber's new and
    current state.
    """
    version = F.struct(*REVISION_TYPES)
    candidates, _ = prefilter_by_keys(stored, latest, CLAIM_KEY)
    current = candidates.select(
        *CLAIM_KEY,
        "file",
        version.alias("stored_version"),
        F.col("prescriber_state").alias("stored_state")
    )
    is_new = F.col("stored_version").isNull()
    current_state = F.when(is_new, F.col("prescriber_state")).otherwise(
        F.col("stored_state")
    )
    # A row that was never revised has null version fields, which sort before any revision.
    newer = null_safe_join(latest, current, CLAIM_KEY, "left").filter(
        is_new | (version > F.col("stored_version"))
    )
    return newer.select(
        *latest.columns,
        "file",
        F.array("prescriber_state", current_state).alias("states")
    )


def apply_revisions(curated: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert ``latest`` into ``curated``. Both should be stored or materialized.

    Regardless of the number of revisions, only the curated rows that may match one are shuffled for the join.
    Those rows lose their ``IN_PLACE`` marker.
    """
    candidates, unaffected = prefilter_by_keys(curated, latest, CLAIM_KEY)
    unmatched = null_safe_join(
        candidates, latest.select(*CLAIM_KEY), CLAIM_KEY, "left_anti"
    ).drop(IN_PLACE)
    return unaffected.unionByName(unmatched, allowMissingColumns=True).unionByName(
        latest, allowMissingColumns=True
    )


def compute_revision_impact(curated: DataFrame, latest: DataFrame) -> DataFrame:
    """Compute row counts and spend per state before and after ``apply_revisions``, without building the merged table."""
    columns = [*CLAIM_KEY, "prescriber_state", "total_drug_cost"]
    incoming = materialize(latest.select(columns))
    revised_keys = broadcast_if_small(
        incoming.select(*CLAIM_KEY, F.lit("replaced").alias("fate"))
    )
    stored = null_safe_join(
        curated.select(columns), revised_keys, CLAIM_KEY, "left"
    ).fillna({"fate": "kept"})
    exists_before = F.col("fate") != "incoming"
    exists_after = F.col("fate") != "replaced"
    old_cents, new_cents = (
        spend_cents(F.when(exists, F.col("total_drug_cost")))
        for exists in (exists_before, exists_after)
    )
    return (
        stored.unionByName(incoming.withColumn("fate", F.lit("incoming")))
        .groupBy("prescriber_state")
        .agg(
            F.count_if(exists_before).alias("rows_before"),
            F.count_if(~exists_after).alias("replaced_rows"),
            F.count_if(~exists_before).alias("incoming_rows"),
            F.count_if(exists_after).alias("rows_after"),
            (old_cents / 100).alias("spend_before"),
            (new_cents / 100).alias("spend_after"),
            ((new_cents - old_cents) / 100).alias("spend_change"),
        )
    )
