"""Audit reports on the rows removed during curation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.money import money_sum, spend
from rxledger.operators.curation import (
    claim_rejection_reason,
    clean_claims,
    coerce_numeric,
    dedupe_claims,
    rename_columns,
    standardize_text,
)
from rxledger.operators.keys import (
    broadcast_if_small,
    null_safe_join,
    prefilter_by_keys,
)
from rxledger.runtime import materialize, union_all
from rxledger.schema import CLAIM_KEY, CURATED_NAMES


def find_rejected_claims(raw: DataFrame) -> DataFrame:
    """Return the rows curation drops, under their raw column names, with a ``reason`` and ``kept_row_id``.

    ``kept_row_id`` is set only for duplicates. A window would send all duplicates of a key to one task. Instead,
    duplicate keys are found from three columns and joined back: by broadcast if there are few, otherwise by a
    shuffle join whose skewed partitions Spark can split. A prefilter keeps nearly all other rows out of that join.
    """
    claims = coerce_numeric(rename_columns(raw)).withColumn(
        "reason", claim_rejection_reason()
    )
    join_keys = ["prescriber_npi", "drug"]
    duplicate_keys = materialize(
        clean_claims(raw)
        .groupBy("prescriber_npi", F.col("generic_name").alias("drug"))
        .agg(F.min("row_id").alias("kept_row_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    valid_claims = claims.filter(F.col("reason").isNull()).withColumn(
        "drug", F.trim("generic_name")
    )
    candidates, _ = prefilter_by_keys(valid_claims, duplicate_keys, join_keys)
    duplicates = (
        null_safe_join(
            candidates, broadcast_if_small(duplicate_keys), join_keys, "inner"
        )
        .filter(F.col("row_id") > F.col("kept_row_id"))
        .withColumn("reason", F.lit("duplicate"))
    )
    rejected = claims.filter(F.col("reason").isNotNull()).unionByName(
        duplicates, allowMissingColumns=True
    )
    raw_columns = [
        F.col(name).alias(raw_name) for raw_name, name in CURATED_NAMES.items()
    ]
    return rejected.select("row_id", "reason", "kept_row_id", *raw_columns)


def reconcile_counts(raw: DataFrame, written: DataFrame) -> DataFrame:
    """Reconcile input, invalid, duplicate and clean row counts against ``written``, per state."""
    state_col = "prescriber_state"
    validity = F.when(claim_rejection_reason().isNull(), "valid").otherwise("invalid")
    stages = union_all(
        [
            standardize_text(rename_columns(raw)).select(
                state_col, validity.alias("stage")
            ),
            dedupe_claims(clean_claims(raw)).select(
                state_col, F.lit("clean").alias("stage")
            ),
            written.select(state_col, F.lit("output").alias("stage")),
        ]
    )
    valid_count, invalid_count, clean_count, output_count = (
        F.count_if(F.col("stage") == stage)
        for stage in ("valid", "invalid", "clean", "output")
    )
    return stages.groupBy(state_col).agg(
        (valid_count + invalid_count).alias("input_rows"),
        invalid_count.alias("invalid_rows"),
        (valid_count - clean_count).alias("duplicate_rows"),
        clean_count.alias("clean_rows"),
        output_count.alias("output_rows"),
        F.when(output_count == clean_count, "success")
        .otherwise("mismatch")
        .alias("status"),
    )


def dedupe_spend_loss(raw: DataFrame) -> DataFrame:
    """Report kept and dropped rows and spend for each drug that loses rows to deduplication.

    The ``other_brand_*`` columns cover dropped rows whose brand differs from the kept row's. Three successive
    aggregations (brand, prescriber, drug) avoid joining each row to the kept row.
    """
    cost_col = "total_drug_cost"
    brand_totals = (
        clean_claims(raw)
        .fillna({cost_col: 0.0, "brand_name": ""})
        .groupBy(*CLAIM_KEY, "brand_name")
        .agg(
            F.min("row_id").alias("first_row"),
            F.min_by(cost_col, "row_id").alias("first_cost"),
            F.count("*").alias("rows"),
            money_sum(cost_col).alias("cost"),
        )
    )
    prescriber_totals = brand_totals.groupBy(*CLAIM_KEY).agg(
        F.min_by("first_cost", "first_row").alias("kept_cost"),
        (F.sum("rows") - 1).alias("dropped_rows"),
        (F.sum("cost") - F.min_by("first_cost", "first_row")).alias("dropped_cost"),
        (F.sum("rows") - F.min_by("rows", "first_row")).alias("other_rows"),
        (F.sum("cost") - F.min_by("cost", "first_row")).alias("other_cost"),
    )
    drug_totals = prescriber_totals.groupBy("generic_name").agg(
        F.count("*").alias("kept_rows"),
        F.sum("dropped_rows").alias("dropped_rows"),
        F.sum("other_rows").alias("other_brand_rows"),
        spend("kept_cost").alias("kept_spend"),
        spend("dropped_cost").alias("dropped_spend"),
        spend("other_cost").alias("other_brand_spend"),
    )
    return drug_totals.filter(F.col("dropped_rows") > 0)
