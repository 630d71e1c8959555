"""Spend concentration metrics for drugs and prescribers, computed from curated rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.money import row_spend, spend, spend_cents
from rxledger.functions.numbers import ratio
from rxledger.operators.keys import broadcast_if_small
from rxledger.operators.ranking import is_below_share, rows_in_share, add_running_totals
from rxledger.operators.selection import kth_smallest
from rxledger.runtime import materialize

CORE_SHARE = 0.8
TOP_FRACTION = 0.2


def _sum_cents_by(curated: DataFrame, *keys: str) -> DataFrame:
    for key in keys:
        curated = curated.filter(F.col(key).isNotNull())
    return curated.groupBy(*keys).agg(spend_cents().alias("cents"))


def _in_pareto_core(share: float) -> Column:
    """Check whether cumulative spend before a row is below ``share``. The row crossing the threshold is included."""
    total = F.col("group_total")
    return (total > 0) & is_below_share(
        F.col("running_total") - F.col("cents"), total, share
    )


def spend_pareto(
    curated: DataFrame, key: str, core_share: float = CORE_SHARE
) -> DataFrame:
    """Rank all values of ``key`` by spend, add cumulative shares and flag those in the Pareto core."""
    return add_running_totals(_sum_cents_by(curated, key), "cents", key).select(
        key,
        (F.col("cents") / 100).alias("total_spend"),
        F.col("rank").alias("spend_rank"),
        (F.col("running_total") / 100).alias("cumulative_spend"),
        ratio(F.col("cents"), F.col("group_total")).alias("spend_share"),
        ratio(F.col("running_total"), F.col("group_total")).alias("cumulative_share"),
        _in_pareto_core(core_share).alias("in_core"),
    )


def top_fraction_share(curated: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """Return a single row with the share of total spend from the top ``fraction`` of prescribers."""
    return top_fraction_share_from_totals(
        materialize(_sum_cents_by(curated, "prescriber_npi").select("cents")), fraction
    )


def top_fraction_share_from_totals(
    prescriber_totals: DataFrame, fraction: float = TOP_FRACTION
) -> DataFrame:
    """Compute ``top_fraction_share`` from materialized per-prescriber spend totals in ``cents``.

    Uses a threshold, the minimum spend in the top group, to avoid ranking. The group contains every prescriber above
    the threshold, plus as many tied at the threshold as are needed to reach the group size.
    """
    row_count = prescriber_totals.count()
    top_count = rows_in_share(row_count, fraction)
    cutoff = (
        kth_smallest(prescriber_totals, "cents", row_count - top_count + 1, row_count)
        if top_count
        else None
    )
    threshold = F.lit(cutoff).cast("double")
    excess_cents = F.sum(F.greatest(F.col("cents") - threshold, F.lit(0.0)))
    top_cents = F.coalesce(threshold * top_count + excess_cents, F.lit(0.0))
    total_cents = F.coalesce(F.sum("cents"), F.lit(0.0))
    return prescriber_totals.agg(
        F.count("*").alias("prescriber_count"),
        F.lit(top_count).cast("bigint").alias("top_count"),
        (top_cents / 100).alias("top_spend"),
        (threshold / 100).alias("threshold_spend"),
        (total_cents / 100).alias("total_spend"),
        ratio(top_cents, total_cents).alias("spend_share"),
    )


def state_spend_concentration(curated: DataFrame) -> DataFrame:
    """Compute, per state, the number of prescribers accounting for 80% of spend and the spend share of the top 20%."""
    prescriber_totals = _sum_cents_by(curated, "prescriber_state", "prescriber_npi")
    ranked = add_running_totals(
        prescriber_totals, "cents", "prescriber_npi", by=["prescriber_state"]
    )
    in_top_fraction = is_below_share(
        F.col("rank") - 1, F.col("group_rows"), TOP_FRACTION
    )
    total_cents = F.sum("cents")
    return ranked.groupBy("prescriber_state").agg(
        F.count("*").alias("prescriber_count"),
        (total_cents / 100).alias("total_spend"),
        F.when(total_cents > 0, F.count_if(_in_pareto_core(CORE_SHARE))).alias(
            "prescribers_to_80pct"
        ),
        ratio(F.sum(F.when(in_top_fraction, F.col("cents"))), total_cents).alias(
            "top_20pct_share"
        ),
    )


def drug_prescriber_concentration(curated: DataFrame) -> DataFrame:
    """Compute each drug's top-prescriber spend share and Herfindahl index (sum of squared shares).

    Aggregating a string column would force a sort of all rows, so the top prescriber is selected only from rows that
    match the drug's maximum spend. This scans ``curated`` twice, so it should be stored or materialized.
    """
    drug_rows = curated.filter(F.col("generic_name").isNotNull()).withColumn(
        "top_spend", row_spend()
    )
    drug_totals = drug_rows.groupBy("generic_name").agg(
        F.count("*").alias("prescriber_count"),
        spend().alias("total_spend"),
        F.max("top_spend").alias("top_spend"),
        ratio(ratio(F.sum(row_spend() * row_spend()), spend()), spend()).alias(
            "concentration_index"
        ),
    )
    join_keys = ["generic_name", "top_spend"]
    top_rows = drug_rows.select(*join_keys, "prescriber_npi").join(
        broadcast_if_small(materialize(drug_totals)), join_keys
    )
    return (
        top_rows.groupBy(drug_totals.columns)
        .agg(F.min("prescriber_npi").alias("top_prescriber_npi"))
        .select(
            "generic_name",
            "prescriber_count",
            "total_spend",
            "top_prescriber_npi",
            ratio(F.col("top_spend"), F.col("total_spend")).alias("top_share"),
            "concentration_index",
        )
    )


def top_prescribers_by_drug(curated: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` prescribers by spend for each drug. Each task shuffles at most ``n`` rows per drug.

    ``curated`` is scanned twice, so it should be stored or materialized.
    """
    drug_rows = curated.filter(F.col("generic_name").isNotNull()).withColumn(
        "total_spend", row_spend()
    )
    spend_window = Window.partitionBy("generic_name").orderBy(
        F.desc("total_spend"), "prescriber_npi"
    )
    top_rows = drug_rows.withColumn("rank", F.row_number().over(spend_window)).filter(
        F.col("rank") <= n
    )
    drug_totals = drug_rows.groupBy("generic_name").agg(spend().alias("drug_spend"))
    return top_rows.join(drug_totals, "generic_name").select(
        "generic_name",
        F.col("rank").cast("bigint").alias("spend_rank"),
        "prescriber_npi",
        "prescriber_state",
        "prescriber_specialty",
        "total_claims",
        "total_spend",
        ratio(F.col("total_spend"), F.col("drug_spend")).alias("spend_share"),
    )
