"""Prescriber profiles and cohort comparisons.

All operators take curated rows, which are unique per prescriber and drug. Within a prescriber or a drug, a plain
count is therefore equivalent to a distinct count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.money import spend, spend_cents
from rxledger.functions.numbers import ratio
from rxledger.operators.ranking import global_aggregate, add_share_of_total
from rxledger.runtime import materialize
from rxledger.schema import CLAIM_KEY

# Curated columns required by the profile, cohort and concentration operators.
COHORT_INPUT_COLUMNS = (
    *CLAIM_KEY,
    "prescriber_state",
    "prescriber_specialty",
    "drug_type",
    "total_claims",
    "total_drug_cost",
)
NAME_COLUMNS = ("prescriber_last_name", "prescriber_first_name")


def _is_brand() -> Column:
    return F.col("drug_type") == "brand"


def _volume_aggregates(prescriber_count: Column) -> list[Column]:
    return [
        prescriber_count.alias("prescriber_count"),
        F.sum("total_claims").alias("total_claims"),
        spend().alias("total_spend"),
    ]


def _spend_rank(partition_col: str) -> Column:
    """Rank drugs by total spend within a cohort. The window runs over per-drug aggregates, not claim rows."""
    spend_window = Window.partitionBy(partition_col).orderBy(
        F.desc("total_spend"), "generic_name"
    )
    return F.row_number().over(spend_window).cast("bigint")


def prescriber_profiles(
    curated: DataFrame, by: Sequence[str] = (), with_names: bool = False
) -> DataFrame:
    """Aggregate prescribing metrics per prescriber. Conflicting string values resolve to the minimum."""
    return curated.groupBy(*by, "prescriber_npi").agg(
        *(F.min(name).alias(name) for name in NAME_COLUMNS if with_names),
        F.min("prescriber_state").alias("prescriber_state"),
        F.min(F.nullif("prescriber_specialty", F.lit(""))).alias(
            "prescriber_specialty"
        ),
        spend().alias("total_spend"),
        F.sum("total_claims").alias("total_claims"),
        ratio(spend(), F.sum("total_claims")).alias("avg_cost_per_claim"),
        F.count("generic_name").alias("unique_drugs"),
        F.avg(_is_brand().cast("int")).alias("brand_ratio"),
        ratio(spend(), F.count("generic_name")).alias("spend_per_drug"),
    )


def cohort_totals(curated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate row count, prescriber count, claims and spend for any grouping, such as state and city."""
    prescriber_count = F.count_distinct("prescriber_npi")
    return curated.groupBy(*by).agg(
        F.count("*").alias("row_count"), *_volume_aggregates(prescriber_count)
    )


def specialty_cohort(curated: DataFrame) -> DataFrame:
    """Compute spend per prescriber and drug mix for each specialty."""
    prescriber_count = F.count_distinct("prescriber_npi")
    brand_claims = F.sum(F.when(_is_brand(), F.col("total_claims")).otherwise(0.0))
    return curated.groupBy("prescriber_specialty").agg(
        *_volume_aggregates(prescriber_count),
        ratio(spend(), prescriber_count).alias("spend_per_prescriber"),
        F.count_distinct("generic_name").alias("unique_drugs"),
        ratio(brand_claims, F.sum("total_claims")).alias("brand_claim_share"),
    )


def state_cohort(curated: DataFrame) -> DataFrame:
    """Compute each state's spend share and compare its volume and penetration (claims per prescriber) to the median."""
    with_state = curated.filter(F.col("prescriber_state").isNotNull())
    volume_aggs = _volume_aggregates(F.count_distinct("prescriber_npi"))
    states = materialize(
        with_state.groupBy("prescriber_state").agg(
            *volume_aggs, spend_cents().alias("cents")
        )
    )
    penetration = F.col("total_claims") / F.col("prescriber_count")
    return (
        add_share_of_total(states, "cents", "spend_share")
        .drop("cents")
        .withColumns(
            {
                "claims_per_prescriber": penetration,
                "high_volume": F.col("total_claims")
                > global_aggregate(states, F.median("total_claims")),
                "under_penetrated": penetration
                < global_aggregate(states, F.median(penetration)),
            }
        )
    )


def suppressed_patients_by_state(curated: DataFrame) -> DataFrame:
    """Compute each state's share of spend with suppressed patient counts, and how it inflates spend per patient."""
    is_suppressed = F.col("total_beneficiaries").isNull()
    patient_count = F.sum("total_beneficiaries")
    cost = F.col("total_drug_cost")
    return curated.groupBy("prescriber_state").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_suppressed).alias("withheld_rows"),
        ratio(spend(F.when(is_suppressed, cost)), spend()).alias(
            "withheld_spend_share"
        ),
        ratio(spend(), patient_count).alias("spend_per_patient"),
        ratio(spend(F.when(~is_suppressed, cost)), patient_count).alias(
            "disclosed_spend_per_patient"
        ),
    )


def specialty_drug_mix(curated: DataFrame) -> DataFrame:
    """Compute each drug's spend rank, claim share and spend share within each specialty."""
    valid_rows = curated.filter(
        F.col("prescriber_specialty").isNotNull() & F.col("generic_name").isNotNull()
    )
    drug_mix = valid_rows.groupBy("prescriber_specialty", "generic_name").agg(
        *_volume_aggregates(F.count("*"))
    )
    specialty_window = Window.partitionBy("prescriber_specialty")
    specialty_spend = (
        F.sum(F.rint(F.col("total_spend") * 100)).over(specialty_window) / 100
    )
    return drug_mix.withColumns(
        {
            "claim_share": ratio(
                F.col("total_claims"), F.sum("total_claims").over(specialty_window)
            ),
            "spend_share": ratio(F.col("total_spend"), specialty_spend),
            "spend_rank": _spend_rank("prescriber_specialty"),
        }
    )


def brand_premium_by_drug(curated: DataFrame) -> DataFrame:
    """Compute the cost of brand claims in excess of the generic price, for drugs prescribed in both forms."""

    def sum_where(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    type_filters = {"brand": _is_brand(), "generic": ~_is_brand()}
    costed_claims = curated.filter(
        F.col("generic_name").isNotNull() & F.col("total_drug_cost").isNotNull()
    )
    drug_totals = costed_claims.groupBy("generic_name").agg(
        *(
            sum_where("total_claims", cond).alias(f"{name}_claims")
            for name, cond in type_filters.items()
        ),
        *(
            ratio(
                sum_where("total_drug_cost", cond), sum_where("total_claims", cond)
            ).alias(f"{name}_cost_per_claim")
            for name, cond in type_filters.items()
        ),
    )
    premium = F.col("brand_claims") * (
        F.col("brand_cost_per_claim") - F.col("generic_cost_per_claim")
    )
    return drug_totals.dropna(subset=["brand_claims", "generic_claims"]).withColumn(
        "brand_premium", premium
    )


def previous_year(column: str, key: str) -> Column:
    """Return ``column`` for the same ``key`` in the previous ``data_year``, or null if that year is missing."""
    window = Window.partitionBy(key).orderBy("data_year")
    return F.when(
        F.lag("data_year").over(window) == F.col("data_year") - 1,
        F.lag(column).over(window),
    )


def yearly_drug_trend(curated: DataFrame) -> DataFrame:
    """Compute spend, spend rank, cost per claim and year-over-year spend growth per drug and year."""
    drug_rows = curated.filter(F.col("generic_name").isNotNull())
    drug_totals = drug_rows.groupBy("data_year", "generic_name").agg(
        *_volume_aggregates(F.count("*"))
    )
    trend = drug_totals.withColumns(
        {
            "avg_cost_per_claim": ratio(F.col("total_spend"), F.col("total_claims")),
            "spend_rank": _spend_rank("data_year"),
            "previous_spend": previous_year("total_spend", "generic_name"),
        }
    )
    return trend.withColumn(
        "spend_growth", ratio(F.col("total_spend"), F.col("previous_spend")) - 1
    )
