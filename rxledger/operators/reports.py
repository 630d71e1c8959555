"""The five spend reports, each in two variants with slightly different semantics.

====================  ===============================  =========================================
                      claim-weighted                   row-mean
====================  ===============================  =========================================
row filter            specific to each report          always only rows with claims and a cost
cost per claim        total cost / total claims        unweighted mean of per-row cost per claim
null keys             form groups, unless filtered     are excluded
whitespace brand      treated as a brand               treated as no brand
rounding              half up, before sorting          half even, after sorting
====================  ===============================  =========================================

All accept rows with the curated column names, cleaned or not, and treat NaN as null. Distinct counts are
exact: Spark first groups by the counted value too, which also spreads a skewed drug or state across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.claims import cost_per_claim, drug_type
from rxledger.functions.money import money_sum
from rxledger.functions.numbers import exceeds, round_half_even
from rxledger.operators.curation import coerce_numeric, filter_costed_claims
from rxledger.operators.keys import null_safe_join
from rxledger.operators.ranking import sort_report, top_k
from rxledger.schema import CURATED_NAMES

TOP_N = 20
HIGH_VOLUME_CLAIMS = 100
HIGH_COST_PER_CLAIM = 100_000

_DRUG_KEYS = ("generic_name", "drug_type")
_STATE_KEYS = ("prescriber_state",)
_SPECIALTY_KEYS = ("prescriber_specialty",)
_DRUG_TYPE_KEYS = ("drug_type",)
_OUTLIER_KEYS = (
    "generic_name",
    "brand_name",
    "prescriber_specialty",
    "prescriber_state",
)


def filter_high_volume(
    claims: DataFrame, above: float = HIGH_VOLUME_CLAIMS
) -> DataFrame:
    """Keep rows with strictly more than ``above`` claims."""
    return claims.filter(exceeds(F.col("total_claims"), above))


def filter_high_cost(
    claims: DataFrame, above: float = HIGH_COST_PER_CLAIM
) -> DataFrame:
    """Keep rows that cost strictly more than ``above`` per claim, including reversals of such rows."""
    return claims.filter(
        exceeds(F.try_divide("total_drug_cost", "total_claims"), above)
    )


def _count_distinct_prescribers(alias: str) -> Column:
    return F.count_distinct("prescriber_npi").alias(alias)


def _count_distinct_drugs() -> Column:
    return F.count_distinct("generic_name").alias("unique_drugs")


def _filter_top_groups(
    claims: DataFrame, totals: DataFrame, keys: Sequence[str], n: int
) -> DataFrame:
    """Filter ``claims`` to the top ``n`` groups by spend in ``totals``, broadcasting only their keys.

    Nearly every row is a distinct drug-prescriber pair, so counting distinct prescribers for every drug would shuffle
    the whole table. Sums shuffle very little data, so they are used first to select the drugs that need the count.
    """
    top_keys = top_k(totals, "total_spend", keys, n).select(*keys)
    return null_safe_join(claims, F.broadcast(top_keys), keys, "left_semi")


def _aggregate_weighted(
    claims: DataFrame,
    keys: Sequence[str],
    *counts: Column,
    per: str = "total_claims",
    average: str = "avg_cost_per_claim",
) -> DataFrame:
    total_cost = money_sum("total_drug_cost")
    without_nan = coerce_numeric(claims, ["total_claims", "total_drug_cost", per])
    return without_nan.groupBy(*keys).agg(
        *counts,
        F.round(F.sum("total_claims")).alias("total_claims"),
        F.round(total_cost, 2).alias("total_spend"),
        F.round(F.try_divide(total_cost, F.sum(per)), 2).alias(average),
    )


def top_drugs_by_cost(claims: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` drugs by spend, ranking branded and generic forms separately."""
    costed = filter_costed_claims(claims).withColumn("drug_type", drug_type())
    top_drug_claims = _filter_top_groups(
        costed, _aggregate_weighted(costed, _DRUG_KEYS), _DRUG_KEYS, n
    )
    return top_k(
        _aggregate_weighted(
            top_drug_claims, _DRUG_KEYS, _count_distinct_prescribers("prescriber_count")
        ),
        "total_spend",
        _DRUG_KEYS,
        n,
    )


def state_summary(claims: DataFrame) -> DataFrame:
    """Aggregate prescribers, drugs, claims and spend by state. Spend includes rows with suppressed patient counts."""
    states = _aggregate_weighted(
        claims.filter(F.col("prescriber_state").isNotNull()),
        _STATE_KEYS,
        _count_distinct_prescribers("unique_prescribers"),
        _count_distinct_drugs(),
        per="total_beneficiaries",
        average="spend_per_patient",
    )
    return sort_report(states, "total_spend", _STATE_KEYS)


def specialty_analysis(
    claims: DataFrame, above: float = HIGH_VOLUME_CLAIMS, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` specialties by spend on high-volume rows."""
    high_volume = filter_high_volume(claims, above).filter(
        F.col("prescriber_specialty").isNotNull()
    )
    return top_k(
        _aggregate_weighted(
            high_volume,
            _SPECIALTY_KEYS,
            _count_distinct_prescribers("prescriber_count"),
        ),
        "total_spend",
        _SPECIALTY_KEYS,
        n,
    )


def brand_vs_generic(claims: DataFrame) -> DataFrame:
    """Aggregate drugs, claims and spend by drug type (brand or generic)."""
    drug_type_totals = _aggregate_weighted(
        claims.withColumn("drug_type", drug_type()),
        _DRUG_TYPE_KEYS,
        _count_distinct_drugs(),
    )
    return sort_report(drug_type_totals, "total_spend", _DRUG_TYPE_KEYS)


def high_cost_outliers(
    claims: DataFrame, above: float = HIGH_COST_PER_CLAIM
) -> DataFrame:
    """Aggregate rows above the cost threshold by drug, brand, specialty and state, highest cost per claim first."""
    outliers = _aggregate_weighted(filter_high_cost(claims, above), _OUTLIER_KEYS)
    report = sort_report(outliers, "avg_cost_per_claim", _OUTLIER_KEYS)
    return report.withColumnRenamed("prescriber_state", "state")


def _aggregate_row_mean(
    claims: DataFrame, keys: Sequence[str], *counts: Column
) -> DataFrame:
    costed = filter_costed_claims(claims)
    for key in keys:
        costed = costed.filter(F.col(key).isNotNull())
    return costed.groupBy(*keys).agg(
        *counts,
        F.sum("total_claims").alias("total_claims"),
        money_sum("total_drug_cost").alias("total_spend"),
        F.avg(cost_per_claim()).alias("avg_cost_per_claim"),
    )


def _round_to_cents(report: DataFrame) -> DataFrame:
    measures = ("total_claims", "total_spend", "avg_cost_per_claim")
    return report.withColumns(
        {name: round_half_even(F.col(name), 2) for name in measures}
    )


def _with_raw_column_names(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    return report.withColumnsRenamed(
        {name: raw for raw, name in CURATED_NAMES.items() if name in keys}
    )


def top_drugs_by_cost_rowmean(claims: DataFrame, n: int = TOP_N) -> DataFrame:
    """Compute the row-mean variant of ``top_drugs_by_cost``."""
    classified = claims.withColumn("drug_type", drug_type(ignore_white_space=True))
    drugs = _aggregate_row_mean(
        _filter_top_groups(
            classified, _aggregate_row_mean(classified, _DRUG_KEYS), _DRUG_KEYS, n
        ),
        _DRUG_KEYS,
        _count_distinct_prescribers("prescriber_count"),
    )
    return _with_raw_column_names(
        _round_to_cents(top_k(drugs, "total_spend", _DRUG_KEYS, n)), _DRUG_KEYS
    )


def state_summary_costed(claims: DataFrame) -> DataFrame:
    """Compute the row-mean variant of ``state_summary``, without spend per patient."""
    states = _aggregate_row_mean(
        claims,
        _STATE_KEYS,
        _count_distinct_prescribers("unique_prescribers"),
        _count_distinct_drugs(),
    )
    report = _round_to_cents(sort_report(states, "total_spend", _STATE_KEYS))
    return report.drop("avg_cost_per_claim").withColumnRenamed(
        "prescriber_state", "state"
    )


def specialty_analysis_rowmean(
    claims: DataFrame, above: float = HIGH_VOLUME_CLAIMS, n: int = TOP_N
) -> DataFrame:
    """Compute the row-mean variant of ``specialty_analysis``."""
    specialties = _aggregate_row_mean(
        filter_high_volume(claims, above),
        _SPECIALTY_KEYS,
        _count_distinct_prescribers("prescriber_count"),
    )
    report = _round_to_cents(top_k(specialties, "total_spend", _SPECIALTY_KEYS, n))
    return report.withColumnRenamed("prescriber_specialty", "specialty")


def brand_vs_generic_rowmean(claims: DataFrame) -> DataFrame:
    """Compute the row-mean variant of ``brand_vs_generic``, with brands sorted first."""
    classified = claims.withColumn("drug_type", drug_type(ignore_white_space=True))
    return _round_to_cents(
        _aggregate_row_mean(
            classified, _DRUG_TYPE_KEYS, _count_distinct_drugs()
        ).orderBy(*_DRUG_TYPE_KEYS)
    )


def high_cost_outliers_rowmean(
    claims: DataFrame, above: float = HIGH_COST_PER_CLAIM
) -> DataFrame:
    """Compute the row-mean variant of ``high_cost_outliers``, which excludes drugs with a null brand."""
    outliers = _aggregate_row_mean(filter_high_cost(claims, above), _OUTLIER_KEYS)
    return _with_raw_column_names(
        _round_to_cents(sort_report(outliers, "avg_cost_per_claim", _OUTLIER_KEYS)),
        _OUTLIER_KEYS,
    )


def drug_spend(
    claims: DataFrame, high_cost_threshold: float = HIGH_COST_PER_CLAIM
) -> DataFrame:
    """Compute unrounded totals by drug and drug type. Only additive aggregates are used, so ``claims`` may be a stream."""
    costed = filter_costed_claims(claims).withColumn("drug_type", drug_type())
    return costed.groupBy(*_DRUG_KEYS).agg(
        F.count("*").alias("row_count"),
        F.sum("total_claims").alias("total_claims"),
        money_sum("total_drug_cost").alias("total_spend"),
        (money_sum("total_drug_cost") / F.sum("total_claims")).alias(
            "avg_cost_per_claim"
        ),
        F.count_if(cost_per_claim() > high_cost_threshold).alias("high_cost_rows"),
    )


WEIGHTED_REPORTS = {
    "top_drugs_by_cost": top_drugs_by_cost,
    "state_summary": state_summary,
    "specialty_analysis": specialty_analysis,
    "brand_vs_generic": brand_vs_generic,
    "high_cost_outliers": high_cost_outliers,
}

ROW_MEAN_REPORTS = {
    "top_drugs_by_cost": top_drugs_by_cost_rowmean,
    "state_summary": state_summary_costed,
    "specialty_analysis": specialty_analysis_rowmean,
    "brand_vs_generic": brand_vs_generic_rowmean,
    "high_cost_outliers": high_cost_outliers_rowmean,
}
