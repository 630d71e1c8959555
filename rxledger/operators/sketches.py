"""Approximate aggregates from mergeable sketches, for when exact distinct counts or ranks are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.claims import cost_per_claim
from rxledger.functions.generators import explode_dimensions
from rxledger.functions.money import money_sum, spend
from rxledger.operators.curation import filter_costed_claims
from rxledger.operators.ranking import global_aggregate
from rxledger.runtime import coalesce_for_sketches, materialize

# The relative standard error of a HyperLogLog++ count. Its registers have a fixed size, so Spark can use
# hash aggregation; a variable-sized sketch would force sort-based aggregation.
DISTINCT_COUNT_ERROR = 0.015
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000


def approx_prescriber_counts(claims: DataFrame) -> DataFrame:
    """Estimate distinct prescribers per drug, state and specialty, and overall, with exact row counts and spend."""
    costed = coalesce_for_sketches(filter_costed_claims(claims))
    measures = [
        F.count("*").alias("row_count"),
        money_sum("total_drug_cost").alias("total_spend"),
        F.approx_count_distinct("prescriber_npi", DISTINCT_COUNT_ERROR).alias(
            "approx_prescribers"
        ),
    ]
    dimensions = {
        "drug": "generic_name",
        "state": "prescriber_state",
        "specialty": "prescriber_specialty",
    }
    by_category = (
        costed.select(
            "prescriber_npi", "total_drug_cost", explode_dimensions(dimensions)
        )
        .filter(F.col("category").isNotNull())
        .groupBy("dimension", "category")
        .agg(*measures)
    )
    grand_total = costed.agg(
        F.lit("all").alias("dimension"), F.lit("all").alias("category"), *measures
    )
    return by_category.unionByName(grand_total)


def approx_cost_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate the median, 90th percentile and outlier cutoff of cost per claim, per drug and overall."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p995": 0.995}
    costed = coalesce_for_sketches(filter_costed_claims(claims))
    estimates = F.percentile_approx(
        cost_per_claim(), list(quantiles.values()), QUANTILE_ACCURACY
    )
    measures = [
        F.count("*").alias("row_count"),
        *(estimates[i].alias(q) for i, q in enumerate(quantiles)),
    ]
    with_drug_name = costed.filter(F.col("generic_name").isNotNull())
    by_drug = with_drug_name.groupBy(F.lit("drug").alias("scope"), "generic_name").agg(
        *measures
    )
    return by_drug.unionByName(
        costed.agg(F.lit("all").alias("scope"), *measures), allowMissingColumns=True
    )


def approx_spend_deciles(curated: DataFrame) -> DataFrame:
    """Assign each prescriber a spend decile (1 is the highest) using nine estimated cut points."""
    prescribers = materialize(
        curated.groupBy("prescriber_npi").agg(spend().alias("total_spend"))
    )
    quantiles = [i / 10 for i in range(1, 10)]
    cuts = global_aggregate(
        coalesce_for_sketches(prescribers),
        F.percentile_approx("total_spend", quantiles, QUANTILE_ACCURACY),
    )
    at_or_below = [
        (F.col("total_spend") <= F.col("cuts")[index]).cast("int")
        for index in range(len(quantiles))
    ]
    deciles = prescribers.withColumn("cuts", cuts).withColumn(
        "decile", sum(at_or_below, F.lit(1))
    )
    return deciles.drop("cuts").withColumn("is_top_fifth", F.col("decile") <= 2)
