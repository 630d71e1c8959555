"""Prescriber segmentation: fitting, profiling and searching segments, and applying them to other years."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.generators import explode_dimensions
from rxledger.functions.money import spend, spend_cents
from rxledger.operators.clustering import (
    Clustering,
    fit_clusterings,
    nearest_center,
    squared_distances,
)
from rxledger.operators.cohorts import NAME_COLUMNS, previous_year
from rxledger.operators.ranking import global_aggregate, add_running_totals, top_k
from rxledger.operators.scaling import (
    PROFILE_FEATURES,
    SCALED_FEATURES,
    ScalerModel,
    fit_scaler,
)
from rxledger.operators.silhouette import SAMPLE_SIZE, sampled_silhouettes
from rxledger.runtime import materialize

DEFAULT_K = 5
CANDIDATE_KS = (3, 4, 5, 6, 7)


@dataclass(frozen=True)
class Segmentation:
    """A fitted scaler and clustering that assign profiles to segments without refitting."""

    scaling: ScalerModel
    clustering: Clustering

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the ``cluster`` with the nearest member mean, the ``distance`` to that mean, and the ``segment``."""
        means = self.clustering.means
        assigned = self.scaling.apply(profiles).withColumns(
            {
                "cluster": nearest_center(means),
                "distance": F.sqrt(F.array_min(squared_distances(means))),
            }
        )
        return assigned.withColumn(
            "segment", self.clustering.name_of(F.col("cluster"))
        ).drop(*SCALED_FEATURES)


@dataclass(frozen=True)
class ClusteringCandidate:
    """A clustering with its mean silhouette score on a sample of ``sample_size`` prescribers."""

    clustering: Clustering
    silhouette: float
    sample_size: int


def standardize(profiles: DataFrame) -> tuple[DataFrame, ScalerModel]:
    """Materialize the profiles for repeated passes, and return them with ``z_`` columns and the fitted scaler."""
    materialized = materialize(profiles)
    scaler = fit_scaler(materialized)
    return scaler.apply(materialized), scaler


def fit_segmentation(
    profiles: DataFrame, k: int = DEFAULT_K
) -> tuple[DataFrame, Segmentation]:
    """Return the profiles with ``z_``, ``cluster`` and ``segment`` columns, along with the fitted model."""
    scaled, scaler = standardize(profiles)
    [clustering] = fit_clusterings(scaled, scaler.prescribers, [k])
    return clustering.apply(scaled), Segmentation(scaler, clustering)


def compare_cluster_counts(
    scaled: DataFrame,
    prescriber_count: int,
    ks: Sequence[int] = CANDIDATE_KS,
    sample_size: int = SAMPLE_SIZE,
) -> list[ClusteringCandidate]:
    """Fit a clustering per k and score all on the same sample. Sort best first, breaking ties by smaller k."""
    clusterings = fit_clusterings(scaled, prescriber_count, ks)
    scores = sampled_silhouettes(scaled, clusterings, sample_size)
    sample_count, *means = scores.agg(
        F.count("*"), *(F.avg(F.col("silhouettes")[i]) for i in range(len(ks)))
    ).first()
    candidates = [
        ClusteringCandidate(clustering, mean, sample_count)
        for clustering, mean in zip(clusterings, means)
    ]
    return sorted(
        candidates,
        key=lambda candidate: (-candidate.silhouette, candidate.clustering.k),
    )


def sampled_silhouette(
    segmented: DataFrame, clustering: Clustering, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return per-prescriber and mean silhouette scores for a sample of the rows from ``fit_segmentation``."""
    scores = sampled_silhouettes(segmented, [clustering], sample_size)
    sample = materialize(
        scores.select(
            "prescriber_npi",
            F.col("clusters")[0].alias("cluster"),
            F.col("silhouettes")[0].alias("silhouette"),
        )
    )
    return sample.withColumn(
        "mean_silhouette", global_aggregate(sample, F.avg("silhouette"))
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, spend and feature means, ranked for engagement by spend per prescriber."""
    segments = segmented.groupBy("segment").agg(
        F.count("*").alias("prescriber_count"),
        spend("total_spend").alias("total_spend"),
        *(F.avg(name).alias(f"mean_{name}") for name in PROFILE_FEATURES),
    )
    # There are four segment names, so this unpartitioned window has at most four rows.
    priority_window = Window.orderBy(F.desc("mean_total_spend"), "segment")
    return segments.withColumn("priority_rank", F.row_number().over(priority_window))


def segment_mix_by_cohort(segmented: DataFrame) -> DataFrame:
    """Break down the prescriber count and spend of each state and each specialty by segment."""
    cohorts = explode_dimensions(
        {"state": "prescriber_state", "specialty": "prescriber_specialty"}
    )
    mix = (
        segmented.select("segment", "total_spend", cohorts)
        .groupBy("dimension", "category", "segment")
        .agg(
            F.count("*").alias("prescriber_count"),
            spend_cents("total_spend").alias("cents"),
        )
    )
    cohort_window = Window.partitionBy("dimension", "category")
    cohort_prescribers = F.sum("prescriber_count").over(cohort_window)
    return mix.select(
        F.col("dimension").alias("cohort_type"),
        F.col("category").alias("cohort"),
        "segment",
        "prescriber_count",
        (F.col("cents") / 100).alias("total_spend"),
        cohort_prescribers.alias("cohort_prescribers"),
        (F.sum("cents").over(cohort_window) / 100).alias("cohort_spend"),
        (F.col("prescriber_count") / cohort_prescribers).alias("prescriber_share"),
    )


def search_prescribers(
    segmented: DataFrame,
    text: str | None,
    n: int | None = 100,
    segments: Collection[str] | None = None,
    states: Collection[str] | None = None,
    specialties: Collection[str] | None = None,
) -> DataFrame:
    """Return the top ``n`` prescribers by spend that pass the filters and whose name or NPI contains ``text``.

    Text matching is case-insensitive. Passing None disables the corresponding text search, limit or filter.
    """
    in_last, in_first, in_npi = (
        F.lower(c).contains(F.lower(F.lit(text)))
        for c in (*NAME_COLUMNS, "prescriber_npi")
    )
    matches = (
        segmented if text is None else segmented.filter(in_last | in_first | in_npi)
    )
    filters = {
        "segment": segments,
        "prescriber_state": states,
        "prescriber_specialty": specialties,
    }
    for column, allowed in filters.items():
        if allowed is not None:
            matches = matches.filter(F.col(column).isin(list(allowed)))
    columns = [
        "prescriber_npi",
        *NAME_COLUMNS,
        "prescriber_state",
        "prescriber_specialty",
        "segment",
        "total_spend",
    ]
    if n is None:
        ranked = add_running_totals(
            matches.select(columns), "total_spend", "prescriber_npi"
        )
        return ranked.select(*columns, F.col("rank").alias("result_rank"))
    top_matches = top_k(matches.select(columns), "total_spend", ["prescriber_npi"], n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_spend"), "prescriber_npi"))
    return top_matches.withColumn("result_rank", rank.cast("bigint"))


def assign_segments_by_year(
    yearly_profiles: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Return each prescriber's current and previous-year segment per ``data_year``, using a fixed segmentation."""
    assigned = segmentation.assign(yearly_profiles)
    prev_segment = previous_year("segment", "prescriber_npi").alias("previous_segment")
    return assigned.select(
        "data_year",
        "prescriber_npi",
        "total_spend",
        "cluster",
        "distance",
        "segment",
        prev_segment,
    )


def segment_transitions(assigned: DataFrame) -> DataFrame:
    """Aggregate year-over-year segment transitions. A null ``previous_segment`` indicates new prescribers."""
    transitions = assigned.groupBy("data_year", "segment", "previous_segment").agg(
        F.count("*").alias("prescriber_count"),
        spend("total_spend").alias("total_spend"),
    )
    segment_size = F.sum("prescriber_count").over(
        Window.partitionBy("data_year", "segment")
    )
    return transitions.withColumn(
        "segment_share", F.col("prescriber_count") / segment_size
    )
