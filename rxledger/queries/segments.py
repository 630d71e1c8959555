"""Queries that segment prescribers by prescribing behaviour."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import segments, silhouette
from rxledger.operators.cohorts import NAME_COLUMNS, prescriber_profiles
from rxledger.operators.scaling import SCALED_FEATURES, fit_pca
from rxledger.plans import study
from rxledger.queries.inputs import (
    CLAIMS_YEAR,
    build_curated_claims,
    build_curated_years,
)
from rxledger.runtime import new_folder, records_to_dataframe
from rxledger.sources.lake import Lake
from rxledger.sources.model_store import load_segmentation, save_segmentation

TARGET_STATES = ("EX", "YK", "EC")
# A name search, a search within one specialty, and the high-value target list.
SAVED_SEARCHES = {
    "name_rank": {"text": "o'", "n": 100},
    "specialty_rank": {"text": "7", "specialties": ["Krunnosology"]},
    "target_rank": {
        "segments": ["High Value Writers", "Specialty High Cost"],
        "states": TARGET_STATES,
    },
}


def _build_profiles(
    spark: SparkSession, tables_dir: str, with_names: bool = False
) -> DataFrame:
    return prescriber_profiles(
        build_curated_claims(spark, tables_dir), with_names=with_names
    )


def standardize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the z-scores of each prescriber's six profile features."""
    scaled_df, _ = segments.standardize(_build_profiles(spark, tables_dir))
    return scaled_df.select("prescriber_npi", *SCALED_FEATURES)


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each prescriber onto the first two principal components for a scatter plot."""
    scaled_df, _ = segments.standardize(_build_profiles(spark, tables_dir))
    return fit_pca(scaled_df).apply(scaled_df).select("prescriber_npi", "pc1", "pc2")


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the first two principal components."""
    scaled_df, _ = segments.standardize(_build_profiles(spark, tables_dir))
    return fit_pca(scaled_df).loadings(spark)


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each prescriber to one of five k-means clusters and label it with its segment name."""
    segmented_df, _ = segments.fit_segmentation(_build_profiles(spark, tables_dir))
    return segmented_df.select("prescriber_npi", "total_spend", "cluster", "segment")


def sampled_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute silhouette scores for a random sample of 10,000 prescribers."""
    segmented_df, segmentation = segments.fit_segmentation(
        _build_profiles(spark, tables_dir)
    )
    return segments.sampled_silhouette(segmented_df, segmentation.clustering)


def cluster_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the separation of each of the five clusters on all prescribers, as a sample can miss a small cluster."""
    segmented_df, segmentation = segments.fit_segmentation(
        _build_profiles(spark, tables_dir)
    )
    return silhouette.cluster_separation(segmented_df, segmentation.clustering)


def select_segment_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare clusterings for k = 3 to 7 and flag the one with the best silhouette score."""
    scaled_df, scaler = segments.standardize(_build_profiles(spark, tables_dir))
    candidates = segments.compare_cluster_counts(scaled_df, scaler.prescribers)
    records = [
        {
            "k": candidate.clustering.k,
            "prescriber_count": scaler.prescribers,
            "sample_size": candidate.sample_size,
            "cluster_sizes": candidate.clustering.sizes,
            "within_ss": candidate.clustering.within_ss,
            "silhouette": candidate.silhouette,
            "is_best": candidate is candidates[0],
        }
        for candidate in sorted(candidates, key=lambda c: c.clustering.k)
    ]
    schema = (
        "k int, prescriber_count bigint, sample_size bigint, cluster_sizes array<bigint>, within_ss double, "
        "silhouette double, is_best boolean"
    )
    return records_to_dataframe(spark, records, schema)


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each segment's typical prescriber profile and engagement priority."""
    segmented_df, _ = segments.fit_segmentation(_build_profiles(spark, tables_dir))
    return segments.segment_profiles(segmented_df)


def segment_mix_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each segment's prescribers by state and specialty."""
    segmented_df, _ = segments.fit_segmentation(_build_profiles(spark, tables_dir))
    return segments.segment_mix_by_cohort(segmented_df)


def search_prescribers(
    spark: SparkSession,
    tables_dir: str,
    text: str = "AN",
    n: int = 100,
    segment_names: Collection[str] | None = None,
    states: Collection[str] | None = TARGET_STATES,
    specialties: Collection[str] | None = None,
) -> DataFrame:
    """Search prescribers by a substring of their name or NPI. Filters set to None are not applied."""
    segmented_df, _ = segments.fit_segmentation(
        _build_profiles(spark, tables_dir, with_names=True)
    )
    return segments.search_prescribers(
        segmented_df, text, n, segment_names, states, specialties
    )


def search_stored_segments(
    spark: SparkSession,
    tables_dir: str,
    searches: Mapping[str, Mapping] = SAVED_SEARCHES,
) -> DataFrame:
    """Write the segments table once and return it with one rank column per search."""
    lake = Lake.scratch(spark)
    study.write_segments(build_curated_claims(spark, tables_dir), lake, CLAIMS_YEAR)
    table = lake.segments(CLAIMS_YEAR)
    npi = "prescriber_npi"
    columns = [
        npi,
        *NAME_COLUMNS,
        "prescriber_state",
        "prescriber_specialty",
        "total_spend",
        "cluster",
        "segment",
    ]
    result_df = table.read().select(columns)
    for rank_column, search_params in searches.items():
        ranks_df = (
            study.search_segments(table, **search_params)
            .select(npi, "result_rank")
            .toDF(npi, rank_column)
        )
        result_df = result_df.join(ranks_df, npi, "left")
    return result_df


def assign_segments_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and reload the current segmentation model, then apply it to prescribers from earlier years."""
    path = f"{new_folder(spark, 'segmentation')}/segmentation.json"
    _, segmentation = segments.fit_segmentation(_build_profiles(spark, tables_dir))
    save_segmentation(spark, segmentation, path)
    yearly_profiles_df = prescriber_profiles(
        build_curated_years(spark, tables_dir), by=["data_year"]
    )
    return segments.assign_segments_by_year(
        yearly_profiles_df, load_segmentation(spark, path)
    )


def segment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the prescriber count and spend for each year-over-year segment transition."""
    return segments.segment_transitions(assign_segments_by_year(spark, tables_dir))


def segment_prescribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment with the best number of clusters, export the result, and return the segmented profiles."""
    segmented_df, _ = study.segment_prescribers(
        build_curated_claims(spark, tables_dir), new_folder(spark, "study")
    )
    return segmented_df


def run_segmentation_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the segment, specialty, state and drug tables, and return a single-row summary."""
    summary = study.run_study(
        build_curated_claims(spark, tables_dir), new_folder(spark, "study")
    )
    return records_to_dataframe(spark, [summary], study.SUMMARY_SCHEMA)
