"""Segmentation and cohort study that produces four tables, a reusable segmentation model and summary metrics."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators.clustering import HIGH_VALUE
from rxledger.operators.cohorts import (
    COHORT_INPUT_COLUMNS,
    prescriber_profiles,
    specialty_cohort,
    state_cohort,
)
from rxledger.operators.concentration import (
    drug_prescriber_concentration,
    spend_pareto,
    top_fraction_share_from_totals,
)
from rxledger.operators.ranking import top_k
from rxledger.operators.scaling import SCALED_FEATURES, fit_pca
from rxledger.operators.segments import (
    CANDIDATE_KS,
    ClusteringCandidate,
    Segmentation,
    compare_cluster_counts,
    search_prescribers,
    standardize,
)
from rxledger.runtime import materialize, run_concurrently
from rxledger.sources import files
from rxledger.sources.catalog import PartitionedTable
from rxledger.sources.lake import Lake
from rxledger.sources.model_store import save_segmentation
from rxledger.sources.report_csv import write_report

SUMMARY_SCHEMA = (
    "prescriber_count bigint, total_spend double, best_k int, silhouette double, high_value_avg_spend double, "
    "top_20pct_share double, drug_count bigint, drugs_to_80pct bigint, top_specialty string, "
    "top_specialty_spend double, top_state string, top_state_share double"
)


def _fit_best_segmentation(
    profiles: DataFrame, ks: Sequence[int]
) -> tuple[DataFrame, Segmentation, ClusteringCandidate]:
    scaled, scaler = standardize(profiles)
    (best, *_), pca = run_concurrently(
        scaled.sparkSession,
        lambda: compare_cluster_counts(scaled, scaler.prescribers, ks),
        lambda: fit_pca(scaled),
    )
    clustered = best.clustering.apply(scaled.withColumn("k", F.lit(best.clustering.k)))
    return (
        pca.apply(clustered).drop(*SCALED_FEATURES),
        Segmentation(scaler, best.clustering),
        best,
    )


def segment_prescribers(
    curated: DataFrame, output_dir: str, ks: Sequence[int] = CANDIDATE_KS
) -> tuple[DataFrame, ClusteringCandidate]:
    """Build and scale prescriber profiles, cluster them with the best k in ``ks``, label the segments and apply PCA.

    Writes ``prescribers_segmented`` and ``segmentation.json``. Returns the table and the best candidate.
    """
    segmented, segmentation, best = _fit_best_segmentation(
        prescriber_profiles(curated), ks
    )
    write_report(segmented, f"{output_dir}/prescribers_segmented")
    save_segmentation(
        curated.sparkSession, segmentation, f"{output_dir}/segmentation.json"
    )
    return segmented, best


def write_segments(
    curated: DataFrame, lake: Lake, year: int, ks: Sequence[int] = CANDIDATE_KS
) -> int:
    """Overwrite a year's table of prescriber names, profiles and segments, and return its row count."""
    segmented, *_ = _fit_best_segmentation(
        prescriber_profiles(curated, with_names=True), ks
    )
    return lake.segments(year).overwrite(segmented)


def search_segments(
    table: PartitionedTable,
    text: str | None = None,
    n: int | None = None,
    segments: Collection[str] | None = None,
    states: Collection[str] | None = None,
    specialties: Collection[str] | None = None,
) -> DataFrame:
    """Run ``search_prescribers`` on a ``write_segments`` table. Prunes partitions by state and reads no claims."""
    return search_prescribers(table.open(), text, n, segments, states, specialties)


def _get_top_cohort(cohorts: DataFrame, key: str, metric: str) -> tuple:
    non_null_cohorts = cohorts.filter(F.col(key).isNotNull())
    return top_k(non_null_cohorts, "total_spend", [key], 1).select(
        key, metric
    ).first() or (None, None)


def run_study(
    curated: DataFrame, output_dir: str, ks: Sequence[int] = CANDIDATE_KS
) -> dict:
    """Write the study's tables and ``analysis_summary.json`` to ``folder``, and return that summary.

    The claims are narrowed and materialized once; the study's independent parts then run side by side.
    """
    claims = materialize(curated.select(*COHORT_INPUT_COLUMNS))

    def analyze_segments() -> dict:
        segmented, best = segment_prescribers(claims, output_dir, ks)
        [high_value_avg_spend] = (
            segmented.filter(F.col("segment") == HIGH_VALUE)
            .agg(F.avg("total_spend"))
            .first()
        )
        stats = top_fraction_share_from_totals(
            segmented.select(F.rint(F.col("total_spend") * 100).alias("cents"))
        ).first()
        return {
            "prescriber_count": stats.prescriber_count,
            "total_spend": stats.total_spend,
            "top_20pct_share": stats.spend_share,
            "best_k": best.clustering.k,
            "silhouette": best.silhouette,
            "high_value_avg_spend": high_value_avg_spend,
        }

    def analyze_drugs() -> dict:
        concentration = drug_prescriber_concentration(claims).drop("total_spend")
        ranked_drugs = (
            spend_pareto(claims, "generic_name")
            .join(concentration, "generic_name")
            .orderBy("spend_rank")
        )
        report = write_report(ranked_drugs, f"{output_dir}/drug_concentration")
        drug_count, core_drug_count = report.agg(
            F.count("*"), F.count_if("in_core")
        ).first()
        return {"drug_count": drug_count, "drugs_to_80pct": core_drug_count}

    def analyze_specialties() -> dict:
        report = write_report(
            specialty_cohort(claims), f"{output_dir}/specialty_cohort"
        )
        specialty, total_spend = _get_top_cohort(
            report, "prescriber_specialty", "total_spend"
        )
        return {"top_specialty": specialty, "top_specialty_spend": total_spend}

    def analyze_states() -> dict:
        report = write_report(state_cohort(claims), f"{output_dir}/state_cohort")
        state, spend_share = _get_top_cohort(report, "prescriber_state", "spend_share")
        return {"top_state": state, "top_state_share": spend_share}

    results = run_concurrently(
        claims.sparkSession,
        analyze_segments,
        analyze_drugs,
        analyze_specialties,
        analyze_states,
    )
    summary = {name: value for result in results for name, value in result.items()}
    files.write_json(
        claims.sparkSession, f"{output_dir}/analysis_summary.json", summary
    )
    return summary
