"""Segmentation tests that recompute every metric from the returned rows with NumPy and pandas."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rxledger.operators import segments
from rxledger.operators.clustering import (
    BRAND_PREFERRERS,
    HIGH_VALUE,
    LOW_ENGAGEMENT,
    SPECIALTY_HIGH_COST,
    name_clusters,
)
from rxledger.operators.cohorts import NAME_COLUMNS
from rxledger.operators.scaling import PROFILE_FEATURES, SCALED_FEATURES, fit_pca
from rxledger.runtime import get_shared_folder, records_to_dataframe
from rxledger.schema import PROFILE_TYPES, to_ddl
from rxledger.sources.model_store import ModelNotFoundError, load_segmentation
from tests.compare import assert_same_rows, index_by, rows

FEATURES = list(PROFILE_FEATURES)
SCALED = list(SCALED_FEATURES)
QUERIES = [
    "kmeans_segments",
    "prescriber_profiles",
    "standardize_profiles",
    "run_segmentation_study",
    "select_segment_count",
    "segment_prescribers",
    "sampled_silhouette",
    "pca_projection",
    "pca_loadings",
    "segment_profiles",
    "segment_mix_by_cohort",
    "search_prescribers",
    "search_stored_segments",
    "assign_segments_by_year",
    "segment_transitions",
    "cluster_separation",
]


def table(records) -> pd.DataFrame:
    return (
        pd.DataFrame(records)
        .set_index("prescriber_npi", verify_integrity=True)
        .sort_index()
    )


@pytest.fixture(scope="module")
def segmented(results) -> pd.DataFrame:
    results.start(QUERIES)
    clusters = table(results["kmeans_segments"])
    profiles = table(results["prescriber_profiles"])
    assert clusters["total_spend"].equals(profiles["total_spend"])
    return profiles.join(
        [table(results["standardize_profiles"]), clusters[["cluster", "segment"]]]
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - point, axis=1) for point in left])


def within_ss(points: pd.DataFrame, labels) -> float:
    return float(((points - points.groupby(labels).transform("mean")) ** 2).sum().sum())


def reference_silhouette_scores(
    points: np.ndarray, labels: np.ndarray, power: int = 1
) -> list[float]:
    scores = []
    for label, distances in zip(labels, pairwise_distances(points, points) ** power):
        peer_count = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(peer_count, 1)
        nearest_dist = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (nearest_dist - intra_dist) / max(intra_dist, nearest_dist)
            if peer_count
            else 0.0
        )
    return scores


def assert_valid_clusters(prescribers: pd.DataFrame, k: int) -> None:
    points = prescribers[SCALED]
    labels = prescribers["cluster"]
    means = prescribers.groupby("cluster")[FEATURES + SCALED].mean()
    assert (
        list(means.index) == list(range(k))
        and means["total_spend"].is_monotonic_decreasing
    )
    assert (
        pairwise_distances(points.to_numpy(), means[SCALED].to_numpy()).argmin(axis=1)
        == labels
    ).mean() >= 0.98
    spend_quantiles = pd.qcut(
        prescribers["total_spend"].rank(method="first"), k, labels=False
    )
    assert within_ss(points, labels) <= within_ss(points, spend_quantiles)
    mean_brand_ratio = prescribers["brand_ratio"].mean()
    names = name_clusters(
        list(means["avg_cost_per_claim"]), list(means["brand_ratio"]), mean_brand_ratio
    )
    assert list(prescribers["segment"]) == [names[label] for label in labels]


def test_clusters_are_named_by_spend_then_cost_per_claim_then_brand_ratio():
    names = name_clusters([9, 1, 5, 5, 1], [0, 0.3, 0, 0.2, 1], typical=0.3)
    assert names == [
        HIGH_VALUE,
        BRAND_PREFERRERS,
        SPECIALTY_HIGH_COST,
        LOW_ENGAGEMENT,
        LOW_ENGAGEMENT,
    ]
    assert name_clusters([1, 2, 3], [1, 1, 1], typical=0) == [
        HIGH_VALUE,
        LOW_ENGAGEMENT,
        SPECIALTY_HIGH_COST,
    ]
    assert name_clusters([1], [1], typical=0) == [HIGH_VALUE]


def test_kmeans_produces_five_valid_clusters(segmented):
    assert_valid_clusters(segmented, 5)


def test_sampled_silhouette_matches_brute_force(results, segmented):
    sample = table(results["sampled_silhouette"])
    assert sample["cluster"].equals(segmented["cluster"])
    expected = reference_silhouette_scores(
        segmented[SCALED].to_numpy(), segmented["cluster"].to_numpy()
    )
    assert list(sample["silhouette"]) == pytest.approx(expected, abs=1e-9)
    assert list(set(sample["mean_silhouette"])) == [pytest.approx(np.mean(expected))]


def test_cluster_separation_matches_brute_force_squared_euclidean_silhouette(
    results, segmented
):
    scores = reference_silhouette_scores(
        segmented[SCALED].to_numpy(), segmented["cluster"].to_numpy(), power=2
    )
    clusters = segmented.assign(score=scores, misfit=np.less(scores, 0)).groupby(
        ["cluster", "segment"], as_index=False
    )
    expected = clusters.agg(
        prescriber_count=("score", "size"),
        mean_silhouette=("score", "mean"),
        misfit_count=("misfit", "sum"),
    )
    assert_same_rows(results["cluster_separation"], expected.to_dict("records"))


def test_best_k_maximizes_silhouette_and_candidates_match_other_queries(
    results, segmented
):
    candidates = index_by("k", results["select_segment_count"])
    assert [
        (k, len(row["cluster_sizes"]), sum(row["cluster_sizes"]))
        for k, row in candidates.items()
    ] == [(k, k, len(segmented)) for k in range(3, 8)]
    [best] = [row for row in candidates.values() if row["is_best"]]
    assert best["silhouette"] == max(row["silhouette"] for row in candidates.values())
    assert candidates[5]["cluster_sizes"] == list(segmented.groupby("cluster").size())
    assert candidates[5]["within_ss"] == pytest.approx(
        within_ss(segmented[SCALED], segmented["cluster"])
    )
    assert candidates[5]["silhouette"] == pytest.approx(
        results["sampled_silhouette"][0]["mean_silhouette"]
    )

    prescribers = table(results["segment_prescribers"]).join(segmented[SCALED])
    assert (
        set(prescribers["k"]) == {best["k"]}
        and list(prescribers.groupby("cluster").size()) == best["cluster_sizes"]
    )
    assert_valid_clusters(prescribers, best["k"])
    assert_same_rows(results["segment_prescribers"], results["prescriber_profiles"])
    assert_same_rows(results["segment_prescribers"], results["pca_projection"])


def test_pca_components_match_svd(results, segmented):
    _, sigma, components = np.linalg.svd(
        segmented[SCALED].to_numpy(), full_matrices=False
    )
    components = np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in components[:2]]
    )
    loadings = pd.DataFrame(results["pca_loadings"])
    assert np.allclose(
        loadings.pivot(index="component", columns="feature", values="loading")[
            FEATURES
        ],
        components,
    )
    assert np.allclose(
        loadings["explained_variance_ratio"],
        np.repeat(sigma[:2] ** 2 / (sigma**2).sum(), 6),
    )
    assert np.allclose(
        table(results["pca_projection"]), segmented[SCALED] @ components.T
    )


def test_segment_profiles(results, segmented):
    groups = segmented.groupby("segment")
    expected = groups[FEATURES].mean().add_prefix("mean_")
    expected["prescriber_count"], expected["total_spend"] = (
        groups.size(),
        groups["total_spend"].sum(),
    )
    expected["priority_rank"] = (
        expected["mean_total_spend"].rank(ascending=False).astype(int)
    )
    assert_same_rows(
        results["segment_profiles"], expected.reset_index().to_dict("records")
    )


def test_segment_mix(results, segmented):
    expected = [
        {
            "cohort_type": cohort_type,
            "cohort": None if pd.isna(cohort_name) else cohort_name,
            "segment": segment,
            "prescriber_count": len(members),
            "total_spend": float(members["total_spend"].sum()),
            "cohort_prescribers": len(cohort),
            "cohort_spend": float(cohort["total_spend"].sum()),
            "prescriber_share": len(members) / len(cohort),
        }
        for cohort_type in ("state", "specialty")
        for cohort_name, cohort in segmented.groupby(
            f"prescriber_{cohort_type}", dropna=False
        )
        for segment, members in cohort.groupby("segment")
    ]
    assert_same_rows(results["segment_mix_by_cohort"], expected)


def test_search_ranks_matches_by_spend(results, segmented):
    curated = pd.DataFrame(results["curate_claims"])
    joined = segmented.join(
        [
            curated.dropna(subset=col).groupby("prescriber_npi")[col].min()
            for col in NAME_COLUMNS
        ]
    )
    has_text = joined[list(NAME_COLUMNS)].map(
        lambda name: isinstance(name, str) and "an" in name.lower()
    )
    matches = joined[
        has_text.any(axis=1) & joined["prescriber_state"].isin(["EX", "YK", "EC"])
    ]
    top_matches = matches.sort_values(
        "total_spend", ascending=False, kind="stable"
    ).head(100)
    expected = top_matches[["segment", "total_spend"]].assign(
        result_rank=range(1, len(top_matches) + 1)
    )
    assert len(expected) > 10
    assert_same_rows(
        results["search_prescribers"], expected.reset_index().to_dict("records")
    )


def test_search_matches_text_literally_and_combines_filters(spark):
    # The names are synthetic test data.
    records = [
        ("1", "50%", None, "A"),
        ("2", "Émile", "X", "A"),
        ("3", "Emile", None, "A"),
        ("4", None, "ÉMILE", "B"),
    ]
    columns = dict.fromkeys(["prescriber_npi", *NAME_COLUMNS, "segment"], "string")
    df = records_to_dataframe(
        spark,
        [dict(zip(columns, record)) for record in records],
        to_ddl(PROFILE_TYPES | columns),
    )

    def search_npis(text, **options):
        return [
            row.prescriber_npi
            for row in segments.search_prescribers(df, text, **options).collect()
        ]

    assert (search_npis("%"), search_npis("émi")) == (["1"], ["2", "4"])
    assert (search_npis("émi", segments=["B"]), search_npis("", n=2)) == (
        ["4"],
        ["1", "2"],
    )


def test_segment_transitions_match_yearly_assignments(results, segmented):
    assignments = results["assign_segments_by_year"]
    transition_counts = Counter(
        (row["data_year"], row["segment"], row["previous_segment"])
        for row in assignments
    )
    segment_sizes = Counter((row["data_year"], row["segment"]) for row in assignments)
    actual = {
        (row["data_year"], row["segment"], row["previous_segment"]): (
            row["prescriber_count"],
            row["segment_share"],
        )
        for row in results["segment_transitions"]
    }
    assert actual == {
        key: (count, count / segment_sizes[key[:2]])
        for key, count in transition_counts.items()
    }


def test_study_summary_and_exports_match_individual_queries(spark, results, segmented):
    [summary] = results["run_segmentation_study"]
    [best] = [row for row in results["select_segment_count"] if row["is_best"]]
    prescribers = table(results["segment_prescribers"])
    top_specialty = max(results["specialty_cohort"], key=lambda row: row["total_spend"])
    top_state = max(results["state_cohort"], key=lambda row: row["total_spend"])
    assert summary == pytest.approx(
        {
            "prescriber_count": len(segmented),
            "total_spend": segmented["total_spend"].sum(),
            "best_k": best["k"],
            "silhouette": best["silhouette"],
            "high_value_avg_spend": prescribers["total_spend"][
                prescribers["segment"] == HIGH_VALUE
            ].mean(),
            "top_20pct_share": results["top_prescriber_share"][0]["spend_share"],
            "drug_count": len(results["drug_spend_pareto"]),
            "drugs_to_80pct": sum(
                row["in_core"] for row in results["drug_spend_pareto"]
            ),
            "top_specialty": top_specialty["prescriber_specialty"],
            "top_specialty_spend": top_specialty["total_spend"],
            "top_state": top_state["prescriber_state"],
            "top_state_share": top_state["spend_share"],
        }
    )

    [summary_path] = Path(get_shared_folder(spark).removeprefix("file:")).glob(
        "study-*/analysis_summary.json"
    )
    assert json.loads(summary_path.read_text()) == summary
    export_queries = {
        "prescribers_segmented": "segment_prescribers",
        "specialty_cohort": "specialty_cohort",
        "state_cohort": "state_cohort",
        "drug_concentration": "drug_prescriber_concentration",
    }
    for name, query in export_queries.items():
        exported = pd.concat(
            map(pd.read_csv, (summary_path.parent / name).glob("*.csv"))
        )
        assert len(exported) == len(results[query]) and set(results[query][0]) <= set(
            exported
        )


def make_profiles_df(spark, points):
    records = [
        {"prescriber_npi": str(i), **dict(zip(FEATURES, point))}
        for i, point in enumerate(points)
    ]
    return records_to_dataframe(
        spark, records, to_ddl(PROFILE_TYPES | {"unique_drugs": "double"})
    )


def test_recovers_synthetic_clusters_and_computes_silhouette_within_sample(spark):
    true_labels = np.arange(500) % 5
    points = (
        np.random.default_rng(4).normal(0, 1, (500, 6)) + 30 * np.eye(6)[true_labels]
    )
    points[:, 5] = 0.1
    segmented_df, segmentation = segments.fit_segmentation(
        make_profiles_df(spark, points.tolist())
    )
    prescribers = table(rows(segmented_df))
    assert (
        segmentation.clustering.sizes == [100] * 5
        and not prescribers["z_spend_per_drug"].any()
    )
    assert (
        len(
            set(zip(prescribers["cluster"], true_labels[prescribers.index.astype(int)]))
        )
        == 5
    )

    sample = table(
        rows(
            segments.sampled_silhouette(
                segmented_df, segmentation.clustering, sample_size=60
            )
        )
    )
    expected = reference_silhouette_scores(
        prescribers.loc[sample.index, SCALED].to_numpy(), sample["cluster"].to_numpy()
    )
    assert len(sample) == 60 and list(sample["silhouette"]) == pytest.approx(expected)


def test_identical_profiles_form_one_cluster_with_zero_silhouette_and_variance(spark):
    df, segmentation = segments.fit_segmentation(
        make_profiles_df(spark, [[0.1] * 5 + [None]] * 3)
    )
    assert segmentation.clustering.names == [HIGH_VALUE]
    assert [
        row["silhouette"]
        for row in rows(segments.sampled_silhouette(df, segmentation.clustering))
    ] == [0, 0, 0]
    assert fit_pca(df).variance_ratios == [None, None]


def test_no_empty_clusters_when_outliers_differ_by_orders_of_magnitude(spark):
    spends = [1.0] * 200 + [1e3, 1e5, 1e7, 1e9]
    _, segmentation = segments.fit_segmentation(
        make_profiles_df(spark, [[spend, 1, 1, 1, 0, 1] for spend in spends])
    )
    assert segmentation.clustering.sizes == [1, 1, 1, 1, 200]


def test_loading_missing_segmentation_raises_model_not_found(spark, tmp_path):
    with pytest.raises(ModelNotFoundError):
        load_segmentation(spark, str(tmp_path / "segmentation.json"))


def test_stored_segment_search_ranks_match_pandas_reference(results):
    stored = table(results["search_stored_segments"])
    fitted = table(results["segment_prescribers"])
    common_columns = [
        "prescriber_state",
        "prescriber_specialty",
        "total_spend",
        "cluster",
        "segment",
    ]
    assert stored[common_columns].equals(fitted[common_columns])

    def contains_text(text: str) -> pd.Series:
        fields = stored.assign(npi=stored.index)[[*NAME_COLUMNS, "npi"]].fillna("")
        return fields.map(lambda field: text in field.lower()).any(axis=1)

    is_target = stored["segment"].isin([HIGH_VALUE, SPECIALTY_HIGH_COST])
    searches = {
        "name_rank": (contains_text("o'"), 100),
        "specialty_rank": (
            contains_text("7") & (stored["prescriber_specialty"] == "Krunnosology"),
            None,
        ),
        "target_rank": (
            is_target & stored["prescriber_state"].isin(["EX", "YK", "EC"]),
            None,
        ),
    }
    for column, (mask, limit) in searches.items():
        top_npis = (
            stored[mask]
            .sort_values("total_spend", ascending=False, kind="stable")
            .index[:limit]
        )
        assert len(top_npis) and stored[column].dropna().to_dict() == {
            npi: rank for rank, npi in enumerate(top_npis, 1)
        }
