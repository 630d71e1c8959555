"""Tests for distributed gradient boosting against a brute-force reference that tries every split on the raw values."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle

from rxledger.operators import boosting
from rxledger.operators.boosting import BoostingSettings, fit_ensembles
from rxledger.operators.trees import Block, BoostingState
from rxledger.runtime import records_to_dataframe

SCHEMA = "model int, id bigint, features array<double>, label double"


def make_synthetic_dataset(num_rows: int, seed: int = 0):
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [
            rng.integers(0, 40, num_rows),
            rng.integers(-8, 8, num_rows) / 4,
            np.ones(num_rows),
        ]
    )
    return x, 50 * (x[:, 0] % 13 > 8) + 20 * x[:, 1] * (x[:, 0] > 20) + rng.normal(
        0, 1, num_rows
    )


def make_training_df(spark, *datasets):
    records = [
        {"model": model, "id": row_id, "features": features, "label": label}
        for model, (x, y) in enumerate(datasets)
        for row_id, (features, label) in enumerate(zip(x.tolist(), y.tolist()))
    ]
    return records_to_dataframe(spark, records, SCHEMA)


def predictions(spark, ensemble, x) -> np.ndarray:
    return np.array(
        make_training_df(spark, (x, x[:, 0]))
        .select(ensemble.predict("features"))
        .collect()
    )[:, 0]


def brute_force_tree(x, y, depth: int, gains: np.ndarray) -> np.ndarray:
    def squared_error(mask):
        return y[mask].var() * mask.sum()

    splits = [
        (feature, x[:, feature] <= threshold)
        for feature in range(x.shape[1])
        for threshold in np.unique(x[:, feature])[:-1]
    ]
    fitted = np.full(len(y), y.mean())
    if depth and splits:
        feature, left = min(
            splits, key=lambda split: squared_error(split[1]) + squared_error(~split[1])
        )
        gains[feature] += y.var() * len(y) - squared_error(left) - squared_error(~left)
        for mask in (left, ~left):
            fitted[mask] = brute_force_tree(x[mask], y[mask], depth - 1, gains)
    return fitted


def brute_force_boosting(x, y, settings: BoostingSettings):
    fitted = np.full(len(y), y.mean())
    gains = np.zeros(x.shape[1])
    for _ in range(settings.trees):
        fitted += settings.learning_rate * brute_force_tree(
            x, y - fitted, settings.depth, gains
        )
    return fitted, gains / gains.sum()


@pytest.mark.parametrize("rows_per_task", [400, 150])
def test_models_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", rows_per_task)
    settings = BoostingSettings(trees=5, depth=3, subsample=1.0)
    datasets = make_synthetic_dataset(400), make_synthetic_dataset(150, seed=1)
    ensembles = fit_ensembles(make_training_df(spark, *datasets), "id", settings)
    for model, (x, y) in enumerate(datasets):
        fitted, importances = brute_force_boosting(x, y, settings)
        assert predictions(spark, ensembles[model], x) == pytest.approx(
            fitted, abs=1e-4
        )
        assert ensembles[model].importances == pytest.approx(importances, abs=1e-6)
        assert ensembles[model].importances[2] == 0


def test_small_models_aggregate_histograms_across_tasks_at_each_level(
    spark, monkeypatch
):
    original_histograms = boosting._histograms
    task_counts_per_pass = []

    def record_task_counts(blocks, levels):
        task_counts_per_pass.append(
            blocks.mapPartitions(
                lambda partition: {block[0] for block in partition}
            ).countByValue()
        )
        return original_histograms(blocks, levels)

    monkeypatch.setattr(boosting, "_histograms", record_task_counts)
    fit_ensembles(
        make_training_df(
            spark, make_synthetic_dataset(100), make_synthetic_dataset(60)
        ),
        "id",
        BoostingSettings(trees=2, depth=2),
    )
    assert len(task_counts_per_pass) == 2 * 2
    assert all(
        task_counts[0] > 1 and task_counts[1] > 1
        for task_counts in task_counts_per_pass
    )


def test_model_depends_on_seed_but_not_partitioning_or_cache_eviction(
    spark, monkeypatch
):
    settings = BoostingSettings(trees=4, depth=2)
    training_df = make_training_df(spark, make_synthetic_dataset(500))
    [baseline] = fit_ensembles(training_df, "id", settings).values()
    assert fit_ensembles(training_df, "id", replace(settings, seed=1)) != {0: baseline}

    original_histograms = boosting._histograms
    sampled_counts = []

    def compute_histograms_after_unpersist(blocks, levels):
        totals = original_histograms(blocks.unpersist(blocking=True), levels)
        sampled_counts.append(totals[0].real.sum() / 3)
        return totals

    monkeypatch.setattr(boosting, "_histograms", compute_histograms_after_unpersist)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 80)
    monkeypatch.setattr(boosting, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    assert fit_ensembles(training_df.orderBy("label"), "id", settings) == {0: baseline}
    root_counts = sampled_counts[::2]
    child_counts = sampled_counts[1::2]
    assert len(set(root_counts)) > 1 and root_counts == pytest.approx([400] * 4, abs=36)
    assert all(child <= root / 2 for root, child in zip(root_counts, child_counts))


def test_each_fitted_tree_is_applied_once_per_row(spark, monkeypatch):
    updated_row_count = spark.sparkContext.accumulator(0)
    original_after = Block.after

    def apply_tree_and_count_rows(block, tree):
        updated_row_count.add(len(block.residual))
        return original_after(block, tree)

    monkeypatch.setattr(Block, "after", apply_tree_and_count_rows)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    fit_ensembles(
        make_training_df(spark, make_synthetic_dataset(200)),
        "id",
        BoostingSettings(trees=5, depth=2),
    )
    assert updated_row_count.value == 4 * 200


def test_high_cardinality_features_use_quantile_bins(spark):
    x = np.random.default_rng(5).lognormal(0, 4, (1_000, 1))
    settings = BoostingSettings(trees=1, numerical_bins=10)
    [ensemble] = fit_ensembles(
        make_training_df(spark, (x, np.zeros(1_000))), "id", settings
    ).values()
    assert np.bincount(np.searchsorted(ensemble.edges[0], x[:, 0])) == pytest.approx(
        [100] * 10, abs=1
    )
    assert ensemble.importances == [0] and not predictions(spark, ensemble, x).any()


def test_executor_classes_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['rxledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps((BoostingState, Block)),
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize(
    "wrong",
    [{"trees": 0}, {"subsample": 0}, {"learning_rate": 2}, {"numerical_bins": 1}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        BoostingSettings(**wrong)
