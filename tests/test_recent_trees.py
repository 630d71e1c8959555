"""Tests that storing a block's recent trees per group of rows reduces storage without changing residuals."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from rxledger.functions.draws import random_uniform, random_int
from rxledger.operators import boosting
from rxledger.operators.boosting import BoostingSettings, fit_ensembles
from rxledger.operators.trees import Block, Tree
from tests.test_sorted_blocks import get_leaf_indices

ROWS = 20_000
SHARING = {0: list(range(5))}


@pytest.fixture
def shared_rows(spark):
    features = F.array(
        *(random_int(size, "id", str(size)).cast("double") for size in (200, 150, 100))
    )
    return spark.range(ROWS).withColumns(
        {"part": F.lit(0), "features": features, "label": random_uniform("id", "label")}
    )


@pytest.fixture
def cached(monkeypatch) -> list[RDD]:
    """Record every RDD persisted during the test."""
    original_persist, rdds = RDD.persist, []
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: rdds.append(rdd) or original_persist(rdd, level),
    )
    return rdds


def size_of(rdd: RDD) -> int:
    return rdd.map(lambda element: len(pickle.dumps(element))).sum()


def test_each_additional_tree_caches_under_two_bytes_per_row(shared_rows, cached):
    fit_ensembles(
        shared_rows, "id", BoostingSettings(trees=3, depth=2), sharing=SHARING
    )
    assert len(cached) == 3 and all(0 < size_of(rdd) < 2 * ROWS for rdd in cached[1:])


def test_checkpointing_and_cache_eviction_do_not_change_trees(
    shared_rows, cached, monkeypatch
):
    settings = BoostingSettings(trees=6, depth=2)
    baseline = fit_ensembles(shared_rows, "id", settings, sharing=SHARING)
    original_histograms = boosting._histograms
    assert not any(rdd.is_cached for rdd in cached)

    def compute_histograms_after_eviction(blocks, levels):
        for rdd in cached:
            rdd.unpersist(blocking=True)
        return original_histograms(blocks, levels)

    monkeypatch.setattr(boosting, "_histograms", compute_histograms_after_eviction)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    assert fit_ensembles(shared_rows, "id", settings, sharing=SHARING) == baseline
    assert any(rdd.isCheckpointed() for rdd in cached)


@pytest.mark.parametrize("largest_leaf", [100, 2**31])
def test_residuals_stay_exact_as_trees_split_rows_into_more_groups(largest_leaf):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 50, (3, 2_000), np.uint8)
    expected = rng.integers(-999, 999, (2_000, 2))
    block = Block(
        0, [0, 1], np.zeros(2_000, np.uint32), list(bins), expected.astype(np.int32)
    )
    for iteration in range(1, 61):
        leaves = rng.integers(-largest_leaf, largest_leaf, (2, 4))
        trees = [
            Tree(
                rng.integers(0, 3, 3).tolist(),
                rng.integers(0, 60, 3).tolist(),
                leaf_values,
            )
            for leaf_values in leaves
        ]
        block = block.after(trees) if iteration % 25 else block.after(trees).settled()
        expected -= np.column_stack(
            [tree.leaves[get_leaf_indices(tree, bins)] for tree in trees]
        )
        assert np.array_equal(block.residual, expected)
        assert np.array_equal(
            block.residuals_at(np.arange(0, 2_000, 7), [1, 0]), expected[::7, ::-1].T
        )


def test_cache_size_per_row_does_not_grow_with_model_count(shared_rows, cached):
    for sharing in ({0: [0]}, SHARING):
        fit_ensembles(
            shared_rows, "id", BoostingSettings(trees=1, depth=1), sharing=sharing
        )
    one_model_bytes, five_model_bytes = map(size_of, cached)
    assert one_model_bytes <= five_model_bytes < one_model_bytes + ROWS


def test_switches_to_per_model_residual_columns_at_high_group_count():
    labels = np.arange(40, dtype=np.int32)
    baseline = Block(
        0,
        [0, 1],
        np.zeros(40, np.uint32),
        [labels],
        np.column_stack([labels - 3, labels + 2**30]),
    )
    block, column_counts = baseline.shared(), []
    for threshold in range(12):
        trees = {
            model: Tree([0], [threshold], [model + 1.0, -7.0])
            for model in baseline.models
        }
        block, baseline = block.after(trees).settled(), baseline.after(trees).settled()
        assert np.array_equal(block.residuals_at(labels, [0, 1]), baseline.earlier.T)
        assert baseline.shared() is baseline
        column_counts.append(block.earlier.shape[1])
    assert column_counts == [1] * 9 + [2] * 3
