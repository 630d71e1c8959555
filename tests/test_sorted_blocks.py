"""Training rows are sorted so that most splits route a whole block to one child. Histograms must not change."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.functions.draws import random_int
from rxledger.operators import boosting, trees
from rxledger.operators.trees import NO_SPLIT, Block, LevelTask, Subsample, Tree

WIDTHS = (3, 40, 9)
TREES = {
    "one": Tree((1, 0, 2), (19, 0, 4), (1.0, 2.0, 3.0, 4.0)),
    "alike": Tree((1, 0, 2), (19, 0, 4), (5.0, 6.0, 7.0, 8.0)),
    "other": Tree((0, 1, 1), (1, NO_SPLIT, 7), (-1.0, -2.0, -3.0, -4.0)),
}


def get_leaf_indices(tree: Tree, bins: np.ndarray) -> np.ndarray:
    node = np.zeros(bins.shape[1], int)
    for _ in range(2):
        node = (
            2 * node
            + 1
            + (
                np.choose(np.take(tree.features, node), bins)
                > np.take(tree.thresholds, node)
            )
        )
    return node - 3


def test_split_on_leading_sort_feature_divides_at_most_one_block_per_task(
    spark, monkeypatch
):
    original_grow = boosting._grow_across_tasks
    captured_blocks = []

    def capture_blocks(blocks, *args):
        captured_blocks.extend(map(Block._make, blocks.collect()))
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "_grow_across_tasks", capture_blocks)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 100)
    features = F.array(
        *(random_int(size, "id", str(size)).cast("double") for size in (50, 20, 60))
    )
    train_df = spark.range(2_000).withColumns(
        {"model": F.lit(0), "features": features, "label": features[1]}
    )
    boosting.fit_ensembles(train_df, "id", boosting.BoostingSettings(trees=1, depth=1))
    split_blocks = [
        block
        for block in captured_blocks
        if block.bins[1].min() <= 9 < block.bins[1].max()
    ]
    assert sum(len(block.chance) for block in captured_blocks) == 2_000
    assert (
        sum(len(block.chance) for block in split_blocks)
        <= boosting.MIN_TASKS_PER_MODEL * 100
    )


@pytest.mark.parametrize("size", [1, 30, 500, 3_000])
def test_sorted_block_histograms_match_row_by_row_reference(size):
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(0, width, 3_000) for width in WIDTHS], np.uint8)
    random_draws = rng.integers(0, 2**32, 3_000, np.uint32)
    subsample = Subsample(42, 0, 0.8)
    residuals = (
        rng.integers(-99, 99, (3, 3_000), np.int32)
        + 500 * (bins[1] % 7).astype(np.int32)
        + 90 * bins[0]
    )
    unsorted_block = Block(0, list(TREES), random_draws, list(bins), residuals.T)
    blocks = [
        block.after(TREES) for block in trees.iter_sorted_blocks([unsorted_block], size)
    ]
    levels = {
        model: LevelTask(subsample, WIDTHS, b"", tree, ((0,), (0,), (0, 3)))
        for model, tree in TREES.items()
    }
    actual = trees.sum_histograms(blocks, levels)

    for (model, tree), residual in zip(TREES.items(), residuals):
        leaves = get_leaf_indices(tree, bins)
        expected = np.zeros((2, sum(WIDTHS)), complex)
        for row in np.flatnonzero(
            subsample.holds(random_draws) & np.isin(leaves, (0, 3))
        ):
            expected[leaves[row] // 2, bins[:, row] + [0, 3, 43]] += 1 + 1j * (
                residual[row] - tree.leaves[leaves[row]]
            )
        assert np.array_equal(actual[model], expected)


def test_skips_scatter_add_when_row_count_is_close_to_bin_count(monkeypatch):
    bins = np.array([np.arange(40) % width for width in WIDTHS], np.uint8)
    block = Block(
        0,
        ["one"],
        np.zeros(40, np.uint32),
        list(bins),
        np.arange(40, dtype=np.int32)[:, None],
    )
    expected = np.zeros((1, sum(WIDTHS)), complex)
    trees._scatter_rows(
        [(expected, [0], block.residual[:, 0])], np.arange(40), 0, block.bins, WIDTHS
    )
    monkeypatch.setattr(trees, "_scatter_rows", None)
    actual = trees.sum_histograms(
        [block], {"one": LevelTask(Subsample(42, 0, 1.0), WIDTHS, b"")}
    )
    assert np.array_equal(actual["one"], expected)


def test_trees_with_identical_splits_share_leaf_lookup(monkeypatch):
    bins = np.array([np.arange(200) % width for width in WIDTHS], np.uint8)
    block = Block(
        0,
        list(TREES),
        np.zeros(200, np.uint32),
        list(bins),
        np.zeros((200, 3), np.int32),
    )
    original_lookup, lookup_calls = trees._along, []
    monkeypatch.setattr(
        trees, "_along", lambda *args: lookup_calls.append(1) or original_lookup(*args)
    )
    for residual, tree in zip(block.after(TREES).residual.T, TREES.values()):
        assert np.array_equal(
            -residual, np.take(tree.leaves, get_leaf_indices(tree, bins))
        )
    assert len(lookup_calls) == 2 and not block.residual.any()
