"""Tests comparing leaf table predictions (one lookup per feature) with full tree traversal."""

import sys

import numpy as np
import pytest

from rxledger.operators.trees import NO_SPLIT, Tree, build_leaf_table, sum_leaf_values

BINS = np.random.default_rng(0).integers(0, 12, (3, 300), np.uint8)


def make_random_trees(count: int, depth: int) -> list[Tree]:
    rng = np.random.default_rng(depth)
    num_splits = 2**depth - 1
    features = rng.integers(0, 2, (count, num_splits))
    thresholds = rng.choice([*range(11), NO_SPLIT], (count, num_splits))
    leaves = rng.integers(-999, 999, (count, num_splits + 1)) / 8
    return list(map(Tree, features.tolist(), thresholds.tolist(), leaves.tolist()))


def traverse_tree(tree: Tree, row: list[int]) -> float:
    node = 0
    while node < len(tree.features):
        node = 2 * node + 1 + (row[tree.features[node]] > tree.thresholds[node])
    return tree.leaves[node - len(tree.features)]


@pytest.mark.parametrize(("count", "depth"), [(0, 4), (5, 1), (20, 4), (5, 8)])
def test_leaf_table_matches_tree_traversal(count, depth):
    trees = make_random_trees(count, depth)
    table = build_leaf_table(trees, len(BINS))
    assert sum_leaf_values(table, BINS).tolist() == [
        sum(traverse_tree(tree, row) for tree in trees) for row in BINS.T.tolist()
    ]
    assert sum_leaf_values(table, BINS[:, :0]).tolist() == []


def test_batch_prediction_makes_fewer_function_calls_than_tree_count():
    table = build_leaf_table(make_random_trees(200, 4), len(BINS))
    events = []
    sys.setprofile(lambda _frame, event, _arg: events.append(event))
    try:
        sum_leaf_values(table, BINS)
    finally:
        sys.setprofile(None)
    assert 0 < events.count("call") + events.count("c_call") < 200
