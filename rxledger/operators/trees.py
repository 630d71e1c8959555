"""Regression trees on binned features: the NumPy routines that tasks run on a block of rows.

``bins`` always has one array per feature, with one entry per data row.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Sentinel threshold: no bin exceeds it, so the node sends all its rows left.
NO_SPLIT = 2**32 - 1
# Pre-aggregate consecutive rows in the same histogram cell when the average run is at least this long.
MIN_RUN_LENGTH = 8
# Prediction batch size, small enough that the batch's leaves across all trees stay in the CPU cache.
ROWS_PER_LOOKUP = 256
# Models keep sharing one residual column while the block's groups average at least this many rows.
MIN_ROWS_PER_GROUP = 4


class Tree(NamedTuple):
    """A complete binary tree, stored in level order. ``leaves`` is empty until the tree is fully grown."""

    features: Sequence[int] = ()
    thresholds: Sequence[int] = ()
    leaves: Sequence[float] = ()


def to_bins(values: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Bin a (rows, features) matrix. A value's bin is the number of its feature's edges below it."""
    bins = [np.searchsorted(cuts, column) for cuts, column in zip(edges, values.T)]
    return np.array(bins, dtype=np.min_scalar_type(max(map(len, edges))))


def _take_unchecked(values: np.ndarray, indices: Sequence[int]) -> np.ndarray:
    """Return the values at indices known to be valid. Bounds checking would cost as much as the lookup itself."""
    return values.take(indices, mode="clip")


def bin_ranges(bins: Sequence[np.ndarray]) -> list[tuple[int, int]]:
    """Return the minimum and maximum bin of each feature."""
    return [(int(feature.min()), int(feature.max())) for feature in bins]


def find_reachable_paths(
    tree: Tree, ranges: Sequence[tuple[int, int]]
) -> dict[int, tuple]:
    """Return the decision path to each node below the tree's last level that rows within ``ranges`` can reach.

    A path consists of (feature, threshold, go_right) steps and omits splits already determined by the ranges.
    """
    paths, offset = {0: ()}, 0
    while offset < len(tree.features):
        parent_paths, paths = paths, {}
        for node, path in parent_paths.items():
            feature = tree.features[offset + node]
            threshold = tree.thresholds[offset + node]
            low, high = ranges[feature]
            if low <= threshold < high:
                paths[2 * node] = (*path, (feature, threshold, False))
                paths[2 * node + 1] = (*path, (feature, threshold, True))
            else:
                paths[2 * node + (low > threshold)] = path
        offset = 2 * offset + 1
    return paths


def _along(
    paths: Iterable[tuple[int, tuple]], bins: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the ID of the path that each row follows, or 0 if none matches.

    ``paths`` holds (ID, path) pairs, with IDs below 256 and paths from ``find_reachable_paths``.
    """
    path_ids = np.zeros(len(bins[0]), np.uint8)
    prefix_masks = {(): np.ones(len(bins[0]), bool)}
    for path_id, path in paths:
        for step, (feature, threshold, go_right) in enumerate(path):
            if path[: step + 1] not in prefix_masks:
                split_mask = (
                    bins[feature] > threshold
                    if go_right
                    else bins[feature] <= threshold
                )
                prefix_masks[path[: step + 1]] = prefix_masks[path[:step]] & split_mask
        path_ids += prefix_masks[path].view(np.uint8) * path_id
    return path_ids


class LeafTable(NamedTuple):
    """A lookup table for the leaves of many trees, in groups of 16.

    Each group has a row in ``values``, with a trailing 0 that is used when none of its leaves match.
    Each feature's bins fall into intervals that end at its ``cuts``. Its ``masks`` hold one bitmask per interval
    and group, with a bit set for every leaf reachable from that interval.
    """

    cuts: Sequence[np.ndarray]
    masks: Sequence[np.ndarray]
    values: np.ndarray


def build_leaf_table(trees: Iterable[Tree], features: int) -> LeafTable:
    """Index fully grown trees so that a row's leaves in all of them can be found with one lookup per feature."""
    groups = []
    for tree in trees:
        paths = find_reachable_paths(tree, [(0, NO_SPLIT)] * features)
        groups += batched(
            ((tree.leaves[node], path) for node, path in paths.items()), 16
        )
    values = np.zeros((len(groups), 17))
    lower_bounds, upper_bounds = np.full((2, features, len(groups), 16), NO_SPLIT)
    for group, leaves in enumerate(groups):
        lower_bounds[:, group, : len(leaves)] = -1
        for leaf, (value, path) in enumerate(leaves):
            values[group, leaf] = value
            for feature, threshold, go_right in path:
                bounds, tighten = (
                    (lower_bounds, max) if go_right else (upper_bounds, min)
                )
                bounds[feature, group, leaf] = tighten(
                    bounds[feature, group, leaf], threshold
                )
    cuts = [np.union1d(ends, NO_SPLIT) for ends in upper_bounds]
    masks = [np.zeros((len(ends), len(groups)), np.uint16) for ends in cuts]
    for ends, mask, low, high in zip(cuts, masks, lower_bounds, upper_bounds):
        for leaf in range(16):
            mask |= (
                (low[:, leaf] < ends[:, None]) & (ends[:, None] <= high[:, leaf])
            ).astype(np.uint16) << leaf
    return LeafTable(cuts, masks, values)


def sum_leaf_values(table: LeafTable, bins: np.ndarray) -> np.ndarray:
    """Sum the values of the leaves that each row reaches."""
    intervals = [
        np.searchsorted(ends, feature) for ends, feature in zip(table.cuts, bins)
    ]
    total = np.empty(bins.shape[1])
    group_offsets = np.arange(0, table.values.size, 17)
    for start in range(0, len(total), ROWS_PER_LOOKUP):
        batch = slice(start, start + ROWS_PER_LOOKUP)
        leaf_bits = reduce(
            np.bitwise_and,
            (
                mask.take(idx[batch], axis=0)
                for mask, idx in zip(table.masks, intervals)
            ),
        )
        # At most one bit remains set in each bitmask, and the number of trailing zeros is the leaf index.
        total[batch] = table.values.take(
            group_offsets + np.bitwise_count(leaf_bits - 1)
        ).sum(axis=1)
    return total


class Block(NamedTuple):
    """A batch of rows from one ``part``, stored once for all the ``models`` that are fitted on it.

    Each row has a 32-bit random number (``chance``) and its bins. ``earlier`` has a column per model with the integer
    residuals as of when the block was last ``settled``. Rows that reach the same leaves in every tree since then have
    the same ``group``, and ``recent`` has a row per model with those trees' summed predictions for each group. In a
    ``shared`` block, all models use a single column of ``earlier``.
    """

    part: int
    models: Sequence[Hashable]
    chance: np.ndarray
    bins: Sequence[np.ndarray]
    earlier: np.ndarray
    group: np.ndarray | None = None
    recent: np.ndarray | None = None

    @property
    def residual(self) -> np.ndarray:
        """The residuals after all trees so far, with one column per model."""
        if self.recent is None:
            return self.earlier
        predictions = (
            self.recent if self.group is None else self.recent.take(self.group, axis=1)
        )
        return np.subtract(self.earlier.T, predictions, dtype=np.int64).T

    def residuals_at(
        self, rows: np.ndarray, columns: Sequence[int]
    ) -> list[np.ndarray]:
        """Return the given ``rows`` and ``columns`` of ``residual``, as one float array per column."""
        if self.earlier.shape[1] == 1:
            base = [_take_unchecked(self.earlier[:, 0], rows).astype(float)] * len(
                columns
            )
        else:
            base = [
                _take_unchecked(self.earlier[:, column], rows).astype(float)
                for column in columns
            ]
        if self.recent is None:
            return base
        groups = (
            [0]
            if self.group is None
            else _take_unchecked(self.group, rows).astype(np.intp)
        )
        return [
            values - _take_unchecked(self.recent[column].astype(float), groups)
            for column, values in zip(columns, base)
        ]

    def after(self, trees: Mapping[Hashable, Tree]) -> "Block":
        """Return the block with one more fully grown tree applied per model. Only ``group`` and ``recent`` change."""
        group = self.group
        ranges = bin_ranges(self.bins)
        models_by_paths = defaultdict(list)
        recent = (
            np.zeros((len(self.models), 1), np.int64)
            if self.recent is None
            else self.recent.astype(np.int64)
        )
        # Models fitted on the same rows usually have identical splits and differ only in their leaf values.
        for column, model in enumerate(self.models):
            nodes, paths = zip(*find_reachable_paths(trees[model], ranges).items())
            models_by_paths[paths].append(
                (column, np.array(trees[model].leaves, np.int64).take(nodes))
            )
        for paths, model_leaves in models_by_paths.items():
            path_ids = 0
            if len(paths) > 1:
                group, parent, path_ids = _subdivide(
                    group,
                    recent.shape[1],
                    _along(enumerate(paths), self.bins),
                    len(paths),
                )
                recent = recent.take(parent, axis=1)
            for column, leaves in model_leaves:
                recent[column] += leaves[path_ids]
        return self._replace(group=group, recent=_downcast_to_int32(recent))

    def shared(self) -> "Block":
        """Return the block with one residual column if models differ only by constants, as before the first tree."""
        residual = self.residual
        offsets = residual[:, :1].astype(np.int64) - residual
        if (offsets != offsets[0]).any():
            return self
        return self._replace(
            earlier=residual[:, :1].copy(), group=None, recent=offsets[:1].T.copy()
        )

    def settled(self) -> "Block":
        """Return the block with recent predictions subtracted from every row's residuals and its groups reset.

        This requires a column per model, so a ``shared`` block is returned unchanged until it has too many groups.
        """
        is_shared = self.earlier.shape[1] < len(self.models)
        if is_shared and self.recent.shape[1] * MIN_ROWS_PER_GROUP <= len(self.chance):
            return self
        return self._replace(
            earlier=_downcast_to_int32(self.residual), group=None, recent=None
        )


def _downcast_to_int32(values: np.ndarray) -> np.ndarray:
    """Downcast an integer array to int32 if all values fit."""
    return (
        values.astype(np.int32)
        if -(2**31) <= values.min() and values.max() < 2**31
        else values
    )


def _subdivide(
    group: np.ndarray | None, num_groups: int, way: np.ndarray, num_paths: int
) -> tuple[np.ndarray, ...]:
    """Split groups by path ID (``way``). Return each row's new group, and each new group's parent and path ID."""
    keys = (
        way.astype(np.intp)
        if group is None
        else group.astype(np.intp) * num_paths + way
    )
    is_present = np.zeros(num_groups * num_paths, bool)
    is_present[keys] = True
    unique_keys = np.flatnonzero(is_present)
    group_ids = np.empty(len(is_present), np.min_scalar_type(len(unique_keys)))
    group_ids[unique_keys] = np.arange(len(unique_keys))
    return _take_unchecked(group_ids, keys), *np.divmod(unique_keys, num_paths)


def _select_top_features(
    bins: Sequence[np.ndarray], residual: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the bins of the feature that best explains ``residual``, then of the one that best explains the rest."""
    for _ in range(2):
        sums, counts = (
            [np.bincount(feature, weights) for feature in bins]
            for weights in (residual, None)
        )
        means = [total / np.maximum(count, 1) for total, count in zip(sums, counts)]
        # Penalize features with many bins: they fit noise, and separating their bins takes many splits.
        best = np.argmax(
            [
                (total * mean).sum() / math.log2(len(total) + 1)
                for total, mean in zip(sums, means)
            ]
        )
        residual = residual - means[best][bins[best]]
        yield bins[best]


def iter_sorted_blocks(blocks: Sequence[Block], size: int) -> Iterator[Block]:
    """Merge blocks of one part, sort by the two most predictive features, and yield blocks of at most ``size`` rows.

    Trees mostly split on these features, so most splits send a whole block to one child. Row order doesn't affect
    the results.
    """
    part, models, *_ = blocks[0]
    rand = np.concatenate([block.chance for block in blocks])
    bins = [
        np.concatenate(feature) for feature in zip(*(block.bins for block in blocks))
    ]
    residuals = np.concatenate([block.residual.T for block in blocks], axis=1)
    order = np.lexsort(
        sorted(_select_top_features(bins, residuals[0]), key=np.max, reverse=True)
    )
    for rows in np.array_split(order, math.ceil(len(order) / size)):
        yield Block(
            part,
            models,
            rand[rows],
            [feature[rows] for feature in bins],
            residuals.take(rows, axis=1).T,
        )


class Subsample(NamedTuple):
    """The row subsample for one tree: ``number`` is the tree index and ``share`` is the sampling fraction."""

    seed: int
    number: int
    share: float

    def holds(self, rand: np.ndarray) -> np.ndarray:
        """Return a mask of the sampled rows. A per-tree odd multiplier rehashes the rows' random numbers."""
        multiplier = (
            np.random.SeedSequence([self.seed, self.number]).generate_state(1) | 1
        )
        return rand * multiplier <= math.ceil(self.share * 2**32) - 1


class LevelTask(NamedTuple):
    """One training pass, which computes histograms for selected nodes below the last level of a partial ``tree``.

    ``measured`` lists the selected nodes for every pass of the tree, ending with this one. ``cuts`` is a bitmap over
    the concatenated bins of all features, with a bit set if the model may split above that bin.
    """

    subsample: Subsample
    widths: Sequence[int]
    cuts: bytes
    tree: Tree = Tree()
    measured: Sequence[Sequence[int]] = ((0,),)


def pack_levels(levels: Mapping[Hashable, LevelTask]) -> dict[Hashable, tuple]:
    """Convert the levels to plain tuples so they are pickled without their class definitions."""
    return {
        model: (tuple(subsample), widths, cuts, tuple(tree), measured)
        for model, (subsample, widths, cuts, tree, measured) in levels.items()
    }


def unpack_levels(packed: Mapping[Hashable, tuple]) -> dict[Hashable, LevelTask]:
    """Rebuild the levels from the output of ``pack_levels``."""
    return {
        model: LevelTask(Subsample(*subsample), widths, cuts, Tree(*tree), measured)
        for model, (subsample, widths, cuts, tree, measured) in packed.items()
    }


def sum_histograms(
    blocks: Iterable[Block], levels: Mapping[Hashable, LevelTask]
) -> dict[Hashable, np.ndarray]:
    """Aggregate sampled rows into a histogram per model, with a row per node and a column per bin of each feature.

    A cell's real part is its row count and its imaginary part is its residual sum. Models whose trees have the same
    paths for a block, as all do at the root, share the row selection and counts. Blocks that can't reach a
    ``measured`` node are skipped.
    """
    totals = {}
    for block in blocks:
        model_groups, ranges = defaultdict(list), bin_ranges(block.bins)
        for column, model in enumerate(block.models):
            subsample, widths, _, tree, measured = levels[model]
            if model not in totals:
                totals[model] = np.zeros((len(measured[-1]), sum(widths)), complex)
            if paths := {
                node >> 1: path
                for node, path in find_reachable_paths(tree, ranges).items()
                if node in measured[-1]
            }:
                model_groups[subsample, widths, tuple(paths.values())].append(
                    (totals[model], list(paths), column)
                )
        sample_masks = {
            subsample: subsample.holds(block.chance)
            for subsample in {key[0] for key in model_groups}
        }
        for (subsample, widths, paths), members in model_groups.items():
            matched_paths = _along(enumerate(paths, start=1), block.bins)
            rows = np.flatnonzero((matched_paths > 0) & sample_masks[subsample])
            path_ids = (
                _take_unchecked(matched_paths, rows).astype(np.intp) - 1
                if len(paths) > 1
                else 0
            )
            histograms, nodes, columns = zip(*members)
            targets = list(zip(histograms, nodes, block.residuals_at(rows, columns)))
            add_rows = (
                _bincount_rows
                if len(rows) * len(widths) > sum(widths)
                else _scatter_rows
            )
            add_rows(targets, rows, path_ids, block.bins, widths)
    return totals


def _scatter_rows(
    targets: Sequence[tuple],
    wanted: np.ndarray,
    way: np.ndarray | int,
    bins: Sequence,
    widths: Sequence[int],
) -> None:
    """Scatter-add the rows at the ``wanted`` indices into each target's histogram.

    ``way`` holds the rows' path IDs. A target is a tuple of (histogram, histogram row per path ID, residuals).
    """
    columns = (
        np.array([_take_unchecked(feature, wanted) for feature in bins], np.intp)
        + np.cumsum([0, *widths[:-1]])[:, None]
    )
    for histogram, nodes, residual in targets:
        indices = columns + np.array(nodes)[way] * histogram.shape[1]
        np.add.at(
            histogram.ravel(), indices.ravel(), np.tile(1 + 1j * residual, len(widths))
        )


def _bincount_rows(
    targets: Sequence[tuple],
    wanted: np.ndarray,
    way: np.ndarray | int,
    bins: Sequence,
    widths: Sequence[int],
) -> None:
    """Equivalent to ``_scatter_rows``, but faster for many rows. Each histogram row is written once."""
    residuals = [residual for *_, residual in targets]
    num_paths = len(targets[0][1])
    stats = np.empty((1 + len(targets), num_paths, sum(widths)))
    for feature_bins, width, offset in zip(bins, widths, accumulate(widths, initial=0)):
        selected_bins = _take_unchecked(feature_bins, wanted)
        indices, counts, sums = (
            way * width + selected_bins if num_paths > 1 else selected_bins,
            None,
            residuals,
        )
        changes = indices[1:] != indices[:-1]
        if np.count_nonzero(changes) * MIN_RUN_LENGTH < len(indices):
            bounds = np.concatenate([[0], changes.nonzero()[0] + 1, [len(indices)]])
            starts = bounds[:-1]
            indices, counts, sums = (
                indices[starts],
                bounds[1:] - starts,
                [np.add.reduceat(x, starts) for x in sums],
            )
        indices = indices.astype(np.intp, copy=False)
        for totals, weights in zip(stats, [counts, *sums]):
            totals[:, offset : offset + width] = np.bincount(
                indices, weights, num_paths * width
            ).reshape(num_paths, width)
    for (histogram, nodes, _), sums in zip(targets, stats[1:]):
        for node, node_counts, node_sums in zip(nodes, stats[0], sums):
            histogram.real[node] += node_counts
            histogram.imag[node] += node_sums


def filled_cells(histogram: np.ndarray) -> tuple:
    """Encode a histogram sparsely for transfer: its shape and the indices, counts and sums of non-empty cells."""
    indices = np.flatnonzero(histogram.real > 0)
    cells = histogram.take(indices)
    counts = cells.real.astype(np.min_scalar_type(int(cells.real.max(initial=0))))
    return (
        histogram.shape,
        indices.astype(np.min_scalar_type(histogram.size)),
        counts,
        cells.imag.copy(),
    )


def add_cells(parts: Sequence[tuple]) -> np.ndarray:
    """Sum one or more sparse histograms from ``filled_cells`` into a dense histogram."""
    total = np.zeros(parts[0][0], complex)
    for _, indices, counts, sums in parts:
        np.add.at(total.ravel(), indices.astype(np.intp), counts + 1j * sums)
    return total


class Splits(NamedTuple):
    """The best split of each frontier node, its reduction in squared error, and the means of its two children."""

    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    means: np.ndarray
    right_is_smaller: np.ndarray


def best_splits(level: LevelTask, histograms: Sequence[np.ndarray]) -> Splits:
    """Choose a split for each frontier node, given the merged histograms from every pass of the tree so far.

    Only the smaller child's histogram is computed from rows. Its sibling's is derived by subtraction from the parent.
    """
    totals = histograms[0]
    for nodes, histogram in zip(level.measured[1:], histograms[1:], strict=True):
        totals = np.repeat(totals - histogram, 2, axis=0)
        totals[list(nodes)] = histogram
    starts = np.cumsum([0, *level.widths[:-1]])
    left = np.hstack(
        [part.cumsum(axis=1) for part in np.split(totals, starts[1:], axis=1)]
    )
    right = left[:, -1:] - left
    left_mean, right_mean = (
        side.imag / np.maximum(side.real, 1) for side in (left, right)
    )
    gain = (
        left.real
        * right.real
        / np.maximum(left.real + right.real, 1)
        * (left_mean - right_mean) ** 2
    )
    gain *= np.unpackbits(np.frombuffer(level.cuts, np.uint8), count=gain.shape[1])

    best = np.arange(len(gain)), gain.argmax(axis=1)
    features = np.searchsorted(starts, best[1], side="right") - 1
    has_gain = gain[best] > 0
    means = np.column_stack(
        [np.where(has_gain, left_mean[best], left_mean[:, -1]), right_mean[best]]
    )
    thresholds = np.where(has_gain, best[1] - starts[features], NO_SPLIT)
    return Splits(
        features,
        thresholds,
        gain[best],
        means.ravel(),
        ~has_gain | (right.real[best] < left.real[best]),
    )


class BoostingState:
    """The training state of one model: its fully grown ``trees`` and the tree in progress.

    ``gains`` is the total reduction in squared error per feature, measured on each tree's subsample. Leaf values
    are integers, like the labels, so residual sums are exact regardless of summation order.
    """

    def __init__(
        self,
        cuts: Sequence[np.ndarray],
        depth: int,
        learning_rate: float,
        initial_subsample: Subsample,
    ):
        self.depth = depth
        self.learning_rate = learning_rate
        self.trees: list[Tree] = []
        self.gains = np.zeros(len(cuts))
        self.level = LevelTask(
            initial_subsample,
            tuple(map(len, cuts)),
            np.packbits(np.concatenate(cuts)).tobytes(),
        )

    def add_level(self, splits: Splits) -> None:
        """Split the frontier nodes using the ``best_splits`` for ``level``, and advance to the next ``level``."""
        subsample, widths, cuts, tree, measured = self.level
        self.gains += np.bincount(splits.features, splits.gains, len(widths))
        tree = Tree(
            (*tree.features, *splits.features.tolist()),
            (*tree.thresholds, *splits.thresholds.tolist()),
        )
        if len(measured) < self.depth:
            smaller_children = (
                2 * np.arange(len(splits.features)) + splits.right_is_smaller
            )
            self.level = LevelTask(
                subsample,
                widths,
                cuts,
                tree,
                (*measured, tuple(smaller_children.tolist())),
            )
        else:
            self.trees.append(
                tree._replace(
                    leaves=np.rint(splits.means * self.learning_rate).tolist()
                )
            )
            self.level = LevelTask(
                subsample._replace(number=len(self.trees)), widths, cuts
            )


# Pickle this module by value into task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
