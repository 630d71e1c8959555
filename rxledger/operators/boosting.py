"""Gradient-boosted regression trees with squared loss.

Trees are fitted sequentially, each on the residuals of the previous ones. For every tree level, each task
aggregates its rows into histograms whose size doesn't depend on the row count. All models, such as the final model
and the cross-validation models, share these passes, whereas MLlib's ``GBTRegressor`` would repeat them per model.
A row used by several models is stored and read only once.

Sums are exact and subsamples are drawn by row key, so the result doesn't depend on how the rows are partitioned.
"""

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.draws import DEFAULT_SEED, random_uniform, random_int
from rxledger.operators.trees import (
    NO_SPLIT,
    Block,
    BoostingState,
    LevelTask,
    Splits,
    Subsample,
    Tree,
    add_cells,
    best_splits,
    filled_cells,
    build_leaf_table,
    pack_levels,
    iter_sorted_blocks,
    sum_histograms,
    sum_leaf_values,
    to_bins,
    unpack_levels,
)
from rxledger.operators.workers import freeze_loaded_modules
from rxledger.runtime import materialize, run_concurrently, choose_task_count

# A histogram doubles in size with every level.
MAX_DEPTH = 8
# Never put all of a model's rows in a single task, regardless of row count or core count.
MIN_TASKS_PER_MODEL = 2
# Add tasks only if each gets roughly this many rows or more, since task startup overhead is paid at every level.
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
ROWS_PER_BLOCK = 50_000
# A task buffers and sorts about this many rows per part before splitting them into blocks.
ROWS_PER_SORT = 2_000_000
# Checkpoint interval for the residuals. It bounds the number of trees to reapply after losing an executor.
TREES_PER_CHECKPOINT = 25
# Maximum number of histograms merged in one reduce step.
MERGE_FAN_IN = 64
# Choose splits on the driver, saving a shuffle per level, only if the bin count across all tasks is within this limit.
MAX_BINS_FOR_DRIVER = 100_000
# Blocks are already pickled. A serialized storage level would compress them, and decompress them on every pass.
_BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# Getters for the block fields that are constant between checkpoints, and for those that every tree updates.
_fixed_fields = itemgetter(slice(Block._fields.index("group")))
_recent_fields = itemgetter(slice(Block._fields.index("group"), None))

# Maps each part (a subset of the training rows) to the models fitted on it.
ModelsByPart = Mapping[int, Sequence[Hashable]]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Every category code gets its own bin, regardless of cardinality.

    Numerical features are quantized to 13 significant bits, so integers up to 8,192 stay exact. If more than
    ``numerical_bins`` distinct values remain, that many quantiles are used as split candidates.
    """

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.1
    subsample: float = 0.8
    seed: int = DEFAULT_SEED
    numerical_bins: int = 4096

    def __post_init__(self):
        if not (
            self.trees >= 1
            and 1 <= self.depth <= MAX_DEPTH
            and self.numerical_bins >= 2
        ):
            raise ValueError(
                f"trees must be positive, depth from 1 to {MAX_DEPTH} and numerical_bins at least 2."
            )
        if not (0 < self.learning_rate <= 1 and 0 < self.subsample <= 1):
            raise ValueError(
                "learning_rate and subsample must be above 0 and at most 1."
            )


@dataclass(frozen=True)
class TrainingStats:
    """Statistics needed before fitting a model: row count, label statistics and bin edges."""

    rows: int
    mean_label: float
    largest_label: float
    edges: list[list[float]]

    @property
    def unit(self) -> float:
        """The quantization step for labels and leaf values, a power of two."""
        return math.ldexp(1.0, math.frexp(self.largest_label)[1] - 28)

    @property
    def base(self) -> float:
        """The initial prediction, before any tree is applied."""
        return round(self.mean_label / self.unit) * self.unit


@dataclass
class Ensemble:
    """A fitted model. ``gains`` holds the total reduction in squared error from the splits on each feature."""

    edges: list[list[float]]
    base: float
    gains: list[float]
    trees: list[Tree] = field(default_factory=list)

    @property
    def importances(self) -> list[float]:
        """Each feature's share of the total gain; all 0 if there are no splits."""
        return [gain / (sum(self.gains) or 1.0) for gain in self.gains]

    def predict(self, features: str) -> Column:
        """Return the prediction for the ``features`` array column."""
        return predict_with_ensembles({0: self}, F.lit(0), features)


def predict_with_ensembles(
    ensembles: Mapping[int, Ensemble], model: Column, features: str
) -> Column:
    """Predict from the ``features`` array column, using the ensemble selected by each row's ``model``."""
    model_params = {
        model_id: (list(map(np.array, e.edges)), e.base, e.trees)
        for model_id, e in ensembles.items()
    }
    # Build the leaf tables lazily in each task, as they are much larger than the trees.
    leaf_tables = {}

    @F.arrow_udf("double")
    def boosted_trees(models: pa.Array, rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        predictions = np.empty(len(rows))
        for model_id, (edges, base, trees) in model_params.items():
            if model_id not in leaf_tables:
                leaf_tables[model_id] = build_leaf_table(trees, len(edges))
            mask = models.to_numpy() == model_id
            predictions[mask] = base + sum_leaf_values(
                leaf_tables[model_id], to_bins(values[mask], edges)
            )
        return pa.array(predictions)

    return boosted_trees(model, features)


def compute_training_stats(
    rows: DataFrame,
    settings: BoostingSettings,
    categories: Mapping[Hashable, Sequence[Sequence[int]]] | None = None,
    sharing: ModelsByPart | None = None,
) -> dict[Hashable, TrainingStats]:
    """Compute statistics for each ``model`` in ``rows`` from its ``label`` and numerical ``features`` array.

    ``categories`` lists each model's codes for each categorical feature. Categorical features precede numerical ones
    during fitting, but ``rows`` doesn't need to be encoded yet. See ``fit_ensembles`` for ``sharing``.
    """
    rows = rows if sharing else rows.withColumn("part", F.col("model"))
    label_stats = rows.groupBy("part").agg(
        F.count("*"), F.sum("label"), F.max(F.abs("label"))
    )
    summaries, value_counts = run_concurrently(
        rows.sparkSession, label_stats.collect, lambda: _value_counts(rows)
    )
    if not all(math.isfinite(max_abs) for *_, max_abs in summaries):
        raise ValueError("The labels must be finite.")
    summaries_by_model = defaultdict(list)
    for row in summaries:
        for model in sharing[row.part] if sharing else [row.part]:
            summaries_by_model[model].append(row)

    model_stats = {}
    for model, part_summaries in summaries_by_model.items():
        parts, counts, sums, max_abs = zip(*part_summaries)
        edges = [
            (np.sort(codes)[:-1] + 0.5).tolist()
            for codes in (categories or {}).get(model, ())
        ]
        for _, feature_counts in value_counts[value_counts["part"].isin(parts)].groupby(
            "feature"
        ):
            edges.append(
                _bin_edges(
                    feature_counts.groupby("value")["count"].sum(),
                    settings.numerical_bins,
                )
            )
        model_stats[model] = TrainingStats(
            sum(counts), math.fsum(sums) / sum(counts), max(max_abs), edges
        )
    return model_stats


def fit_ensembles(
    rows: DataFrame,
    key: str,
    settings: BoostingSettings,
    model_stats: Mapping[Hashable, TrainingStats] | None = None,
    sharing: ModelsByPart | None = None,
) -> dict[Hashable, Ensemble]:
    """Fit one ensemble per ``model`` in ``rows`` to predict ``label`` from the ``features`` array.

    ``key`` identifies a row within a model. Features and labels must be finite. Without ``model_stats``, all
    features are treated as numerical. With ``sharing``, each row has a ``part`` column instead of ``model`` and is
    used to train every model mapped to that part.
    """
    model_stats = (
        compute_training_stats(rows, settings, sharing=sharing)
        if model_stats is None
        else model_stats
    )
    if not model_stats:
        return {}
    if not sharing:
        rows = rows.withColumn("part", F.col("model"))
        sharing = {model: [model] for model in model_stats}
    edges = _shared_bin_edges(model_stats, sharing)
    initial_subsample = Subsample(settings.seed, 0, settings.subsample)
    models = {}
    for model, stats in model_stats.items():
        split_masks = [
            np.append(np.isin(shared, model_edges), False)
            for shared, model_edges in zip(edges[model], stats.edges)
        ]
        models[model] = BoostingState(
            split_masks, settings.depth, settings.learning_rate, initial_subsample
        )
    blocks = _build_blocks(
        _repartition_for_training(rows, key, model_stats, sharing, settings.seed),
        model_stats,
        sharing,
        edges,
    )
    _grow_across_tasks(blocks, models, settings.trees)
    return {
        model: _build_ensemble(state, model_stats[model], edges[model])
        for model, state in models.items()
    }


def _value_counts(rows: DataFrame) -> pd.DataFrame:
    """Return the ``count`` of each quantized ``value`` per ``part`` and ``feature``."""
    value = F.col("value")
    # Quantizing to 13 significant bits bounds the result size and keeps integers up to 8,192 distinct.
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.abs(value))) - 12)
    is_small_integer = (value == F.rint(value)) & (F.abs(value) <= 2**13)
    quantized = (
        F.when(is_small_integer, value)
        .otherwise(F.rint(value / step) * step)
        .alias("value")
    )
    exploded = rows.select("part", F.posexplode("features").alias("feature", "value"))
    return exploded.groupBy("part", "feature", quantized).count().toArrow().to_pandas()


def _bin_edges(counts: pd.Series, max_bins: int) -> list[float]:
    """Return the midpoints between the sorted values, reduced to quantiles if there are over ``max_bins`` values."""
    values = counts.index.to_numpy()
    cum_counts = counts.to_numpy().cumsum()
    edges = (values[:-1] + values[1:]) / 2
    if len(values) > max_bins:
        quantiles = np.searchsorted(
            cum_counts, cum_counts[-1] * np.arange(1, max_bins) / max_bins
        )
        edges = edges[np.unique(np.minimum(quantiles, len(edges) - 1))]
    return edges.tolist()


def _shared_bin_edges(
    model_stats: Mapping[Hashable, TrainingStats], sharing: ModelsByPart
) -> dict[Hashable, list[np.ndarray]]:
    """Return, per model, the union of the bin edges of all models connected to it through shared rows."""
    group_by_model = {model: frozenset([model]) for model in model_stats}
    for models in sharing.values():
        group = frozenset().union(*(group_by_model[model] for model in models))
        group_by_model.update(dict.fromkeys(group, group))
    edges = {
        group: [
            np.unique(np.concatenate(edge_lists))
            for edge_lists in zip(*(model_stats[model].edges for model in group))
        ]
        for group in set(group_by_model.values())
    }
    return {model: edges[group] for model, group in group_by_model.items()}


def _build_ensemble(
    state: BoostingState, stats: TrainingStats, shared_edges: Sequence[np.ndarray]
) -> Ensemble:
    """Build the ensemble, mapping thresholds from shared bins to the model's own and leaves to the label scale."""
    bin_mapping = [
        np.searchsorted(model_edges, edges)
        for model_edges, edges in zip(stats.edges, shared_edges)
    ]
    trees = [
        Tree(
            list(features),
            [
                idx if idx == NO_SPLIT else int(bin_mapping[feature][idx])
                for feature, idx in zip(features, thresholds)
            ],
            [leaf * stats.unit for leaf in leaves],
        )
        for features, thresholds, leaves in state.trees
    ]
    return Ensemble(
        stats.edges, stats.base, (state.gains * stats.unit**2).tolist(), trees
    )


def _repartition_for_training(
    rows: DataFrame,
    key: str,
    model_stats: Mapping[Hashable, TrainingStats],
    sharing: ModelsByPart,
    seed: int,
) -> DataFrame:
    """Repartition rows evenly, with few parts per task so that each task builds histograms for only a few models."""
    part_counts = Counter(model for models in sharing.values() for model in models)
    sizes = np.array(
        [model_stats[model].rows / part_counts[model] for model, *_ in sharing.values()]
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        MIN_TASKS_PER_MODEL,
        choose_task_count(sizes.sum(), num_cores, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK),
    )
    if num_tasks > num_cores:
        num_tasks = math.ceil(num_tasks / num_cores) * num_cores

    # Give each part a contiguous range proportional to its row count, and repeat that layout MIN_TASKS_PER_MODEL times.
    shares = sizes / sizes.sum()
    part_idx = F.array_position(F.lit(list(sharing)), F.col("part")) - 1
    start, share = (
        F.lit(arr.tolist())[part_idx] for arr in (shares.cumsum() - shares, shares)
    )
    position = (
        random_int(MIN_TASKS_PER_MODEL, key, "line", seed)
        + start
        + share * random_uniform(key, "task", seed)
    )
    repartitioned = rows.repartitionById(
        num_tasks, F.floor(position * num_tasks / MIN_TASKS_PER_MODEL).cast("int")
    )
    return repartitioned.select(
        "part",
        "features",
        "label",
        random_uniform(key, "subsample", seed).alias("chance"),
    )


def _build_blocks(
    rows: DataFrame,
    model_stats: Mapping[Hashable, TrainingStats],
    sharing: ModelsByPart,
    edges: Mapping[Hashable, Sequence],
) -> RDD:
    """Pack the rows into materialized blocks of arrays, each a plain tuple of ``Block`` fields.

    Training uses an RDD because it passes cached arrays to Python without conversion and needs no query planning
    per pass. That transfer is a large share of each pass, so every array uses the narrowest dtype that fits.
    """
    scales = {model: (stats.base, stats.unit) for model, stats in model_stats.items()}

    def to_block(part: int, batch: pa.RecordBatch) -> Block:
        models = sharing[part]
        shared_edges = edges[models[0]]
        labels = batch["label"].to_numpy()
        values = (
            batch["features"]
            .flatten()
            .to_numpy()
            .reshape(len(batch), len(shared_edges))
        )
        bins = [
            arr.astype(np.min_scalar_type(len(cuts)))
            for arr, cuts in zip(to_bins(values, shared_edges), shared_edges)
        ]
        subsample_draws = (batch["chance"].to_numpy() * 2**32).astype(np.uint32)
        residual = np.array(
            [
                np.rint(labels / unit) - base / unit
                for base, unit in map(scales.get, models)
            ],
            np.int32,
        )
        return Block(part, models, subsample_draws, bins, residual.T)

    def sort_and_serialize(chunks: Sequence[Block]) -> Iterator[pa.RecordBatch]:
        for block in iter_sorted_blocks(chunks, ROWS_PER_BLOCK):
            yield pa.record_batch({"block": [pickle.dumps(tuple(block.shared()))]})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in batches:
            parts = batch["part"].to_numpy()
            for part in np.unique(parts).tolist():
                buffers[part].append(to_block(part, batch.filter(parts == part)))
                if sum(len(chunk.chance) for chunk in buffers[part]) >= ROWS_PER_SORT:
                    yield from sort_and_serialize(buffers.pop(part))
        for chunks in buffers.values():
            yield from sort_and_serialize(chunks)

    return materialize(rows.mapInArrow(pack_partition, "block binary")).rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _grow_across_tasks(
    blocks: RDD, models: Mapping[Hashable, BoostingState], trees: int
) -> None:
    """Run ``trees`` boosting iterations for each model, applying each finished tree to the cached rows once.

    Full blocks are re-cached only at checkpoints. In between, the fields that trees update are cached separately.
    """
    blocks = fixed = recent = _persist_blocks(blocks)
    cached = {fixed}
    try:
        find_splits = (
            _split_on_driver
            if _count_histogram_bins(blocks, models) <= MAX_BINS_FOR_DRIVER
            else _split_on_executors
        )
        for iteration in range(trees):
            if iteration:
                updated = _apply_trees(
                    blocks, {model: state.trees[-1] for model, state in models.items()}
                )
                if iteration % TREES_PER_CHECKPOINT:
                    recent = _persist_blocks(updated.map(_recent_fields))
                else:
                    consolidated = _persist_blocks(_consolidate_blocks(updated))
                    cached.add(consolidated)
                    fixed, recent = (
                        _persist_blocks(consolidated.map(getter))
                        for getter in (_fixed_fields, _recent_fields)
                    )
                    fixed.checkpoint()
                    recent.checkpoint()
                cached |= {fixed, recent}
                blocks = fixed.zip(recent).map(
                    lambda pair: _fixed_fields(pair[0]) + pair[1]
                )
            for splits in find_splits(blocks, models):
                for model, state in models.items():
                    state.add_level(splits[model])
                for stale in cached - {fixed, recent}:
                    cached.remove(stale.unpersist())
    finally:
        for rdd in cached:
            rdd.unpersist()


def _persist_blocks(blocks: RDD) -> RDD:
    # Unless both RDDs use an unbatched serializer, every zip reserializes them through Python.
    return blocks._reserialize(CPickleSerializer()).persist(_BLOCK_STORAGE)


def _count_histogram_bins(blocks: RDD, models: Mapping[Hashable, BoostingState]) -> int:
    """Count the root-level histogram bins across all tasks."""
    bin_counts = {model: sum(state.level.widths) for model, state in models.items()}
    task_models = blocks.mapPartitions(
        lambda partition: {
            model for block in partition for model in Block(*block).models
        }
    )
    return task_models.map(bin_counts.get).sum()


def _apply_trees(blocks: RDD, trees: Mapping[Hashable, Tree]) -> RDD:
    pickled_funcs = _pickled(
        freeze_loaded_modules, Tree._make, Block._make, Block.after
    )
    packed_trees = {model: tuple(tree) for model, tree in trees.items()}

    def update_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        freeze, as_tree, as_block, update_block = pickle.loads(pickled_funcs)
        freeze()
        finished_trees = {model: as_tree(tree) for model, tree in packed_trees.items()}
        return (
            tuple(update_block(as_block(block), finished_trees)) for block in partition
        )

    return blocks.mapPartitions(update_partition)


def _consolidate_blocks(blocks: RDD) -> RDD:
    return blocks.map(lambda block: tuple(Block(*block).settled()))


def _iter_levels(
    models: Mapping[Hashable, BoostingState],
) -> Iterator[dict[Hashable, LevelTask]]:
    """Yield the models' tasks for each level of one tree. Callers must add a level's splits before advancing."""
    for _ in range(max(state.depth for state in models.values())):
        yield {model: state.level for model, state in models.items()}


def _split_on_driver(
    blocks: RDD, models: Mapping[Hashable, BoostingState]
) -> Iterator[dict[Hashable, Splits]]:
    """Yield the best splits for each level from ``_iter_levels``, using histograms collected to the driver."""
    passes = []
    for levels in _iter_levels(models):
        passes.append(_histograms(blocks, levels))
        yield {
            model: best_splits(level, [totals[model] for totals in passes])
            for model, level in levels.items()
        }


def _split_on_executors(
    blocks: RDD, models: Mapping[Hashable, BoostingState]
) -> Iterator[dict[Hashable, Splits]]:
    """Yield the same splits as ``_split_on_driver``, but shuffle histograms by model and collect only the splits.

    Ancestor histograms are read from earlier levels' shuffle output, which is cleaned up once the tree is complete.
    """
    sc, passes = blocks.context, []
    num_tasks = min(len(models), sc.defaultParallelism)
    # A union preserves partitioning only if all its inputs use the same partition function object.
    partition_func = {model: idx for idx, model in enumerate(models)}.get
    for depth, levels in enumerate(_iter_levels(models)):
        histograms = _task_histograms(blocks, levels).mapValues(
            lambda cells, depth=depth: (depth, cells)
        )
        passes.append(histograms.partitionBy(num_tasks, partition_func))
        all_passes = sc.union(passes)
        yield _choose_splits(all_passes, levels)
    all_passes.cleanShuffleDependencies()


@cache
def _pickled(*functions: Callable) -> bytes:
    """Pickle and cache the functions used by every pass. Re-pickling them each time would leave the cluster idle."""
    return cloudpickle.dumps(functions)


def _choose_splits(
    histograms: RDD, levels: Mapping[Hashable, LevelTask]
) -> dict[Hashable, Splits]:
    pickled_funcs = _pickled(
        freeze_loaded_modules, unpack_levels, best_splits, add_cells
    )
    packed_levels = pack_levels(levels)

    def choose_partition_splits(partition: Iterator[tuple]) -> Iterator[tuple]:
        freeze, unpack, find_splits, merge = pickle.loads(pickled_funcs)
        freeze()
        level_by_model = unpack(packed_levels)
        cells_by_model = defaultdict(lambda: defaultdict(list))
        for model, (depth, cells) in partition:
            cells_by_model[model][depth].append(cells)
        for model, partials in cells_by_model.items():
            yield model, tuple(
                find_splits(
                    level_by_model[model],
                    [merge(partials[depth]) for depth in sorted(partials)],
                )
            )

    return {
        model: Splits(*splits)
        for model, splits in histograms.mapPartitions(choose_partition_splits).collect()
    }


def _histograms(
    blocks: RDD, levels: Mapping[Hashable, LevelTask]
) -> dict[Hashable, np.ndarray]:
    """Sum each model's histograms over all its blocks in a single pass."""
    cells_by_model = defaultdict(list)
    for model, cells in _task_histograms(blocks, levels).collect():
        cells_by_model[model].append(cells)
    return {model: add_cells(partials) for model, partials in cells_by_model.items()}


def _task_histograms(blocks: RDD, levels: Mapping[Hashable, LevelTask]) -> RDD:
    """Return partial histograms as (model, ``filled_cells``) pairs, at most ``MERGE_FAN_IN`` per model."""
    pickled_funcs = _pickled(
        freeze_loaded_modules, unpack_levels, Block._make, sum_histograms, filled_cells
    )
    packed_levels = pack_levels(levels)

    def aggregate_partition(
        partition_id: int, partition: Iterator[tuple]
    ) -> Iterable[tuple]:
        freeze, unpack, as_block, build_histograms, to_sparse = pickle.loads(
            pickled_funcs
        )
        freeze()
        sums = build_histograms(map(as_block, partition), unpack(packed_levels))
        return [
            ((partition_id, model), to_sparse(histogram))
            for model, histogram in sums.items()
        ]

    def rekey_for_merge(record: tuple) -> tuple:
        (partition_id, model), cells = record
        return (partition_id // MERGE_FAN_IN, model), cells

    def merge(*histograms: tuple) -> tuple:
        return filled_cells(add_cells(histograms))

    # Adjacent partitions hold the same models. treeReduce would mix models and shuffle several times as much data.
    partials = blocks.mapPartitionsWithIndex(aggregate_partition)
    while (num_tasks := partials.getNumPartitions()) > MERGE_FAN_IN:
        partials = partials.map(rekey_for_merge).reduceByKey(
            merge, math.ceil(num_tasks / MERGE_FAN_IN), itemgetter(0)
        )
    return partials.map(lambda record: (record[0][1], record[1]))
