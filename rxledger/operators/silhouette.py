"""Silhouette scores for measuring cluster separation.

The Euclidean silhouette needs all pairwise distances, so it is computed on a fixed-size sample, which bounds
the broadcast size. Tasks sum distances block by block, and pairs are never materialized as rows.
The squared-Euclidean silhouette needs no pairwise distances, so it covers every prescriber.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.draws import DEFAULT_SEED, random_uniform
from rxledger.functions.numbers import ratio
from rxledger.operators.clustering import Clustering, squared_distances
from rxledger.operators.scaling import SCALED_FEATURES
from rxledger.runtime import materialize

SAMPLE_SIZE = 10_000
MAX_SAMPLE_SIZE = 200_000
MIN_ROWS_PER_TASK = 1_000
# Sized so that one block of distances fits in the CPU cache.
DISTANCES_PER_BLOCK = 50_000


def _uniform_sample(
    scaled: DataFrame, prescriber_count: int, size: int, seed: int
) -> DataFrame:
    """Sample the ``size`` prescribers with the lowest random values."""
    if not 0 < size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"The sample size must be from 1 to {MAX_SAMPLE_SIZE}.")
    rand = random_uniform("prescriber_npi", "silhouette", seed)
    # Prefilter to about twice the sample size. Otherwise, every task would send a full sample to the top-k.
    return (
        scaled.filter(rand < (2 * size + 100) / prescriber_count)
        .orderBy(rand, "prescriber_npi")
        .limit(size)
    )


def sampled_silhouettes(
    scaled: DataFrame,
    clusterings: Sequence[Clustering],
    sample_size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a uniform sample of prescribers with ``clusters`` and ``silhouettes`` arrays, indexed by clustering.

    Each distance is computed once for all clusterings, which must have been fitted on ``scaled``.
    """
    sampled_rows = _uniform_sample(scaled, sum(clusterings[0].sizes), sample_size, seed)
    arrays = {
        "point": F.array(*SCALED_FEATURES),
        "clusters": F.array(*(model.cluster() for model in clusterings)),
    }
    sample = materialize(
        sampled_rows.withColumns(arrays).select("prescriber_npi", *arrays)
    )
    table = sample.select(*arrays).toArrow()
    broadcast = scaled.sparkSession.sparkContext.broadcast(
        [np.stack(column.to_numpy()) for column in table.columns]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute silhouette scores per batch. 3D arrays have shape (prescribers, clusterings, clusters)."""
        points, clusters = broadcast.value
        features = np.ascontiguousarray(points.T)
        cluster_ids = np.arange(clusters.max() + 1)
        membership = clusters[:, :, None] == cluster_ids
        sizes = membership.sum(axis=0)
        weights = membership.reshape(len(points), -1).astype(float)

        def sum_distances(block: np.ndarray) -> np.ndarray:
            squared_dists = sum(
                np.square(x[:, None] - y) for x, y in zip(block.T, features)
            )
            return (np.sqrt(squared_dists) @ weights).reshape(len(block), *sizes.shape)

        for batch in batches:
            batch_points, batch_clusters = (
                np.array(batch[name].to_pylist()) for name in ("point", "clusters")
            )
            blocks = np.array_split(
                batch_points, math.ceil(len(batch) * len(points) / DISTANCES_PER_BLOCK)
            )
            sums = np.concatenate([sum_distances(block) for block in blocks])
            is_member = batch_clusters[:, :, None] == cluster_ids
            peer_counts = (is_member * sizes).sum(axis=2) - 1
            intra_dist = (is_member * sums).sum(axis=2) / np.maximum(peer_counts, 1)
            inter_dist = np.where(
                ~is_member & (sizes > 0), sums / np.maximum(sizes, 1), np.inf
            ).min(axis=2)
            max_dist = np.maximum(intra_dist, inter_dist)
            is_defined = (peer_counts > 0) & (max_dist > 0) & np.isfinite(inter_dist)
            scores = np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=np.zeros_like(max_dist),
                where=is_defined,
            )
            yield batch.drop_columns("point").append_column(
                "silhouettes", pa.array(scores.tolist())
            )

    partitioned = sample.repartition(
        math.ceil(len(table) / MIN_ROWS_PER_TASK), "prescriber_npi"
    )
    return partitioned.mapInArrow(
        score_batches,
        "prescriber_npi string, clusters array<int>, silhouettes array<double>",
    )


def cluster_separation(segmented: DataFrame, clustering: Clustering) -> DataFrame:
    """Return each cluster's mean squared-Euclidean silhouette and how many members fit another cluster better.

    A point's mean squared distance to a cluster's members is its squared distance to their mean plus their variance.
    """
    cluster = F.col("cluster")
    mean_dists = [
        F.col("to_means")[i] + variance
        for i, variance in enumerate(clustering.variances)
    ]
    size = F.lit(clustering.sizes)[cluster]
    intra_dist = ratio(F.array(*mean_dists)[cluster] * size, size - 1)
    inter_dist = F.array_min(
        F.array(*(F.when(cluster != i, dist) for i, dist in enumerate(mean_dists)))
    )
    score = F.coalesce(
        ratio(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)), F.lit(0.0)
    )
    scored = segmented.withColumn(
        "to_means", squared_distances(clustering.means)
    ).withColumn("score", score)
    return scored.groupBy("cluster", "segment").agg(
        F.count("*").alias("prescriber_count"),
        F.avg("score").alias("mean_silhouette"),
        F.count_if(F.col("score") < 0).alias("misfit_count"),
    )
