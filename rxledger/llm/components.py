"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in an edge list with integer endpoints ``a`` and ``b``.

    The label is one of the component's nodes; nodes with only self-loops are omitted. Each iteration labels every
    node with the lowest-hash node among itself and its neighbours, then contracts the edges. This removes a constant
    fraction of the nodes, so the number of iterations is logarithmic even for a long chain.
    """
    mappings, edges = [], _normalize_edges(edges)
    for iteration in count():
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        candidates = endpoints.select(
            "node", F.explode(F.array("a", "b")).alias("choice")
        )
        representative = F.min_by("choice", F.xxhash64(F.lit(iteration), "choice"))
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(representative.alias("component"))
            )
        )
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )
        if edges.isEmpty():
            return reduce(
                lambda acc, mapping: _relabel(mapping, "component", acc),
                reversed(mappings),
            )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") < F.col("b")).distinct())


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "label"), column, "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(df.columns)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on node pairs within a task. ``roots`` maps each node to the smallest node in its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
