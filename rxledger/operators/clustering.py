"""K-means on scaled prescriber profiles, and the business names of the clusters."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rxledger.functions.draws import DEFAULT_SEED
from rxledger.operators.scaling import SCALED_FEATURES
from rxledger.runtime import map_concurrently, materialize, choose_task_count

HIGH_VALUE = "High Value Writers"
SPECIALTY_HIGH_COST = "Specialty High Cost"
BRAND_PREFERRERS = "Brand Preferrers"
LOW_ENGAGEMENT = "Low Engagement"

MIN_PROFILES_PER_TASK = 20_000
MAX_PROFILES_PER_TASK = 2_000_000
DEFAULT_TASKS = 64
MAX_ITERATIONS = 300
# K-means stops once no center moves further than this, in standard deviations.
TOLERANCE = 0.005


def squared_distances(centers: Sequence[Sequence[float]]) -> Column:
    """An array of the squared Euclidean distances from a scaled profile to each center."""
    distances = (
        " + ".join(
            f"pow({name} - {float(value)!r}D, 2)"
            for name, value in zip(SCALED_FEATURES, center)
        )
        for center in centers
    )
    return F.expr(f"array({', '.join(distances)})")


def nearest_center(centers: Sequence[Sequence[float]]) -> Column:
    """The index of the nearest center, the lowest on a tie."""
    distances = squared_distances(centers)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@dataclass(frozen=True)
class Clustering:
    """Clusters, numbered by falling mean spend.

    ``centers`` define them. ``means`` are their members' means, and ``variances`` the members' mean squared
    distances from these. There are fewer than ``k`` only if there are fewer distinct profiles.
    """

    k: int
    centers: list[list[float]]
    means: list[list[float]]
    variances: list[float]
    sizes: list[int]
    names: list[str]

    @property
    def within_ss(self) -> float:
        """The sum of all squared distances to the own cluster's mean."""
        return math.fsum(
            variance * size for variance, size in zip(self.variances, self.sizes)
        )

    def cluster(self) -> Column:
        """The cluster of a scaled profile."""
        return nearest_center(self.centers)

    def name_of(self, cluster: Column) -> Column:
        """The segment name of a cluster number."""
        return F.lit(self.names)[cluster]

    def apply(self, scaled: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``segment``."""
        return scaled.withColumn("cluster", self.cluster()).withColumn(
            "segment", self.name_of(F.col("cluster"))
        )


def name_clusters(
    costs_per_claim: Sequence[float], brand_ratios: Sequence[float], typical: float
) -> list[str]:
    """Name clusters, which come in order of falling spend. ``typical`` is the brand ratio of all prescribers.

    The first are the high-value writers, the dearest per claim of the others the specialists, and the last
    of the rest has low engagement. Any between prefer brands, or else have low engagement too.
    """
    names = [
        BRAND_PREFERRERS if ratio >= typical else LOW_ENGAGEMENT
        for ratio in brand_ratios
    ]
    rest = list(range(1, len(names)))
    names[0] = HIGH_VALUE
    if rest:
        dearest = max(rest, key=lambda cluster: costs_per_claim[cluster])
        names[dearest] = SPECIALTY_HIGH_COST
        rest.remove(dearest)
    if rest:
        names[rest[-1]] = LOW_ENGAGEMENT
    return names


def fit_clusterings(
    scaled: DataFrame, prescribers: int, ks: Sequence[int], seed: int = DEFAULT_SEED
) -> list[Clustering]:
    """Cluster all ``prescribers`` rows of ``scaled`` once for each k, the fits running side by side."""
    if prescribers == 0:
        raise ValueError("There are no prescribers to cluster.")
    # MLlib draws its starting points by partition and position. Laying the rows out by their key and number
    # alone makes a rerun find the same clusters, whatever the input files and the size of the cluster.
    tasks = choose_task_count(
        prescribers, DEFAULT_TASKS, MIN_PROFILES_PER_TASK, MAX_PROFILES_PER_TASK
    )
    ordered = scaled.repartition(tasks, "prescriber_npi").sortWithinPartitions(
        "prescriber_npi"
    )
    points = materialize(
        ordered.select(array_to_vector(F.array(*SCALED_FEATURES)).alias("features"))
    )

    def fit(k: int, init_steps: int) -> Clustering:
        # The default block solver fails when it starts with fewer than k centers.
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=init_steps,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            solver="row",
        )
        return _summarize_clusters(
            scaled,
            k,
            [center.tolist() for center in kmeans.fit(points).clusterCenters()],
        )

    def fit_all_clusters(k: int) -> Clustering:
        # One far outlier can use up a whole sampling step of the start, and leave too few centers.
        clustering = fit(k, init_steps=2)
        return clustering if len(clustering.sizes) == k else fit(k, init_steps=k + 1)

    return map_concurrently(scaled.sparkSession, fit_all_clusters, ks)


def _summarize_clusters(
    scaled: DataFrame, k: int, centers: list[list[float]]
) -> Clustering:
    summaries = scaled.groupBy(nearest_center(centers).alias("center")).agg(
        F.count("*").alias("size"),
        F.avg("total_spend").alias("spend"),
        F.avg("avg_cost_per_claim").alias("cost_per_claim"),
        F.avg("brand_ratio").alias("brand_ratio"),
        F.array(*map(F.avg, SCALED_FEATURES)).alias("mean"),
        sum(map(F.var_pop, SCALED_FEATURES)).alias("variance"),
    )
    clusters: list[Row] = sorted(
        summaries.collect(), key=lambda row: (-row.spend, row.center)
    )
    sizes = [row.size for row in clusters]
    typical_brand_ratio = math.fsum(
        row.brand_ratio * row.size for row in clusters
    ) / sum(sizes)
    return Clustering(
        k=k,
        centers=[centers[row.center] for row in clusters],
        means=[row.mean for row in clusters],
        variances=[row.variance for row in clusters],
        sizes=sizes,
        names=name_clusters(
            [row.cost_per_claim for row in clusters],
            [row.brand_ratio for row in clusters],
            typical_brand_ratio,
        ),
    )
