"""Standardize prescriber profiles and project them onto their principal components.

Fitting is a single aggregation whose size depends only on the number of features. Applying a fitted model
uses only column arithmetic.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.runtime import records_to_dataframe

PROFILE_FEATURES = (
    "total_spend",
    "total_claims",
    "avg_cost_per_claim",
    "unique_drugs",
    "brand_ratio",
    "spend_per_drug",
)
SCALED_FEATURES = tuple(f"z_{name}" for name in PROFILE_FEATURES)


@dataclass(frozen=True)
class ScalerModel:
    """The mean and population standard deviation (0 if constant) of each profile feature."""

    means: list[float]
    deviations: list[float]
    prescribers: int

    def apply(self, profiles: DataFrame) -> DataFrame:
        """Add z-scores as ``z_`` columns. Nulls and constant features scale to 0."""
        z_scores = [
            (
                F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
                if stddev
                else F.lit(0.0)
            )
            for name, mean, stddev in zip(PROFILE_FEATURES, self.means, self.deviations)
        ]
        return profiles.withColumns(dict(zip(SCALED_FEATURES, z_scores)))


def fit_scaler(profiles: DataFrame) -> ScalerModel:
    """Compute the mean and standard deviation of each feature, ignoring nulls."""
    means = [F.coalesce(F.avg(name), F.lit(0.0)) for name in PROFILE_FEATURES]
    # Floating-point error can give a constant feature a nonzero standard deviation, so compare min and max instead.
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
        for name in PROFILE_FEATURES
    ]
    return ScalerModel(
        *profiles.agg(F.array(*means), F.array(*stddevs), F.count("*")).first()
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-length principal directions and their explained variance ratios, in descending order of variance."""

    directions: list[list[float]]
    variance_ratios: list[float | None]

    def apply(self, scaled: DataFrame) -> DataFrame:
        """Add the principal component scores as ``pc1``, ``pc2`` and so on."""
        return scaled.withColumns(
            {
                f"pc{component}": sum(
                    F.col(name) * weight
                    for name, weight in zip(SCALED_FEATURES, direction)
                )
                for component, direction in enumerate(self.directions, start=1)
            }
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loading of each feature on each component."""
        records = [
            {
                "component": component,
                "feature": feature,
                "loading": weight,
                "explained_variance_ratio": ratio,
            }
            for component, (direction, ratio) in enumerate(
                zip(self.directions, self.variance_ratios), start=1
            )
            for feature, weight in zip(PROFILE_FEATURES, direction)
        ]
        schema = "component int, feature string, loading double, explained_variance_ratio double"
        return records_to_dataframe(spark, records, schema)


def fit_pca(scaled: DataFrame, n_components: int = 2) -> PrincipalComponents:
    """Compute the covariance matrix's top eigenvectors, each signed so that its largest-magnitude entry is positive."""
    pairs = combinations_with_replacement(SCALED_FEATURES, 2)
    mean_products = scaled.agg(
        *(F.avg(F.col(left) * F.col(right)) for left, right in pairs)
    ).first()
    covariance = np.zeros((len(SCALED_FEATURES),) * 2)
    covariance[np.triu_indices_from(covariance)] = [
        product or 0.0 for product in mean_products
    ]

    variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    directions = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[::-1][:n_components]
    ]
    total = covariance.trace()
    ratios = [
        max(float(variance / total), 0.0) if total else None
        for variance in variances[::-1][:n_components]
    ]
    return PrincipalComponents([direction.tolist() for direction in directions], ratios)
