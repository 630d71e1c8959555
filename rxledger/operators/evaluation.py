"""Model evaluation metrics. All operators take rows with the target ``cost_per_claim`` and a ``prediction``."""

import statistics
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.claims import DRUG_TYPES
from rxledger.functions.draws import DEFAULT_SEED, random_uniform
from rxledger.functions.generators import explode_dimensions
from rxledger.functions.money import money_sum
from rxledger.functions.numbers import ratio
from rxledger.functions.predictions import fixed_band, round_predicted_cost
from rxledger.operators.features import TARGET, unseen_features
from rxledger.operators.ranking import rows_in_share
from rxledger.operators.selection import kth_smallest
from rxledger.runtime import map_concurrently, materialize

CONFORMAL_COVERAGE = 0.9


def residual() -> Column:
    """Return the actual cost per claim minus the prediction."""
    return F.col(TARGET) - F.col("prediction")


def _in_fixed_band() -> Column:
    return F.col(TARGET).between(*fixed_band(round_predicted_cost(F.col("prediction"))))


def _squared_error() -> Column:
    return F.sum(residual() * residual())


def _squared_deviation() -> Column:
    return F.var_pop(TARGET) * F.count(TARGET)


def _r2() -> Column:
    return F.when(
        F.min(TARGET) < F.max(TARGET), 1 - ratio(_squared_error(), _squared_deviation())
    )


def _accuracy_metrics() -> list[Column]:
    return [
        F.bround(F.avg(F.abs(residual())), 2).alias("mae"),
        F.bround(_r2(), 4).alias("r2"),
    ]


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row count, mean absolute error, R-squared and the fraction of actual costs within the fixed band."""
    coverage = F.avg(_in_fixed_band().cast("int")).alias("band_coverage")
    return predictions.groupBy(*by).agg(
        F.count("*").alias("row_count"), *_accuracy_metrics(), coverage
    )


def metrics_by_group(predictions: DataFrame) -> DataFrame:
    """Compute ``regression_metrics`` overall and per state, specialty and drug type in a single aggregation."""
    dimensions = {
        "all": F.lit("all"),
        "state": "state",
        "specialty": "specialty",
        "drug_type": "drug_type",
    }
    exploded = predictions.select(TARGET, "prediction", explode_dimensions(dimensions))
    return regression_metrics(exploded, ["dimension", "category"])


def fold_scores(out_of_fold: DataFrame, folds: int) -> list[dict]:
    """Return each fold's row counts, sums of squares and R-squared, with its cross-fold mean and standard deviation."""
    fold_metrics = out_of_fold.groupBy("fold").agg(
        F.count("*").alias("fold_rows"),
        _squared_error().alias("squared_error"),
        _squared_deviation().alias("squared_deviation"),
        _r2().alias("r2"),
    )
    metrics_by_fold = {row.fold: row.asDict() for row in fold_metrics.collect()}
    scores = [
        metrics_by_fold.get(fold, {"fold": fold, "fold_rows": 0, "r2": None})
        for fold in range(folds)
    ]
    total_rows = sum(score["fold_rows"] for score in scores)
    r2_values = [score["r2"] for score in scores if score["r2"] is not None]
    r2_summary = {
        "r2_mean": round(statistics.fmean(r2_values), 4) if r2_values else None,
        "r2_std": round(statistics.pstdev(r2_values), 4) if r2_values else None,
    }
    return [
        {**score, "fit_rows": total_rows - score["fold_rows"], **r2_summary}
        for score in scores
    ]


def backtest_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, bias and the number of rows with unseen categories per ``data_year``."""
    return predictions.groupBy("data_year").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.size(unseen_features()) > 0).alias("unseen_rows"),
        F.avg(TARGET).alias("mean_actual"),
        F.avg("prediction").alias("mean_predicted"),
        *_accuracy_metrics(),
    )


def conformal_bounds(
    holdout: DataFrame, coverage: float = CONFORMAL_COVERAGE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute split-conformal prediction intervals per drug type, for comparison with the fixed band.

    A random half of the holdout set calibrates the interval width; the other half measures empirical coverage.
    """
    role = F.when(
        random_uniform("row_id", "calibration", seed) < 0.5, "calibration"
    ).otherwise("check")
    split_df = materialize(
        holdout.select("row_id", "drug_type", TARGET, "prediction", role.alias("role"))
    )

    def calibrate_half_width(drug_type: str) -> Column:
        calibration_df = split_df.filter(
            (F.col("role") == "calibration") & (F.col("drug_type") == drug_type)
        )
        errors = calibration_df.select(F.abs(residual()).alias("error"))
        count = errors.count()
        k = rows_in_share(count + 1, coverage)
        error_quantile = kth_smallest(errors, "error", k, count) if k <= count else None
        return F.when(
            F.col("drug_type") == drug_type, F.lit(error_quantile).cast("double")
        )

    half_width = F.coalesce(
        *map_concurrently(split_df.sparkSession, calibrate_half_width, DRUG_TYPES)
    )
    return split_df.withColumns(
        {
            "half_width": half_width,
            "lower_bound": F.col("prediction") - half_width,
            "upper_bound": F.col("prediction") + half_width,
            "covered": F.abs(residual()) <= half_width,
            "in_fixed_band": _in_fixed_band(),
        }
    )


def excess_spend(predictions: DataFrame) -> DataFrame:
    """Compare each prescriber's actual spend with the expected spend at the predicted cost per claim."""
    actual = money_sum("total_drug_cost")
    expected = F.sum(F.col("total_claims") * round_predicted_cost(F.col("prediction")))
    return (
        predictions.filter(F.col("prescriber_npi").isNotNull())
        .groupBy("prescriber_npi")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("total_claims").alias("total_claims"),
            actual.alias("actual_spend"),
            expected.alias("expected_spend"),
            (actual - expected).alias("excess_spend"),
            F.try_divide(actual, expected).alias("spend_ratio"),
        )
    )
