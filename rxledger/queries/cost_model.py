"""Queries for preparing training data and for training and evaluating the cost-per-claim model.

Evaluation queries load the saved model, training it first if it does not exist yet.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import evaluation, features
from rxledger.operators.cost_model import CostModel
from rxledger.operators.features import FEATURES, TARGET, build_training_set
from rxledger.plans.landing import unpack_deliveries
from rxledger.plans.training import (
    TrainingFile,
    backtest,
    cross_validate,
    model_summary,
    split_training_set,
    train_from_csvs,
)
from rxledger.queries.inputs import (
    read_delivered_files,
    ensure_trained_model,
    read_uncleaned_claims,
)
from rxledger.runtime import map_concurrently, new_folder, records_to_dataframe
from rxledger.sources.deliveries import Delivery, list_deliveries
from rxledger.sources.model_store import load_cost_model


def _load_trained_model(spark: SparkSession, tables_dir: str) -> CostModel:
    return load_cost_model(spark, ensure_trained_model(spark, tables_dir))


def prepare_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the model's features and target, excluding the top 0.5% of rows by cost per claim."""
    return build_training_set(read_uncleaned_claims(spark, tables_dir))


def target_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the outlier cutoff and the target's count, range and mean after outlier removal."""
    return features.compute_target_stats(read_uncleaned_claims(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each row to the training split or the 20% holdout split."""
    return features.train_test_split(prepare_training_set(spark, tables_dir)).select(
        "row_id", TARGET, "split"
    )


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the integer code for each state, specialty, drug type and drug in the training set."""
    return features.build_category_codes(prepare_training_set(spark, tables_dir))


def train_cost_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Force a retrain with cross-validation, save the model, and return its saved metadata as one row."""
    schema = (
        "target string, model_version string, features array<string>, prepared_rows bigint, train_size bigint, "
        "test_size bigint, mae double, r2 double, cv_r2_mean double, cv_r2_std double, "
        "importances array<double>, trained_at string"
    )
    return records_to_dataframe(
        spark,
        [model_summary(spark, ensure_trained_model(spark, tables_dir, anew=True))],
        schema,
    )


def model_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the saved model's metadata, training data source and metrics without retraining."""
    schema = (
        "model_type string, target string, features array<string>, categorical_features array<string>, "
        "numerical_features array<string>, mae double, r2 double, cv_r2_mean double, cv_r2_std double, "
        "train_size bigint, test_size bigint, feature_importance array<struct<feature: string, importance: double>>, "
        "trained_at string, data_source string, model_version string"
    )
    return records_to_dataframe(
        spark, [model_summary(spark, ensure_trained_model(spark, tables_dir))], schema
    )


def train_from_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a separate model for each delivered CSV file, regardless of column order."""
    claim_files, claim_lines = read_delivered_files(spark, tables_dir)
    folder = new_folder(spark, "delivery_models")

    def prepare_training_file(delivery: Delivery) -> TrainingFile:
        [csv_path] = unpack_deliveries(claim_lines, [delivery], f"{folder}/files")
        data_source = f"{delivery.file_name}, delivery {delivery.file_id}"
        return TrainingFile(csv_path, f"{folder}/model_{delivery.file_id}", data_source)

    deliveries = list_deliveries(claim_files)
    summaries = train_from_csvs(
        spark, map_concurrently(spark, prepare_training_file, deliveries)
    )
    schema = (
        "file_id bigint, data_year int, prepared_rows bigint, drug_count bigint, mean_target double, status string, "
        "train_size bigint, test_size bigint, mae double, r2 double, cv_r2_mean double, cv_r2_std double, "
        "importances array<double>, model_path string"
    )
    return records_to_dataframe(
        spark,
        [
            asdict(delivery) | summary
            for delivery, summary in zip(deliveries, summaries)
        ],
        schema,
    )


def cross_validate_cost_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 5-fold cross-validation on the training split and return per-fold metrics."""
    schema = (
        "fold int, fold_rows bigint, fit_rows bigint, squared_error double, squared_deviation double, "
        "r2 double, r2_mean double, r2_std double"
    )
    return records_to_dataframe(
        spark, cross_validate(read_uncleaned_claims(spark, tables_dir)), schema
    )


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the saved model's feature importances."""
    return _load_trained_model(spark, tables_dir).feature_importance()


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the saved model's prediction and residual for each holdout row."""
    _, test_df = split_training_set(read_uncleaned_claims(spark, tables_dir))
    predictions = _load_trained_model(spark, tables_dir).predict(test_df)
    return predictions.select(
        "row_id",
        *FEATURES,
        TARGET,
        "prediction",
        evaluation.residual().alias("residual"),
    )


def holdout_metrics_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the saved model's holdout metrics, overall and by state, specialty and drug type."""
    return evaluation.metrics_by_group(holdout_predictions(spark, tables_dir))


def calibrate_prediction_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each holdout row's 90% conformal prediction interval and whether the fixed band covers its target."""
    return evaluation.conformal_bounds(holdout_predictions(spark, tables_dir))


def prescriber_excess_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each prescriber's actual spend with the saved model's prediction for the drugs they prescribe."""
    features_df = build_training_set(
        read_uncleaned_claims(spark, tables_dir),
        keep=["prescriber_npi", "total_drug_cost"],
    )
    return evaluation.excess_spend(
        _load_trained_model(spark, tables_dir).predict(features_df)
    )


def backtest_cost_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest the saved model on each prior year, applying that year's own outlier cutoff."""
    return backtest(
        *read_delivered_files(spark, tables_dir), _load_trained_model(spark, tables_dir)
    )
