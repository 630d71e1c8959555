"""Train, evaluate and save the cost model."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.draws import DEFAULT_SEED
from rxledger.operators.boosting import BoostingSettings
from rxledger.operators.cost_model import (
    FOLDS,
    CostModel,
    FitResult,
    fit_cost_model,
    fit_cost_models,
)
from rxledger.operators.curation import rename_columns
from rxledger.operators.evaluation import (
    backtest_metrics,
    fold_scores,
    regression_metrics,
)
from rxledger.operators.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERICAL_FEATURES,
    TARGET,
    prepare_features,
    train_test_split,
    build_training_set,
    trim_upper_quantile,
)
from rxledger.runtime import (
    map_concurrently,
    materialize,
    ensure_min_parallelism,
    run_concurrently,
    union_all,
    utc_now,
)
from rxledger.sources.claim_csv import LINE_FEED, parse_header_lines, scan_header_csv
from rxledger.sources.deliveries import (
    Delivery,
    get_latest_deliveries,
    filter_delivery_lines,
)
from rxledger.sources.model_store import load_metadata, save_cost_model
from rxledger.sources.results import stored_by_column

MODEL_TYPE = "GradientBoostingRegressor"
MODEL_VERSION = "1.0.0"
MIN_TRAINING_ROWS = 50


@dataclass(frozen=True)
class TrainingFile:
    """A claims file or folder of part files, its model output folder, and a source label that defaults to the path."""

    csv_path: str
    folder: str
    data_source: str | None = None


def _split(features: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    split_df = train_test_split(features, seed=seed)
    return tuple(
        split_df.filter(F.col("split") == split_name).drop("split")
        for split_name in ("train", "test")
    )


def _split_for_fit(features: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    train, test = _split(features, seed)
    return materialize(ensure_min_parallelism(train, "row_id")), test


def split_training_set(
    claims: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets. Outliers are trimmed before the split."""
    return _split(build_training_set(claims), seed)


def train_model(
    claims: DataFrame,
    folder: str,
    data_source: str,
    settings: BoostingSettings = BoostingSettings(),
    folds: int = FOLDS,
) -> CostModel:
    """Fit on 80% of the claims, evaluate on the test set and by cross-validation, and save the model and metadata.

    ``folds=0`` produces the same model, but without cross-validation scores in its metadata.
    """
    train, test = split_training_set(claims, settings.seed)
    with stored_by_column(ensure_min_parallelism(train, "row_id")) as persisted_train:
        fit = fit_cost_model(persisted_train, settings, folds)
        return _evaluate_and_save(
            fit, persisted_train, test, folder, data_source, settings, folds
        )


def train_from_csv(
    spark: SparkSession,
    csv_path: str,
    folder: str,
    data_source: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    folds: int = FOLDS,
    line_end: str | None = LINE_FEED,
) -> dict:
    """Train as in ``train_model`` on a claims file or folder of part files, resolving columns by header name.

    Returns the training set size and the ``status``: 'too_few_rows', or 'trained' with the ``model_summary`` fields.
    """
    [summary] = train_from_csvs(
        spark, [TrainingFile(csv_path, folder, data_source)], settings, folds, line_end
    )
    return summary


def train_from_csvs(
    spark: SparkSession,
    sources: Sequence[TrainingFile],
    settings: BoostingSettings = BoostingSettings(),
    folds: int = FOLDS,
    line_end: str | None = LINE_FEED,
) -> list[dict]:
    """Train one independent model per file, as in ``train_from_csv``, sharing the training passes across models."""

    def prepare_dataset(
        source: TrainingFile,
    ) -> tuple[dict, tuple[DataFrame, DataFrame] | None]:
        claims = rename_columns(
            scan_header_csv(
                spark, source.csv_path, line_end=line_end, position="row_id"
            )
        )
        # Computing the outlier cutoff takes several passes, so materialize first to parse the lines only once.
        features = trim_upper_quantile(
            materialize(prepare_features(claims, keep=["row_id"]))
        )
        row_count, drug_count, mean_target = features.agg(
            F.count("*"), F.count_distinct("drug_name"), F.avg(TARGET)
        ).first()
        summary = {
            "prepared_rows": row_count,
            "drug_count": drug_count,
            "mean_target": mean_target,
        }
        return summary, (
            _split_for_fit(features, settings.seed)
            if row_count >= MIN_TRAINING_ROWS
            else None
        )

    datasets = map_concurrently(spark, prepare_dataset, sources)
    train_sets = {index: split[0] for index, (_, split) in enumerate(datasets) if split}
    fits = dict(
        zip(train_sets, fit_cost_models(list(train_sets.values()), settings, folds))
    )

    def finalize_model(index: int) -> dict:
        source, (summary, split) = sources[index], datasets[index]
        if not split:
            return {**summary, "status": "too_few_rows"}
        _evaluate_and_save(
            fits[index],
            *split,
            source.folder,
            source.data_source or source.csv_path,
            settings,
            folds
        )
        return {
            **summary,
            "status": "trained",
            **model_summary(spark, source.folder),
            "model_path": source.folder,
        }

    return map_concurrently(spark, finalize_model, range(len(sources)))


def model_summary(spark: SparkSession, folder: str) -> dict:
    """Return the saved model's metadata as a flat record, without reading claims, fitting or writing anything.

    ``importances`` is in feature order, and ``feature_importance`` is sorted by descending importance.
    """
    metadata = load_metadata(spark, folder)
    metrics = metadata.pop("metrics")
    importances = metrics["feature_importance"]
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    return {
        **metadata,
        **metrics,
        "importances": [importances[feature] for feature in metadata["features"]],
        "feature_importance": [
            {"feature": feature, "importance": importances[feature]}
            for feature in ranked_features
        ],
    }


def _evaluate_and_save(
    fit: FitResult,
    train: DataFrame,
    test: DataFrame,
    folder: str,
    data_source: str,
    settings: BoostingSettings,
    folds: int,
) -> CostModel:
    train_size, test_metrics, cv_metrics = run_concurrently(
        train.sparkSession,
        train.count,
        regression_metrics(fit.model.predict(test)).first,
        lambda: fold_scores(fit.out_of_fold, folds)[0] if folds else {},
    )
    metadata = {
        "model_type": MODEL_TYPE,
        "model_version": MODEL_VERSION,
        "target": TARGET,
        "features": list(FEATURES),
        "categorical_features": list(CATEGORICAL_FEATURES),
        "numerical_features": list(NUMERICAL_FEATURES),
        "settings": asdict(settings),
        "metrics": {
            "prepared_rows": train_size + test_metrics.row_count,
            "train_size": train_size,
            "test_size": test_metrics.row_count,
            "mae": test_metrics.mae,
            "r2": test_metrics.r2,
            "cv_r2_mean": cv_metrics.get("r2_mean"),
            "cv_r2_std": cv_metrics.get("r2_std"),
            "feature_importance": dict(zip(FEATURES, fit.model.ensemble.importances)),
        },
        "trained_at": utc_now(),
        "data_source": data_source,
    }
    model = replace(fit.model, metadata=metadata)
    save_cost_model(model, folder)
    return model


def cross_validate(
    claims: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    folds: int = FOLDS,
) -> list[dict]:
    """Cross-validate ``settings`` on the training split. The test set is not used and no model is saved."""
    train, _ = split_training_set(claims, settings.seed)
    fit = fit_cost_model(
        materialize(ensure_min_parallelism(train, "row_id")),
        settings,
        folds,
        final=False,
    )
    return fold_scores(fit.out_of_fold, folds)


def backtest(
    claim_files: DataFrame, claim_lines: DataFrame, model: CostModel
) -> DataFrame:
    """Evaluate a model on each year's latest delivery, preprocessed as in training but with its own outlier cutoff."""

    def build_features(deliveries: list[Delivery], header: str) -> DataFrame:
        claims = rename_columns(
            parse_header_lines(filter_delivery_lines(claim_lines, deliveries), header)
        )
        return prepare_features(claims, keep=["data_year"])

    def prepare_dataset(delivery: Delivery) -> DataFrame:
        # Computing the outlier cutoff takes several passes, so materialize first to parse the lines only once.
        return trim_upper_quantile(
            materialize(build_features([delivery], delivery.header))
        )

    yearly_datasets = map_concurrently(
        claim_lines.sparkSession, prepare_dataset, get_latest_deliveries(claim_files)
    )
    return backtest_metrics(
        model.predict(union_all(yearly_datasets or [build_features([], header="")]))
    )
