"""Cost-per-claim regression model: a categorical code book and gradient-boosted trees, fitted together."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.draws import random_int
from rxledger.operators.boosting import (
    BoostingSettings,
    Ensemble,
    TrainingStats,
    ModelsByPart,
    fit_ensembles,
    compute_training_stats,
    predict_with_ensembles,
)
from rxledger.operators.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERICAL_FEATURES,
    TARGET,
    build_category_codes,
    encode,
)
from rxledger.runtime import (
    map_concurrently,
    materialize,
    records_to_dataframe,
    union_all,
)

FOLDS = 5
# A model's ID is the index of its held-out fold. The final model is trained on all folds.
_FINAL = -1


@dataclass(frozen=True)
class CostModel:
    """A fitted model: the category codes learned in training, the tree ensemble and the model metadata."""

    code_book: DataFrame
    ensemble: Ensemble
    metadata: dict[str, Any] = field(default_factory=dict)

    @property
    def version(self) -> str:
        """The model version from the metadata, or 'unknown'."""
        return self.metadata.get("model_version") or "unknown"

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and the unrounded ``prediction`` to a batch or streaming DataFrame with feature columns."""
        return encode(df, self.code_book).withColumn(
            "prediction", self.ensemble.predict("features")
        )

    def feature_importance(self) -> DataFrame:
        """Rank features by their share of the squared error reduction across all tree splits."""
        ranked = sorted(
            zip(FEATURES, self.ensemble.importances),
            key=lambda pair: (-pair[1], pair[0]),
        )
        records = [
            {"feature": feature, "importance": importance, "importance_rank": rank}
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        schema = "feature string, importance double, importance_rank int"
        return records_to_dataframe(self.code_book.sparkSession, records, schema)


@dataclass(frozen=True)
class FitResult:
    """The final model, and the training rows with their ``fold`` and out-of-fold prediction."""

    model: CostModel | None
    out_of_fold: DataFrame | None


@dataclass(frozen=True)
class _Folds:
    """A training set split into folds and encoded for fitting.

    ``coded`` contains each of the ``rows`` once, with its fold as ``part``, encoded with the full training set's codes.
    These sort in the same order as each model's codes, so binning with its training stats recovers that model's codes.
    """

    rows: DataFrame
    code_books: DataFrame
    coded: DataFrame
    sharing: ModelsByPart
    outlines: Mapping[int, TrainingStats]


def fit_cost_model(
    train_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    folds: int = 0,
    final: bool = True,
) -> FitResult:
    """Fit the ``final`` model on all of ``train_df`` and one cross-validation model per fold, in shared passes.

    Each model's code book and bins are built only from its own training rows.
    """
    [result] = fit_cost_models([train_df], settings, folds, final)
    return result


def fit_cost_models(
    train_dfs: Sequence[DataFrame],
    settings: BoostingSettings = BoostingSettings(),
    folds: int = 0,
    final: bool = True,
) -> list[FitResult]:
    """Fit each training set independently, as in ``fit_cost_model``, using the number of passes of a single fit."""
    if not train_dfs:
        return []
    spark = train_dfs[0].sparkSession
    datasets = dict(
        enumerate(
            map_concurrently(
                spark, lambda df: _prepare_folds(df, settings, folds, final), train_dfs
            )
        )
    )
    encoded_dfs = []
    models_by_part = {}
    training_stats = {}
    for i, dataset in datasets.items():
        offset = len(models_by_part)
        encoded_dfs.append(
            dataset.coded.select(
                "row_id", "features", "label", (F.col("part") + offset).alias("part")
            )
        )
        models_by_part |= {
            offset + part: [(i, model) for model in models]
            for part, models in dataset.sharing.items()
        }
        training_stats |= {
            (i, model): stats for model, stats in dataset.outlines.items()
        }
    fitted = fit_ensembles(
        union_all(encoded_dfs), "row_id", settings, training_stats, models_by_part
    )
    ensembles = {
        i: {model: fitted[i, model] for model in dataset.outlines}
        for i, dataset in datasets.items()
    }
    return map_concurrently(
        spark, lambda i: _build_fit_result(datasets[i], ensembles[i]), datasets
    )


def _prepare_folds(
    train_df: DataFrame, settings: BoostingSettings, folds: int, final: bool
) -> _Folds:
    if folds < 2 and (folds or not final):
        raise ValueError("Cross-validation takes at least two folds.")
    model_ids = [_FINAL] * final + list(range(folds))
    models_by_part = {
        fold: [model for model in model_ids if model != fold]
        for fold in range(max(folds, 1))
    }
    with_folds = train_df.withColumn(
        "fold", random_int(len(models_by_part), "row_id", "fold", settings.seed)
    )
    book_ids = F.array_remove(F.lit([_FINAL, *range(folds)]), F.col("fold"))
    code_books = materialize(
        build_category_codes(with_folds, ["fold"], book_ids).withColumnRenamed(
            "book", "model"
        )
    )
    global_codes = code_books.where(F.col("model") == _FINAL).select(
        "feature", "category", "code"
    )
    entries = (
        code_books.drop("code")
        .join(global_codes, ["feature", "category"])
        .select("model", "feature", "code")
    )
    codes = {
        key: group.to_numpy()
        for key, group in entries.toArrow()
        .to_pandas()
        .groupby(["model", "feature"])["code"]
    }
    if len(codes) < (1 + folds) * len(CATEGORICAL_FEATURES):
        raise ValueError(
            "There are too few rows with claims and a cost to fit the model."
        )
    categories = {
        model: [codes[model, feature] for feature in CATEGORICAL_FEATURES]
        for model in model_ids
    }
    labelled = with_folds.select(
        "row_id", *FEATURES, F.col(TARGET).alias("label"), F.col("fold").alias("part")
    )
    numerical_df = labelled.withColumn("features", F.array(*NUMERICAL_FEATURES))
    training_stats = compute_training_stats(
        numerical_df, settings, categories, models_by_part
    )
    return _Folds(
        with_folds,
        code_books,
        encode(labelled, global_codes),
        models_by_part,
        training_stats,
    )


def _build_fit_result(folds: _Folds, fitted: Mapping[int, Ensemble]) -> FitResult:
    """Remap each model's categorical bin edges to its own code book and compute out-of-fold predictions."""
    ensembles = {}
    for model, ensemble in fitted.items():
        category_edges = [
            [code + 0.5 for code in range(len(edges))]
            for edges in ensemble.edges[: len(CATEGORICAL_FEATURES)]
        ]
        ensembles[model] = replace(
            ensemble, edges=category_edges + ensemble.edges[len(category_edges) :]
        )
    final_codes = folds.code_books.where(F.col("model") == _FINAL).drop("model")
    final_model = (
        CostModel(final_codes, ensembles.pop(_FINAL)) if _FINAL in ensembles else None
    )
    if not ensembles:
        return FitResult(final_model, None)
    holdout = encode(
        folds.rows.withColumn("model", F.col("fold")), folds.code_books, by=["model"]
    )
    return FitResult(
        final_model,
        holdout.withColumn(
            "prediction", predict_with_ensembles(ensembles, F.col("model"), "features")
        ),
    )
