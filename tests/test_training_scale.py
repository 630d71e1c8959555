"""Training scalability tests covering storage, data transfer and repeated work."""

from functools import cache, partial

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.draws import random_uniform, random_int
from rxledger.operators import boosting
from rxledger.operators.boosting import BoostingSettings
from rxledger.operators.cost_model import fit_cost_model
from rxledger.operators.curation import rename_columns
from rxledger.operators.trees import Block, LevelTask, Tree, sum_histograms
from rxledger.plans import training
from rxledger.plans.training import TrainingFile, train_from_csv, train_from_csvs
from rxledger.schema import RAW_TYPES
from rxledger.sources import files
from tests.builders import HEADER, make_claim, to_dataframe, add_sequential_ids
from tests.task_metrics import task_metrics

SMALL_MODEL_SETTINGS = BoostingSettings(trees=3, depth=3, numerical_bins=16)


def make_synthetic_training_set(spark, row_count: int, drug_count: int) -> DataFrame:
    cardinalities = {
        "state": 5,
        "specialty": 7,
        "drug_type": 2,
        "drug_name": drug_count,
    }
    categorical_cols = {
        name: random_int(size, "row_id", name).cast("string")
        for name, size in cardinalities.items()
    }
    numeric_cols = {
        name: random_uniform("row_id", name) * 100
        for name in ("total_claims", "total_beneficiaries")
    }
    df = (
        spark.range(row_count, numPartitions=2)
        .toDF("row_id")
        .withColumns(categorical_cols | numeric_cols)
    )
    return df.withColumn(
        "cost_per_claim", F.crc32("drug_name") % 200 + F.col("total_claims")
    )


def test_rows_are_stored_once_for_final_model_and_all_folds(spark, monkeypatch):
    original_grow = boosting._grow_across_tasks
    row_counts = []

    def count_rows(blocks, *args):
        row_counts.append(blocks.map(lambda block: len(Block(*block).chance)).sum())
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "_grow_across_tasks", count_rows)
    fit_cost_model(
        make_synthetic_training_set(spark, 300, 20),
        BoostingSettings(trees=1, depth=1),
        folds=5,
    )
    assert row_counts == [300]


def test_out_of_fold_predictions_match_model_fitted_on_remaining_folds(spark):
    train_df = make_synthetic_training_set(spark, 300, 150)
    out_of_fold_df = fit_cost_model(
        train_df, SMALL_MODEL_SETTINGS, folds=3, final=False
    ).out_of_fold
    predictions = dict(
        out_of_fold_df.filter("fold = 1").select("row_id", "prediction").collect()
    )
    in_fold = F.col("row_id").isin(list(predictions))
    reference_model = fit_cost_model(
        train_df.filter(~in_fold), SMALL_MODEL_SETTINGS
    ).model
    assert len(predictions) == pytest.approx(100, abs=30)
    assert (
        dict(
            reference_model.predict(train_df.filter(in_fold))
            .select("row_id", "prediction")
            .collect()
        )
        == predictions
    )


def test_residuals_beyond_int32_range_do_not_overflow():
    block = Block(
        0,
        [0],
        np.zeros(2, np.uint32),
        [np.array([0, 1])],
        np.array([[2**31 - 1], [5]], np.int32),
    )
    assert block.after({0: Tree([0], [0], [-3.0, 1.0])}).residual.tolist() == [
        [2**31 + 2],
        [4],
    ]


def test_multi_file_training_shares_passes_and_matches_single_file_training(
    spark, tmp_path, monkeypatch
):
    sources = []
    for size in (60, 10, 90):
        claims = [
            make_claim(drug=f"drug {n % (size // 10)}", cost=float(n * size % 701))
            for n in range(size)
        ]
        lines = [
            ",".join(str(claim.get(name) or "") for name in RAW_TYPES)
            for claim in claims
        ]
        (tmp_path / f"{size}.csv").write_text("\n".join([HEADER, *lines]))
        sources.append(
            TrainingFile(f"{tmp_path}/{size}.csv", f"{tmp_path}/model_{size}")
        )
    original_histograms = boosting._task_histograms
    passes = []
    monkeypatch.setattr(
        boosting,
        "_task_histograms",
        lambda *args: passes.append(1) or original_histograms(*args),
    )

    multi_file_results = train_from_csvs(spark, sources, SMALL_MODEL_SETTINGS, folds=2)
    assert [result["status"] for result in multi_file_results] == [
        "trained",
        "too_few_rows",
        "trained",
    ]
    assert len(passes) == SMALL_MODEL_SETTINGS.trees * SMALL_MODEL_SETTINGS.depth
    single_file_result = train_from_csv(
        spark,
        sources[2].csv_path,
        sources[2].folder,
        settings=SMALL_MODEL_SETTINGS,
        folds=2,
    )
    assert multi_file_results[2] | {"trained_at": None} == single_file_result | {
        "trained_at": None
    }


def test_large_histograms_are_not_collected_to_driver_and_produce_same_trees(
    spark, monkeypatch
):
    columns = [
        F.array(random_uniform("id", "a") * 1e4, random_uniform("id", "b") * 1e4),
        random_uniform("id", "label"),
        F.col("id") % 8,
    ]
    train_df = (
        spark.range(80_000)
        .select("id", *columns)
        .toDF("id", "features", "label", "model")
    )
    settings = BoostingSettings(trees=3)
    training_stats = boosting.compute_training_stats(train_df, settings)
    with task_metrics(spark) as metrics:
        executor_ensembles = boosting.fit_ensembles(
            train_df, "id", settings, training_stats
        )
    assert 0 < metrics["resultSize"] < 2**20

    monkeypatch.setattr(boosting, "MAX_BINS_FOR_DRIVER", 10**9)
    assert (
        boosting.fit_ensembles(train_df, "id", settings, training_stats)
        == executor_ensembles
    )


def test_histogram_function_is_pickled_once_for_all_trees(spark, monkeypatch):
    pickle_calls = []

    class PickleCounter:
        def __reduce__(self):
            pickle_calls.append(1)
            return partial, (sum_histograms,)

    monkeypatch.setattr(boosting, "sum_histograms", PickleCounter())
    model = fit_cost_model(
        make_synthetic_training_set(spark, 100, 5), BoostingSettings(trees=2, depth=2)
    ).model
    assert (len(model.ensemble.trees), len(pickle_calls)) == (2, 1)


def test_training_rows_are_staged_as_parquet_and_deleted_after_model_is_saved(
    spark, tmp_path, monkeypatch
):
    input_files = []

    def capture_input_files(train_df, *args):
        input_files.extend(train_df.inputFiles())
        return fit_cost_model(train_df, *args)

    monkeypatch.setattr(training, "fit_cost_model", capture_input_files)
    claims_df = rename_columns(
        to_dataframe(
            spark,
            "raw_claims",
            add_sequential_ids(make_claim(drug=f"{n % 5}", cost=n) for n in range(80)),
        )
    )
    model = training.train_model(
        claims_df, str(tmp_path), "test", BoostingSettings(trees=1, depth=1), folds=2
    )
    assert input_files and all(
        path.endswith(".parquet") and not files.exists(spark, path)
        for path in input_files
    )
    _, test_df = training.split_training_set(claims_df)
    assert (
        len(model.predict(test_df).dropna().collect())
        == model.metadata["metrics"]["test_size"]
        > 0
    )


def test_additional_trees_do_not_repickle_classes(spark, monkeypatch):
    pickle_calls, pickle_counts = [], []

    class PickleCounter:
        def __reduce__(self):
            pickle_calls.append(1)
            return int, ()

    for cls in (Block, LevelTask, Tree):
        monkeypatch.setattr(cls, "mark", PickleCounter(), raising=False)
    monkeypatch.setattr(boosting, "_pickled", cache(boosting._pickled.__wrapped__))
    monkeypatch.setattr(boosting, "MAX_BINS_FOR_DRIVER", 0)
    train_df = spark.range(50).withColumns(
        {"model": F.lit(0), "label": F.col("id") / 2, "features": F.array("label")}
    )
    for tree_count in (2, 2, 4):
        pickle_calls.clear()
        boosting.fit_ensembles(
            train_df, "id", BoostingSettings(trees=tree_count, depth=1)
        )
        pickle_counts.append(len(pickle_calls))
    assert pickle_counts[0] > pickle_counts[1] == pickle_counts[2]
