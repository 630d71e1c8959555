"""Save and load fitted models.

Each cost model version is a subfolder containing ``code_book/`` (Parquet), ``trees.json`` and ``metadata.json``,
which is written last as the commit marker. Readers load the latest complete version, so failed or concurrent saves
don't affect other readers or writers. A segmentation is a single JSON document. Nothing is pickled, so loading
cannot execute arbitrary code.
"""

import re
from dataclasses import asdict

from pyspark.sql import SparkSession

from rxledger.operators.boosting import Ensemble
from rxledger.operators.clustering import Clustering
from rxledger.operators.cost_model import CostModel
from rxledger.operators.scaling import ScalerModel
from rxledger.operators.segments import Segmentation
from rxledger.operators.trees import Tree
from rxledger.runtime import new_id
from rxledger.sources import files

_CODE_BOOK_SCHEMA = "feature string, category string, code int, row_count bigint"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no complete model exists at the given path."""


def save_cost_model(model: CostModel, folder: str) -> None:
    """Save the model as a new version that supersedes earlier ones."""
    spark = model.code_book.sparkSession
    next_version = 1 + max(
        (version for version, _ in _list_model_versions(spark, folder)), default=0
    )
    path = f"{folder}/v{next_version}-{new_id()}"
    model.code_book.write.parquet(f"{path}/code_book")
    files.write_json(spark, f"{path}/trees.json", asdict(model.ensemble))
    files.write_json(spark, f"{path}/metadata.json", model.metadata)


def _list_model_versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Return (version, path) pairs, latest first, including incomplete versions."""
    matches = (
        re.search(r"/v(\d+)-\w+$", path)
        for path in files.list_visible_files(spark, folder)
    )
    return sorted(
        ((int(match[1]), match.string) for match in matches if match), reverse=True
    )


def _find_latest_model(spark: SparkSession, folder: str) -> tuple[str, dict]:
    for _, path in _list_model_versions(spark, folder):
        if (metadata := files.read_json(spark, f"{path}/metadata.json")) is not None:
            return path, metadata
    raise ModelNotFoundError(
        f"No cost model is saved in {folder}. Train one with `python -m rxledger train`."
    )


def has_cost_model(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a complete model version."""
    try:
        return bool(_find_latest_model(spark, folder))
    except ModelNotFoundError:
        return False


def load_metadata(spark: SparkSession, folder: str) -> dict:
    """Load the latest model's metadata, including its evaluation metrics."""
    return _find_latest_model(spark, folder)[1]


def load_cost_model(spark: SparkSession, folder: str) -> CostModel:
    """Load the latest model with its metadata. It remains usable after a newer version is saved."""
    path, metadata = _find_latest_model(spark, folder)
    document = files.read_json(spark, f"{path}/trees.json")
    ensemble = Ensemble(
        **{
            **document,
            "trees": [Tree(*tree_fields) for tree_fields in document["trees"]],
        }
    )
    return CostModel(
        spark.read.schema(_CODE_BOOK_SCHEMA).parquet(f"{path}/code_book"),
        ensemble,
        metadata,
    )


def save_segmentation(
    spark: SparkSession, segmentation: Segmentation, path: str
) -> None:
    """Save the scaler, clusters and cluster names as JSON."""
    files.write_json(spark, path, asdict(segmentation))


def load_segmentation(spark: SparkSession, path: str) -> Segmentation:
    """Load a saved segmentation."""
    document = files.read_json(spark, path)
    if document is None:
        raise ModelNotFoundError(
            f"No segmentation is saved at {path}. Fit one with `python -m rxledger segment`."
        )
    return Segmentation(
        ScalerModel(**document["scaling"]), Clustering(**document["clustering"])
    )
