"""Shared fixtures for the Spark session and input tables."""

import os
import shutil
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rxledger.operators.boosting import Ensemble
from rxledger.operators.cost_model import CostModel
from rxledger.operators.trees import Tree
from rxledger.queries import all_queries
from rxledger.runtime import new_id, records_to_dataframe
from rxledger.session import build_session
from rxledger.sources.lake import Lake
from rxledger.sources.model_store import save_cost_model
from tests.builders import add_file
from tests.compare import rows
from tests.odd_rows import EDGE_CASE_ROWS


def sample_tables_dir(scale: str) -> Path:
    """Return the sample table directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


class QueryResultCache:
    """Cache of query results for one table directory. Each query runs once, and queries may run concurrently."""

    def __init__(self, spark: SparkSession, tables_dir: str, pool: ThreadPoolExecutor):
        self.spark = spark
        self.tables_dir = tables_dir
        self._pool = pool
        self._started: dict[str, Future] = {}

    def start(self, names: Iterable[str]) -> None:
        """Prefetch results by submitting any of the named queries that have not started yet."""
        for name in names:
            if name not in self._started:
                self._started[name] = self._pool.submit(self._run, name)

    def __getitem__(self, name: str) -> list[dict]:
        self.start([name])
        return self._started[name].result()[1]

    def types(self, name: str) -> list[tuple[str, str]]:
        """Return a query's column names and data types."""
        self.start([name])
        return self._started[name].result()[0]

    def _run(self, name: str) -> tuple[list, list[dict]]:
        result_df = all_queries()[name](self.spark, self.tables_dir)
        return result_df.dtypes, rows(result_df)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with one that has a half-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def tables_dir(tmp_path_factory) -> str:
    """Return a directory of the sf0.01 sample tables, each with an extra file of edge-case rows."""
    directory = tmp_path_factory.mktemp("tables")
    for name, records in EDGE_CASE_ROWS.items():
        add_file(directory, name, records)
        shutil.copy(
            sample_tables_dir("sf0.01") / f"{name}.parquet",
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.fixture(scope="session")
def pool() -> Iterator[ThreadPoolExecutor]:
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def results(spark, tables_dir, pool) -> QueryResultCache:
    return QueryResultCache(spark, tables_dir, pool)


@pytest.fixture(scope="session")
def price_list_model(spark, tmp_path_factory) -> str:
    """Save a single-tree cost model and return its directory.

    Above 75 claims, the tree predicts 510 for brand drugs and 70 for generics; otherwise it predicts 505 and -5.
    """
    codes = [
        {"feature": "drug_type", "category": name, "code": code}
        for code, name in enumerate(["brand", "generic"])
    ]
    code_book_df = records_to_dataframe(
        spark, codes, "feature string, category string, code int, row_count bigint"
    )
    tree = Tree(
        features=[2, 4, 4], thresholds=[0, 0, 0], leaves=[505.0, 510.001, -5.0, 70.0]
    )
    ensemble = Ensemble(
        edges=[[], [], [0.5], [], [75.0], []], base=0.0, gains=[0.0] * 6, trees=[tree]
    )
    model_dir = str(tmp_path_factory.mktemp("model"))
    save_cost_model(
        CostModel(code_book_df, ensemble, {"model_version": "0.0.1-test"}), model_dir
    )
    return model_dir


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"), f"test_{new_id()}")


@pytest.fixture
def tiny_partitions(spark) -> SparkSession:
    """Return a session that simulates large tables by splitting small inputs across many tasks and files."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
