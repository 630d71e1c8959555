"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import SparkSession

from rxledger.operators.keys import BROADCAST_LIMIT_SETTING
from tests.conftest import sample_tables_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(sample_tables_dir("sf0.01"))


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Return a session that simulates a large corpus by disabling broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    return session
