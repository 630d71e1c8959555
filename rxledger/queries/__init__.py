"""Expose each job and report as a function that takes a SparkSession and a folder of input tables.

Queries need no other setup. Any output is written to a new folder under ``spark.checkpoint.dir``; to set the
output paths, call the job in ``plans`` or ``streaming`` directly. The ``*_sql`` modules contain equivalent
DuckDB SQL, which the tests use as reference implementations.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxledger.queries import (
    cohorts,
    cost_model,
    curation,
    reports,
    requests,
    segments,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            curation,
            reports,
            cohorts,
            segments,
            cost_model,
            requests,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
