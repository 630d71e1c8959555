"""JSON logging for a single job run."""

import threading
import time
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from rxledger.runtime import new_id, utc_now
from rxledger.sources import files


class RunLog:
    """Tracks a run's parameters, along with the status and duration of the run and each activity.

    The log is persisted on every status change, so a killed run still leaves a record of its progress.
    """

    def __init__(self, spark: SparkSession, folder: str, job: str, parameters: dict):
        run_id = new_id()
        self._spark = spark
        self._path = f"{folder}/{job}_{run_id}.json"
        self._lock = threading.Lock()
        self._run = {
            "run_id": run_id,
            "parameters": parameters,
            "triggered_at": utc_now(),
            "activities": [],
        }

    def run(self) -> AbstractContextManager[None]:
        """Return a context manager that tracks the overall run."""
        return self._timed(self._run)

    def activity(self, name: str, **details) -> AbstractContextManager[None]:
        """Return a context manager that tracks one activity. Activities may run concurrently."""
        return self._timed(self._add(name, details))

    def skip(self, name: str, **details) -> None:
        """Record an activity as skipped."""
        self._update(self._add(name, details), status="skipped", duration_ms=0)

    def _add(self, name: str, details: dict) -> dict:
        entry = {"name": name, **details, "status": "pending"}
        with self._lock:
            self._run["activities"].append(entry)
        return entry

    def _update(self, entry: dict, **values) -> None:
        with self._lock:
            entry.update(values)
            files.write_json(self._spark, self._path, self._run)

    @contextmanager
    def _timed(self, entry: dict) -> Iterator[None]:
        start_time = time.monotonic()
        outcome = {"status": "stopped"}
        self._update(entry, status="running")
        try:
            yield
            outcome = {"status": "success"}
        except Exception as error:
            outcome = {"status": "failed", "error": str(error)}
            raise
        finally:
            self._update(
                entry,
                **outcome,
                duration_ms=round((time.monotonic() - start_time) * 1000),
            )
