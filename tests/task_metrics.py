"""Collect result size and shuffle write metrics from Spark tasks."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rxledger.runtime import new_id

METRICS = ("resultSize", "shuffleWriteBytes")


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the ``METRICS`` totals for the jobs run in the block."""
    sc = spark.sparkContext
    job_group = new_id()
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages early, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            totals.update({name: getattr(stage, name)() for name in METRICS})
