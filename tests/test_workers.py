"""Training tasks must leave few objects for the garbage collector to scan in Python workers."""

import gc

from rxledger.operators import boosting
from rxledger.operators.cost_model import fit_cost_model
from rxledger.operators.trees import sum_histograms
from tests.test_training_scale import make_synthetic_training_set


def test_gc_skips_loaded_libraries_but_collects_new_reference_cycles(
    spark, monkeypatch
):
    total_tasks, slow_gc_tasks, leaking_tasks = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )

    def sum_histograms_with_gc_checks(blocks, levels):
        cycle = []
        cycle.append(cycle)
        total_tasks.add(1)
        slow_gc_tasks.add(int(len(gc.get_objects()) > 25_000))
        del cycle
        leaking_tasks.add(int(gc.collect() == 0))
        return sum_histograms(blocks, levels)

    monkeypatch.setattr(boosting, "sum_histograms", sum_histograms_with_gc_checks)
    fit_cost_model(
        make_synthetic_training_set(spark, 100, 5),
        boosting.BoostingSettings(trees=1, depth=2),
    )
    assert (total_tasks.value, slow_gc_tasks.value, leaking_tasks.value) == (4, 0, 0)
