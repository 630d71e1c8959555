"""Reducing Python worker overhead in jobs with thousands of short tasks."""

import gc
import sys

from pyspark import cloudpickle

# Importing a library leaves more GC-tracked objects than this; running a task doesn't.
MAX_TRACKED_OBJECTS = 20_000


def freeze_loaded_modules() -> None:
    """Exclude a worker's loaded libraries from garbage collection. Call this at the start of a task.

    Workers run garbage collection after every task, and scanning pandas alone takes longer than a short task.
    Nothing more is frozen until further libraries are loaded, so garbage from later tasks is still collected.
    """
    if len(gc.get_objects()) > MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
