"""Fault injection helpers for crashing a job at a chosen step."""

from collections.abc import Callable
from itertools import count


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_on_call(call_number: int, func: Callable) -> Callable:
    """Wrap ``func`` to raise ``SimulatedCrash`` instead of running on call ``call_number`` (1-based)."""
    call_counter = count(1)

    def wrapper(*args):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return func(*args)

    return wrapper
