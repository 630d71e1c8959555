"""Deterministic pseudo-random values.

Each value is a hash of the row's key, so unlike ``rand`` it is stable across task retries and changes in input
partitioning. Values generated for different purposes are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_uniform(key: str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{purpose}:{seed}"), key), 11
    ) / float(2**53)


def random_int(
    upper_bound: int, key: str, purpose: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer in [0, ``upper_bound``)."""
    return F.floor(random_uniform(key, purpose, seed) * upper_bound).cast("int")
