"""Deduplication and join helpers that tolerate key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rxledger.runtime import materialize

BROADCAST_LIMIT_SETTING = "spark.rxledger.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 32 * 2**20
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% with 5 million keys.
SIEVE_WORDS = 2**20
PREFILTER_BITS_PER_KEY = 4


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value.

    Spark runs this as a group limit on both sides of the shuffle, so each task shuffles at most one row per
    key, regardless of the number of duplicates. Columns that the caller doesn't use are pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match a key in ``other`` and definite non-matches.

    Only the candidate matches need an exact join. The Bloom filter has a bounded size, so it can be broadcast
    regardless of the number of keys. The key columns must have the same types on both sides.
    """
    return _split_by_hash_match(
        df, F.xxhash64(*keys), other.select(F.xxhash64(*keys).alias("hash"))
    )


def prefilter_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows whose key is definitely unique. Only hashes are shuffled."""
    counts = df.groupBy(F.xxhash64(*keys).alias("hash")).count()
    return _split_by_hash_match(
        df, F.xxhash64(*keys), counts.filter(F.col("count") > 1)
    )


def _split_by_hash_match(
    df: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def word_index(key_hash: Column) -> Column:
        return F.shiftrightunsigned(key_hash, 6 * PREFILTER_BITS_PER_KEY) % SIEVE_WORDS

    def bitmask(key_hash: Column) -> Column:
        offsets = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(PREFILTER_BITS_PER_KEY)
        )
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.call_function("shiftleft", one, offset) for offset in offsets),
        )

    one = F.lit(1).cast("long")
    bloom_filter = hashes.groupBy(word_index(F.col("hash")).alias("_word")).agg(
        F.bit_or(bitmask(F.col("hash"))).alias("_bits")
    )
    joined = df.join(
        F.broadcast(materialize(bloom_filter)),
        word_index(row_hash) == F.col("_word"),
        "left",
    )
    might_match = (
        F.col("_bits").bitwiseAND(bitmask(row_hash)).eqNullSafe(bitmask(row_hash))
    )
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a join's hash table."""
    if isinstance(kind, StringType | BinaryType):
        data_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
    else:
        return F.lit(16)
    return 16 + F.coalesce(data_bytes, F.lit(0))


def broadcast_if_small(df: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast join if the estimated size of ``df`` is within the limit, otherwise a sort-merge join.

    Estimating the size scans ``df``, so it should be stored or materialized. The limit defaults to the session's
    ``spark.rxledger.broadcastLimitBytes``. In the sort-merge join, adaptive execution splits skewed partitions.
    """
    if limit_bytes is None:
        limit_bytes = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)
            )
        )
    size_bytes = (
        df.agg(F.sum(_estimate_bytes(F.struct(*df.columns), df.schema))).first()[0] or 0
    )
    return F.broadcast(df) if size_bytes <= limit_bytes else df.hint("merge")
