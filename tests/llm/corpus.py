"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.runtime import records_to_dataframe

# Names that collide with the operators' temporary or output columns.
CLASHING_COLUMNS = (
    "_result",
    "_value",
    "_found",
    "doc",
    "id",
    "digest",
    "line",
    "key",
    "rank",
    "count",
    "words",
    "fingerprint",
    "Size",
    "score",
    "toxic",
    "coverage",
    "odd.name",
)


def prose(
    seed: int, word_count: int, syllables: str = "ka lo mi tu ren sha vo ni pel dra"
) -> str:
    """Generate ``word_count`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text into lowercase words. Matches the operators' tokenization for text without combining marks."""
    return re.findall(r"[^\W_]+", (text or "").lower())


LONG_TEXT = prose(-1, 120_000)

# (doc_id, text) pairs covering nulls, blanks, a very long text, a duplicate row, and one ID with two texts.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n"),
    (9004, LONG_TEXT),
    (9005, prose(9005, 60)),
    (9005, prose(9005, 60)),
    (9006, prose(9006, 60)),
    (9006, prose(9007, 60)),
    (None, prose(9008, 60)),
    (-9009, "Ünï 😀 çode — 42 \x00"),
]


def documents(
    spark: SparkSession, pairs: Iterable[tuple], **columns: Iterable
) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text) pairs, extra string ``columns`` and ``CLASHING_COLUMNS``."""
    records = [
        dict(zip(["doc_id", "text", *columns], (*pair, *extras)))
        for pair, *extras in zip(pairs, *columns.values())
    ]
    schema = ", ".join(
        ["doc_id bigint", *(f"{name} string" for name in ("text", *columns))]
    )
    return (
        records_to_dataframe(spark, records, schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")))
    )


def distinct_sorted_by_id(pairs: Iterable[tuple]) -> list[tuple]:
    """Deduplicate (doc_id, text) pairs and sort them by ID, nulls first."""
    return sorted(
        set(pairs), key=lambda pair: (pair[0] is not None, pair[0], pair[1] or "")
    )
