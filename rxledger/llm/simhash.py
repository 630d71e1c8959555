"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join (Afrati et al., 2012).

Anchors are the codewords of a covering code. Each fingerprint has one home anchor within the covering radius,
and is replicated to all anchors within that radius plus the distance threshold. By the triangle inequality these
include the home anchor of every nearby fingerprint, so comparing each anchor's home fingerprints (the build side,
marked ``resident``) with all its replicas (the probe side) finds every matching pair.

A code over all 64 bits would need about 10,000 replicas for a threshold of 3. Fingerprints that differ in at most
3 bits differ in at most one bit in one of their halves, so each half is covered separately with a threshold of 1,
by a Hamming code of radius 1. This gives 17 replicas per half, distributed over 2**27 anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.arrays import concat_ranges, chunk_by_size
from rxledger.llm.components import connected_components, union_sets
from rxledger.llm.rows import (
    doc_key,
    grid_column,
    grid_row,
    filter_by_keys,
    sanitize_text,
    temp_column_name,
)
from rxledger.operators.keys import broadcast_if_small, first_per_key
from rxledger.runtime import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**16
COMPARISON_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for the shingle length (``shingle_words``) and the largest matching Hamming distance (``max_distance``).

    An anchor that receives more than ``block_size`` fingerprints with the same half is split into blocks of that size.
    """

    shingle_words: int = 3
    max_distance: int = 3
    block_size: int = 512

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.block_size < 1
            or not 0 <= self.max_distance <= 15
        ):
            raise ValueError(
                "shingle_words and block_size must be positive, and max_distance from 0 to 15."
            )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch) // 8
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def fingerprint(
    text_col: str, shingle_words: int = SimHashSettings.shingle_words
) -> Column:
    """Compute a text's SimHash as a signed integer: a bit is 1 if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Duplicate shingles count once per occurrence. A text
    with too few words forms a single shingle, and a null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text.as_py(), shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash(sanitize_text(text_col))


@dataclass(frozen=True)
class CoveringCode:
    """A Hamming code of covering radius 1 on ``width`` bits, where ``width`` is a power of two.

    A value's syndrome is the XOR of the positions of its set bits. Anchors are the codewords (syndrome 0),
    so flipping the bit indexed by the syndrome yields an anchor.
    """

    width: int

    @classmethod
    def for_distance(cls, max_distance: int) -> "CoveringCode":
        """Return the widest code for which matching fingerprints always have a part that differs in at most one bit."""
        return cls(
            next(width for width in (32, 16, 8) if max_distance // (BITS // width) <= 1)
        )

    def parts(self, fingerprint_col: str) -> Column:
        """Split a fingerprint into parts, each tagged with its index in the bits above ``width``."""
        mask = 2**self.width - 1
        parts = [
            F.shiftrightunsigned(fingerprint_col, shift).bitwiseAND(mask)
            for shift in range(0, BITS, self.width)
        ]
        return F.array(
            *(part + (index << self.width) for index, part in enumerate(parts))
        )

    def syndrome(self, part: Column) -> Column:
        """Compute the XOR of the positions of a part's set bits."""
        weights = [2**digit for digit in range(self.width.bit_length() - 1)]
        parity_masks = {
            weight: sum(1 << bit for bit in range(self.width) if bit & weight)
            for weight in weights
        }
        return sum(
            F.bit_count(part.bitwiseAND(mask)) % 2 * weight
            for weight, mask in parity_masks.items()
        )

    def flips(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks of at most two bits that yield an anchor, nearest anchor first."""
        masks = [[1 << position] for position in range(self.width)]
        masks[0].insert(0, 0)
        for low, high in combinations(range(self.width), 2):
            masks[low ^ high].append(1 << low | 1 << high)
        return masks

    def replicate(self, parts: DataFrame) -> DataFrame:
        """Replicate each row to every ``anchor`` within two bits of its ``part``, marking the nearest ``is_home``."""
        mask_table = F.from_json(F.lit(str(self.flips())), "array<array<bigint>>")
        replicas = parts.select(
            "*",
            F.posexplode(mask_table[self.syndrome(F.col("part"))]).alias(
                "place", "flip"
            ),
        )
        anchor_columns = {
            "anchor": F.col("part").bitwiseXOR(F.col("flip")),
            "is_home": F.col("place") == 0,
        }
        return replicas.withColumns(anchor_columns).drop("part", "place", "flip")


def _assign_cells(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign distinct fingerprints to their anchors. Each anchor is one ``cell``, or a grid of cells if skewed."""
    code = CoveringCode.for_distance(settings.max_distance)
    parts = fingerprints.select(
        "fingerprint", F.explode(code.parts("fingerprint")).alias("part")
    )
    skewed_anchors = code.replicate(
        parts.groupBy("part").count().filter(F.col("count") > settings.block_size)
    )
    grids = skewed_anchors.groupBy("anchor").agg(
        F.ceil(
            F.sum(F.when(F.col("is_home"), F.col("count"))) / settings.block_size
        ).alias("height"),
        F.ceil(F.sum("count") / settings.block_size).alias("width"),
    )
    replicas = code.replicate(parts).join(
        broadcast_if_small(materialize(grids)), "anchor", "left"
    )
    # At its home anchor a fingerprint is on both the build and probe sides, so those sharing a home are compared.
    join_sides = F.when(F.col("is_home"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    grid_args = [
        "fingerprint",
        *(F.coalesce(dim, F.lit(1)) for dim in ("height", "width")),
    ]
    grid_cells = F.when(F.col("resident"), grid_row(*grid_args)).otherwise(
        grid_column(*grid_args)
    )
    salted = replicas.withColumn("resident", F.explode(join_sides)).withColumn(
        "place", F.explode(grid_cells)
    )
    return salted.select(
        F.xxhash64("anchor", "place").alias("cell"), "resident", "fingerprint"
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches that are sorted by cell so that no cell spans multiple batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        yield rows[:last_cell_start]
        pending = [rows[last_cell_start:]]
    yield from pending


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare the build-side and probe-side fingerprints within each cell.

    Returns one edge per fingerprint, to the smallest fingerprint in its component, instead of all matching pairs.
    """
    cells, is_build_side, values = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    build_rows = np.flatnonzero(is_build_side)
    probe_rows = np.flatnonzero(~is_build_side)
    starts, ends = (
        np.searchsorted(cells[probe_rows], cells[build_rows], side)
        for side in ("left", "right")
    )
    distinct, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    sizes = ends - starts
    for chunk in chunk_by_size(sizes, COMPARISON_BATCH_SIZE):
        left = np.repeat(build_rows[chunk], sizes[chunk])
        right = probe_rows[concat_ranges(starts[chunk], sizes[chunk])]
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        roots = union_sets(roots, nodes[left[is_match]], nodes[right[is_match]])
    is_non_root = distinct[roots] != distinct
    return pa.record_batch(
        {"a": distinct[roots][is_non_root], "b": distinct[is_non_root]}
    )


def group_fingerprints(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Label each row of the materialized ``df`` with its connected ``component`` of matching ``fingerprint`` values."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch, settings.max_distance)
            for batch in _rebatch_by_cell(batches)
        )

    # Deduplicate first, so any number of exact copies of a text is processed as one fingerprint.
    cells = _assign_cells(df.select("fingerprint").distinct(), settings)
    edges = (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )
    labels = materialize(connected_components(edges).toDF("fingerprint", "component"))
    labelled = df.join(broadcast_if_small(labels), "fingerprint", "left")
    return labelled.withColumn("component", F.coalesce("component", "fingerprint"))


def _assign_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, settings: SimHashSettings
) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, plus its group's ``keeper`` and ``size`` (null for singletons)."""
    simhash = fingerprint(text_col, settings.shingle_words)
    hashed = materialize(
        docs.select(
            doc_key(id_col, text_col).alias("doc"), simhash.alias("fingerprint")
        )
    )
    grouped = group_fingerprints(hashed, settings)
    canonical_doc = F.min(F.struct(F.col("doc.id").isNull(), "doc"))["doc"]
    groups = grouped.groupBy("component").agg(
        canonical_doc.alias("keeper"), F.count("*").alias("size")
    )
    return grouped.join(
        broadcast_if_small(materialize(groups.filter(F.col("size") > 1))),
        "component",
        "left",
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Return the id, hex ``fingerprint``, ``component_id`` and ``component_size`` (in rows) for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own; it is null only if all
    ids are null. Null and empty texts have fingerprint 0 and are matched like any other. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, id_col, text_col, settings).select(
        F.col("doc.id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        F.coalesce("keeper.id", "doc.id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``: the one whose id is the ``component_id``.

    If that row has exact duplicates, only one copy is kept. All columns are preserved.
    """
    grouped = _assign_duplicate_groups(docs, id_col, text_col, settings).filter(
        F.col("size").isNotNull()
    )
    key_counts = grouped.groupBy(
        "doc", (F.col("doc") == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    key = doc_key(id_col, text_col)
    row_col = temp_column_name(docs)
    unique_docs = filter_by_keys(docs, key, duplicate_keys, listed=False)
    canonical = duplicate_keys.filter("stays")
    if canonical.isEmpty():
        return unique_docs
    copies = filter_by_keys(docs, key, canonical, listed=True).select(
        key.alias("doc"), F.struct("*").alias(row_col)
    )
    return unique_docs.union(
        first_per_key(copies, ["doc"], F.col(row_col).cast("string")).select(
            f"{row_col}.*"
        )
    )
