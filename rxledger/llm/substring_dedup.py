"""Deduplicate text across documents by hashing lines or paragraphs.

Each unit is normalized to its lowercase words and hashed. Digests are grouped across the corpus, the occurrence with
the lowest rank is kept, and the others are removed and reported with their offsets in the original text.

A passage pasted into the middle of a line shares no complete line with its source, so word windows are also treated
as units. Windows start at local minima of the text's hashes (winnowing; Schleimer, Wilkerson and Aiken, 2003), so
every copy of a long passage produces the same windows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.arrays import Words, sizes_to_offsets, chunk_texts, to_list
from rxledger.llm.rows import (
    doc_key,
    sanitize_text,
    temp_column_name,
    with_computed_columns,
    join_results,
)
from rxledger.runtime import materialize

UNIT_DELIMITERS = {"line": r"\n", "paragraph": r"\n(?:[^\S\n]*\n)+"}
# Duplicates within a text chunk of this size are detected before the shuffle.
GROUP_BYTES = 16 * 2**20

_UNIT_SCHEMA = "rank double, id bigint, digest bigint, high bigint, low int, start int, end int, seen boolean"
_CUT_TYPE = "struct<text: string, spans: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Deduplication settings. A ``unit`` is a line or paragraph; those shorter than ``min_words`` are ignored.

    Every duplicate passage of at least ``passage_words`` contains a window of ``window_words``, and at most
    ``passage_words - window_words`` words remain at either end. Set ``window_words=None`` to match whole units only.
    """

    unit: str = "line"
    min_words: int = 1
    window_words: int | None = 40
    passage_words: int = 50

    def __post_init__(self):
        if self.unit not in UNIT_DELIMITERS or self.min_words < 1:
            raise ValueError(
                f"unit must be one of {list(UNIT_DELIMITERS)}, and min_words positive."
            )
        if (
            self.window_words is not None
            and not 1 <= self.window_words <= self.passage_words
        ):
            raise ValueError("window_words must be from 1 to passage_words.")


def _window_starts(
    words: Words, hashes: np.ndarray, settings: SubstringDedupSettings
) -> np.ndarray:
    """Select the minimum-hash window in each passage and return the distinct starting word indices."""
    passage_starts = np.flatnonzero(words.words_left() >= settings.passage_words)
    if settings.window_words is None or not len(passage_starts):
        return passage_starts[:0]
    last_offset = settings.window_words - 1
    num_windows = len(hashes) - settings.window_words + 1
    window_hashes = (
        hashes[:num_windows]
        + 3 * hashes[last_offset // 2 :][:num_windows]
        + 5 * hashes[last_offset:]
    )
    candidates = np.lib.stride_tricks.sliding_window_view(
        window_hashes, settings.passage_words - last_offset
    )
    starts = passage_starts + candidates.argmin(axis=1)[passage_starts]
    return starts[np.diff(starts, prepend=-1) > 0]


def _extract_units(
    texts: pa.Array, settings: SubstringDedupSettings
) -> dict[str, np.ndarray]:
    """Split texts into units and return each unit's text index, 96-bit digest, and start and end offsets."""
    words = Words.of(texts)
    hashes = words.hashes()
    # These offsets are relative to the concatenation of all texts.
    text_bounds = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    word_starts = np.append(
        words.offsets()[:, 0] + np.repeat(text_bounds[:-1], words.counts),
        text_bounds[-1],
    )
    delimiter = re.compile(UNIT_DELIMITERS[settings.unit])
    breaks = [
        offset + match.end()
        for offset, text in zip(text_bounds, to_list(texts))
        for match in delimiter.finditer(text)
    ]
    unit_bounds = np.union1d(text_bounds, np.array(breaks, np.int64))
    unit_word_bounds = np.searchsorted(word_starts, unit_bounds)
    eligible = np.flatnonzero(np.diff(unit_word_bounds) >= settings.min_words)

    window_starts = _window_starts(words, hashes, settings)
    window_ends = window_starts + (settings.window_words or 0)
    first_words = np.append(unit_word_bounds[eligible], window_starts)
    end_words = np.append(unit_word_bounds[eligible + 1], window_ends)
    starts = np.append(unit_bounds[eligible], word_starts[window_starts])
    ends = np.append(unit_bounds[eligible + 1], word_starts[window_ends])
    text_indices = np.searchsorted(text_bounds, starts, "right") - 1

    hash_bytes = hashes.tobytes()
    spans = map(slice, (8 * first_words).tolist(), (8 * end_words).tolist())
    digests = np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(hash_bytes[span]) for span in spans]), np.int64
    )
    return {
        "text": text_indices,
        "high": digests[::2],
        "low": digests[1::2].astype(np.int32),
        "start": (starts - text_bounds[text_indices]).astype(np.int32),
        "end": (
            np.minimum(ends, text_bounds[text_indices + 1]) - text_bounds[text_indices]
        ).astype(np.int32),
    }


def _dense_ranks(keys: pa.RecordBatch) -> np.ndarray:
    """Return each document's dense rank in Spark's sort order. Equal keys get the same rank."""
    columns = [
        keys["rank"],
        keys["id"].is_valid(),
        keys["id"].fill_null(0),
        keys["digest"],
    ]
    rows = np.rec.fromarrays(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    return np.unique(rows, return_inverse=True)[1]


def _extract_ranked_units(
    docs: pa.RecordBatch, settings: SubstringDedupSettings
) -> pa.RecordBatch:
    """Extract units from a batch of documents, flagging those with an earlier occurrence in the batch as ``seen``."""
    unit_batches = []
    for chunk in chunk_texts(docs["text"]):
        units = _extract_units(docs["text"][chunk], settings)
        unit_batches.append(
            pa.record_batch({**units, "text": units["text"] + chunk.start})
        )
    units, keys = pa.concat_batches(unit_batches), docs.drop_columns("text")
    text_index, high, low, start = (
        units[name].to_numpy() for name in ("text", "high", "low", "start")
    )
    position = _dense_ranks(keys)[text_index] << 32 | start
    order = np.lexsort((position, high))
    first_index = np.empty_like(order)
    first_index[order] = order[np.searchsorted(high[order], high[order])]
    seen = (low == low[first_index]) & (position > position[first_index])
    columns = [*keys.take(units["text"]).columns, *units.columns[1:], pa.array(seen)]
    ranked = pa.record_batch(
        columns, [*keys.column_names, *units.column_names[1:], "seen"]
    )
    is_duplicate_row = (position == position[first_index]) & (
        text_index != text_index[first_index]
    )
    return ranked.filter(~is_duplicate_row)


def find_duplicate_units(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank: Column | None = None,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
) -> DataFrame:
    """Return ``doc`` (id and digest), ``start`` and ``end`` for every occurrence of a unit except the first.

    Occurrences are ordered by the numeric ``rank`` (null and NaN last), then by id, then by offset.
    """

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _extract_ranked_units(batch[chunk], settings)
                for chunk in chunk_texts(batch["text"], GROUP_BYTES)
            )

    key = doc_key(id_col, text_col)
    max_rank = F.lit(float("inf"))
    sort_rank = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(F.nanvl(rank.cast("double"), max_rank), max_rank)
    )
    keyed_docs = docs.select(
        sort_rank, key["id"], key["digest"], sanitize_text(text_col)
    ).toDF("rank", "id", "digest", "text")
    # Known duplicates need no further comparison, so salt them to avoid partition skew from frequent units.
    salt = F.when(F.col("seen"), F.hash("id", "digest", "start"))
    occurrence = F.rank().over(
        Window.partitionBy("high", "low", salt).orderBy("rank", "id", "digest", "start")
    )
    units = keyed_docs.mapInArrow(hash_units, _UNIT_SCHEMA).withColumn(
        "repeats", F.col("seen") | (occurrence > 1)
    )
    return units.filter("repeats").select(
        F.struct("id", "digest").alias("doc"), "start", "end"
    )


def _cut(text: str, units: list[dict]) -> dict:
    spans = []
    for unit in units:
        if spans and unit["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], unit["end"])
        else:
            spans.append(unit)
    bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
    return {
        "text": "".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ),
        "spans": spans,
    }


def remove_repeated_text(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank: Column | None = None,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
) -> DataFrame:
    """Remove the text found by ``find_duplicate_units``, and add ``removed_spans`` and ``removed_chars``.

    Spans are sorted, disjoint, zero-based, half-open ranges of code points in the original text. Duplicates within
    a document are also removed. Null, empty and duplicate-free texts are returned unchanged with no spans.
    Identical rows are not deduplicated against each other.
    """

    @F.arrow_udf(_CUT_TYPE)
    def remove_units(texts: pa.Array, units: pa.Array) -> pa.Array:
        results = (
            _cut(text.as_py(), doc_units.as_py()) if doc_units.is_valid else None
            for text, doc_units in zip(texts, units)
        )
        return pa.array(
            results,
            pa.struct({"text": texts.type, "spans": units.type}),
            size=len(texts),
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        removed_chars = F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        )
        return {
            text_col: F.coalesce(result["text"], text_col),
            "removed_spans": spans,
            "removed_chars": removed_chars,
        }

    duplicates = find_duplicate_units(docs, id_col, text_col, rank, settings)
    per_doc = duplicates.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("units")
    )
    join_key = doc_key(id_col, text_col)
    units_col = temp_column_name(docs)
    joined = join_results(
        docs,
        join_key,
        materialize(per_doc),
        lambda match: {units_col: match["units"]},
        may_broadcast=False,
    )
    affected_text = F.when(F.col(units_col).isNotNull(), sanitize_text(text_col))
    return with_computed_columns(
        joined, remove_units(affected_text, units_col), build_output_columns
    ).drop(units_col)
