"""Exact and fuzzy line deduplication, keeping the first occurrence and using only built-in Spark functions.

This is a partition-based similarity join (Pass-Join; Li, Deng, Wang and Feng, 2011). Each line is indexed by
``max_edits + 1`` segments, so a near-duplicate contains one of them unchanged at a nearby offset. Each line
probes the index with only those substrings, and the candidates are verified by bit-parallel edit distance.

The index is partitioned by length. Lengths that differ only below their three leading bits form a class and are
segmented the same way, with leading segments anchored to the start of the line and trailing ones to its end. For
two edits this takes five probes per class, compared with twelve or more for an index per exact length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.generators import inline_struct
from rxledger.llm.edit_distance import (
    MAX_THRESHOLD,
    bigram_sketch,
    edit_distance_within,
    let,
    may_be_within_distance,
)
from rxledger.llm.rows import (
    doc_key,
    grid_column,
    grid_row,
    sanitize_text,
    join_results,
)
from rxledger.operators.keys import broadcast_if_small
from rxledger.runtime import materialize, run_concurrently

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class LineDedupSettings:
    """Matching thresholds and skew handling for line deduplication.

    Lines of at least ``min_length`` characters match within ``max_edits``; shorter lines must match exactly.
    A segment bucket with more than ``block_size`` distinct lines is split into blocks of that size.
    """

    max_edits: int = 2
    min_length: int = 24
    block_size: int = 256

    def __post_init__(self):
        if (
            not 0 <= self.max_edits <= min(MAX_THRESHOLD, self.min_length - 1)
            or self.block_size < 1
        ):
            raise ValueError(
                f"max_edits must be from 0 to {MAX_THRESHOLD} and below min_length, block_size positive."
            )


def _explode_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per non-blank line: its corpus position (``place``), trimmed ``line`` and 128-bit ``digest``."""
    raw_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "piece")
    line = F.trim("piece", F.lit(_WHITESPACE_CHARS))
    digest = F.struct(
        F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low")
    )
    return (
        docs.select(
            doc_key(id_col, text_col).alias("doc"),
            sanitize_text(text_col).alias("text"),
        )
        .select("doc", raw_lines)
        .select(
            F.struct("doc", "line_no").alias("place"),
            F.explode(F.array(line)).alias("line"),
        )
        .filter(F.col("line") != "")
        .withColumn("digest", digest)
    )


def _length_class(length: Column, settings: LineDedupSettings) -> Column:
    """Return the lower bound of the class containing ``length``, or null if it is too short for fuzzy matching."""
    step = F.pow(F.lit(2), F.greatest(F.floor(F.log2(length)) - 2, F.lit(0))).cast(
        "int"
    )
    return F.when(
        length >= settings.min_length,
        F.greatest(length - length % step, F.lit(settings.min_length)),
    )


def _with_probe_keys(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Explode each line into one row per length class it can match, with the probe ``keys`` for that class.

    In the line's own class (``is_own``), the first ``max_edits + 1`` keys are its segments. A near-duplicate
    always has an unchanged segment with no more edits on either side than there are segments on that side,
    which bounds how far the segment can shift.
    """
    max_edits = settings.max_edits
    length = F.col("length")
    length_class = F.col("length_class")
    classes = F.array_distinct(
        F.array(
            *(
                _length_class(length + delta, settings)
                for delta in range(-max_edits, max_edits + 1)
            )
        )
    )
    segment_len = F.floor(length_class / (max_edits + 1)).cast("int")

    def build_key(segment: int, shift: int) -> Column:
        start = (
            segment * segment_len
            if 2 * segment <= max_edits
            else length - (max_edits + 1 - segment) * segment_len
        )
        return F.xxhash64(
            length_class,
            F.lit(segment),
            F.substring("line", start + shift + 1, segment_len),
        )

    shifts = sorted(range(-max_edits, max_edits + 1), key=abs)
    keys = [
        build_key(i, shift)
        for shift in shifts
        for i in range(max_edits + 1)
        if abs(shift) <= min(i, max_edits - i)
    ]
    with_length = lines.select(
        "*", F.explode(F.array(F.length("line"))).alias("length")
    )
    probes = with_length.withColumn("length_class", F.explode(classes))
    is_own_class = length_class.eqNullSafe(_length_class(length, settings))
    can_fuzzy_match = length >= settings.min_length
    return probes.filter(
        is_own_class | can_fuzzy_match & length_class.isNotNull()
    ).withColumns(
        {"is_own": is_own_class, "keys": F.when(can_fuzzy_match, F.array(*keys))}
    )


def _find_candidate_lines(lines: DataFrame, hashed: DataFrame) -> DataFrame:
    """Return the first occurrence of each line that shares a key with a different line, along with its ``sketch``.

    Candidates are found by shuffling only hashes, so the text of most lines is never shuffled.
    """
    keys = hashed.select("digest", "place", F.explode("keys").alias("key"))
    key_flags = keys.groupBy("key").agg(
        (F.min("digest.high") < F.max("digest.high")).alias("is_shared")
    )
    shared_keys = broadcast_if_small(
        materialize(key_flags.filter("is_shared").select("key"))
    )
    first_occurrences = (
        keys.join(shared_keys, "key", "left_semi")
        .groupBy("digest")
        .agg(F.min("place").alias("place"))
    )
    candidate_lines = lines.join(
        broadcast_if_small(materialize(first_occurrences.drop("digest"))),
        "place",
        "left_semi",
    )
    return materialize(
        candidate_lines.distinct().withColumn("sketch", bigram_sketch(F.col("line")))
    )


def _verify_candidates(
    candidate_pairs: DataFrame, candidate_lines: DataFrame, distance: Column
) -> DataFrame:
    """For each ``probe``, return the earliest ``indexed`` line within the edit distance threshold as ``match``."""
    pairs = candidate_pairs.select(
        F.col("probe.place").alias("place"), F.col("indexed.place").alias("earlier")
    ).distinct()
    texts = candidate_lines.select("place", "line")
    text_pairs = pairs.join(texts.toDF("earlier", "earlier_line"), "earlier").join(
        texts, "place"
    )
    verified = text_pairs.select(
        "place", "earlier", inline_struct(F.struct(distance))
    ).filter(F.col("distance").isNotNull())
    return verified.groupBy("place").agg(
        F.min(F.struct("earlier", "distance")).alias("match")
    )


def _find_earliest_matches(
    candidate_lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the earliest ``match`` per ``digest`` for lines that are near-duplicates of an earlier, different line.

    Each probe is first compared only with its bucket's head (earliest line). If that matches, no other line in the
    bucket can be a better match, so a large cluster of near-duplicates is resolved without pairwise comparison.
    """
    entry = F.struct("place", "length", "sketch")
    keyed = _with_probe_keys(candidate_lines, settings)
    segments = F.explode(F.slice("keys", 1, settings.max_edits + 1))
    index = keyed.filter("is_own").select(segments.alias("key"), entry.alias("indexed"))
    num_blocks = F.ceil(F.count("*") / settings.block_size).alias("blocks")
    # Materialize the buckets: AQE splits a skewed key only if neither side of the join is an aggregation.
    buckets = materialize(
        index.groupBy("key").agg(F.min("indexed").alias("head"), num_blocks)
    )
    probes = keyed.select(
        F.explode(F.array_distinct("keys")).alias("key"), entry.alias("probe")
    ).join(buckets, "key")
    probes = materialize(probes.filter(F.col("head.place") < F.col("probe.place")))

    passes_prefilter = (
        F.abs(F.col("probe.length") - F.col("indexed.length")) <= settings.max_edits
    ) & may_be_within_distance(
        F.col("probe.sketch"), F.col("indexed.sketch"), settings.max_edits
    )
    distance = edit_distance_within(
        F.col("line"), F.col("earlier_line"), settings.max_edits
    ).alias("distance")
    head_pairs = probes.withColumnRenamed("head", "indexed").filter(passes_prefilter)
    head_matches = materialize(
        _verify_candidates(head_pairs, candidate_lines, distance)
    )

    grid_shape = [F.col("blocks")] * 2
    unresolved_probes = (
        probes.join(head_matches, F.col("probe.place") == F.col("place"), "left")
        .withColumns(
            {
                "after": F.col("head.place"),
                "before": F.coalesce("match.earlier", "probe.place"),
            }
        )
        .filter(F.col("after") < F.col("before"))
        .select(
            "key",
            F.explode(grid_column("probe.place", *grid_shape)).alias("cell"),
            "probe",
            "before",
        )
    )
    non_head_entries = (
        index.join(buckets, "key")
        .filter(F.col("indexed.place") > F.col("head.place"))
        .select(
            "key",
            F.explode(grid_row("indexed.place", *grid_shape)).alias("cell"),
            "indexed",
        )
    )
    is_earlier = F.col("indexed.place") < F.col("before")
    candidate_pairs = unresolved_probes.join(non_head_entries, ["key", "cell"]).filter(
        passes_prefilter & is_earlier
    )
    matches = head_matches.unionByName(
        _verify_candidates(candidate_pairs, candidate_lines, distance)
    )
    return (
        matches.join(candidate_lines, "place")
        .groupBy("digest")
        .agg(F.min("match").alias("match"))
    )


def find_duplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: LineDedupSettings = LineDedupSettings(),
) -> DataFrame:
    """Return every line that duplicates an earlier one, where order is by document id, then zero-based ``line_no``.

    Each row has the ``doc`` key (id and digest), plus ``match_id``, ``match_line_no`` and ``distance`` for the
    earliest matching line, which may itself be a duplicate. Leading and trailing whitespace is ignored.
    """
    lines = _explode_lines(docs, id_col, text_col)
    hashed = materialize(
        _with_probe_keys(lines, settings).select("place", "digest", "is_own", "keys")
    )
    occurrences = hashed.filter("is_own").select("digest", "place")
    first_occurrence = F.struct(
        F.min("place").alias("earlier"), F.lit(0).alias("distance")
    )
    digest_counts = occurrences.groupBy("digest").agg(
        first_occurrence.alias("match"), F.count("*").alias("copies")
    )
    exact_matches, fuzzy_matches = run_concurrently(
        docs.sparkSession,
        lambda: materialize(digest_counts.filter(F.col("copies") > 1).drop("copies")),
        lambda: materialize(
            _find_earliest_matches(_find_candidate_lines(lines, hashed), settings)
        ),
    )
    matches = materialize(
        exact_matches.unionByName(fuzzy_matches)
        .groupBy("digest")
        .agg(F.min("match").alias("match"))
    )
    duplicates = occurrences.join(broadcast_if_small(matches), "digest").filter(
        F.col("match.earlier") < F.col("place")
    )
    return duplicates.select(
        "place.doc",
        "place.line_no",
        F.col("match.earlier.doc.id").alias("match_id"),
        F.col("match.earlier.line_no").alias("match_line_no"),
        "match.distance",
    )


def remove_duplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: LineDedupSettings = LineDedupSettings(),
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from each text and list them in ``removed_lines``.

    Blank lines and null or empty texts are preserved. A text with all its lines removed becomes empty.
    Lines are compared in full, regardless of length. Rows with the same id and text are not deduplicated
    against each other.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        def rebuild_text(lines: Column) -> Column:
            kept_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), result["lines"]["line_no"]
            )
            return F.array_join(
                F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        text = F.when(result.isNull(), F.col(text_col)).otherwise(
            let(F.split(sanitize_text(text_col), "\n"), rebuild_text)
        )
        return {text_col: text, "removed_lines": F.coalesce(result["lines"], F.array())}

    duplicates = find_duplicate_lines(docs, id_col, text_col, settings)
    removed_lines = F.sort_array(
        F.collect_set(F.struct(*duplicates.columns[1:]))
    ).alias("lines")
    per_doc = materialize(duplicates.groupBy("doc").agg(removed_lines))
    return join_results(
        docs, doc_key(id_col, text_col), per_doc, build_columns, may_broadcast=False
    )
