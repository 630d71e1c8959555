"""Tests for line deduplication by edit-distance join, checked against all-pairs edit distances."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rxledger.llm.edit_distance import (
    bigram_sketch,
    edit_distance_within,
    may_be_within_distance,
)
from rxledger.llm.line_dedup import LineDedupSettings, remove_duplicate_lines
from rxledger.runtime import records_to_dataframe
from tests.compare import rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
)


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    for _ in range(edit_count):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("threshold", [0, 2, 5])
def test_bit_parallel_distance_matches_levenshtein_and_sketch_has_no_false_negatives(
    spark, threshold
):
    rng = random.Random(threshold)
    texts = [
        "".join(rng.choices("ab é", k=rng.choice([0, 1, 3, 9, 90]))) for _ in range(800)
    ]
    records = [
        {"a": text, "b": apply_random_edits(rng, text, rng.randint(0, threshold + 3))}
        for text in texts
    ] + [{"a": "x"}]
    a, b = F.col("a"), F.col("b")
    sketch_filter = may_be_within_distance(
        bigram_sketch(a), bigram_sketch(b), threshold
    )
    pairs_df = records_to_dataframe(spark, records, "a string, b string")
    result_df = pairs_df.select(
        F.levenshtein(a, b), edit_distance_within(a, b, threshold), sketch_filter
    )
    for distance, banded_distance, is_candidate in result_df.collect():
        assert banded_distance == (
            distance if distance is not None and distance <= threshold else None
        )
        assert is_candidate or banded_distance is None


@pytest.mark.parametrize(
    "settings",
    [LineDedupSettings(), LineDedupSettings(max_edits=3, min_length=8, block_size=2)],
    ids=str,
)
def test_removes_only_near_duplicates_of_earlier_lines(at_scale, settings):
    rng = random.Random(7)
    base_lines = [
        prose(length, 99)[:length].strip()
        for length in (3, 9, 23, 24, 25, 31, 32, 40, 63, 64, 65, 128, 257)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5)).strip()
        or "."
        for _ in range(240)
    ]
    corpus = {doc_id: lines[6 * doc_id :][:6] for doc_id in range(40)}
    edge_cases = [
        *EDGE_CASE_DOCUMENTS,
        (9100, f"\n {apply_random_edits(rng, LONG_TEXT, 2)}\r\n\nend"),
        (9101, "x\n".join([base_lines[-1]] * 3)),
    ]
    docs_df = documents(
        at_scale,
        [
            *((doc_id, "\n".join(lines)) for doc_id, lines in corpus.items()),
            *edge_cases,
        ],
    )
    result_df = remove_duplicate_lines(
        docs_df.withColumn("original", F.col("text")), settings=settings
    )
    actual = rows(result_df)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )

    line_keys = [(doc_id, line_no) for doc_id in corpus for line_no in range(6)]
    pairwise_distances = F.transform(
        "lines", lambda a: F.transform("lines", lambda b: F.levenshtein(a, b))
    )
    [distances] = (
        records_to_dataframe(at_scale, [{"lines": lines}], "lines array<string>")
        .select(pairwise_distances)
        .first()
    )
    expected_removed = {doc_id: [] for doc_id in corpus}
    for line_idx, (doc_id, line_no) in enumerate(line_keys):
        thresholds = [
            settings.max_edits
            * (min(len(line), len(lines[line_idx])) >= settings.min_length)
            for line in lines[:line_idx]
        ]
        matches = [
            earlier_idx
            for earlier_idx, threshold in enumerate(thresholds)
            if distances[line_idx][earlier_idx] <= threshold
        ]
        expected_removed[doc_id] += [
            (line_no, *line_keys[earlier_idx], distances[line_idx][earlier_idx])
            for earlier_idx in matches[:1]
        ]
    assert {
        line[-1]
        for removed_lines in expected_removed.values()
        for line in removed_lines
    } == set(range(settings.max_edits + 1))

    assert len(actual) == len(corpus) + len(edge_cases)
    assert {row[name] for row in actual for name in CLASHING_COLUMNS} == {"mine"}
    for row in actual:
        if row["doc_id"] in corpus:
            assert [
                tuple(line.values()) for line in row["removed_lines"]
            ] == expected_removed[row["doc_id"]]
            removed_line_nos = {line["line_no"] for line in row["removed_lines"]}
            assert row["text"] == "\n".join(
                line
                for line_no, line in enumerate(corpus[row["doc_id"]])
                if line_no not in removed_line_nos
            )
        else:
            assert row["text"] == {9100: "\n\nend", 9101: ""}.get(
                row["doc_id"], row["original"]
            )
