"""Tests for deduplication of lines, paragraphs and passages."""

import random

import pytest
from pyspark.sql import functions as F

from rxledger.llm.substring_dedup import SubstringDedupSettings, remove_repeated_text
from tests.compare import rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    tokenize_words,
)

LINE, PASSAGE = prose(1, 22), prose(2, 50)
SHARED_PASSAGE_DOCUMENTS = [
    (100 + n, f"é😀 {prose(100 + n, n)} x{n} {PASSAGE} y{n} {prose(200 + n, 30 - n)}")
    for n in range(30)
]
LINES = [
    (1, f"Dear all\n{LINE}\n{prose(3, 25)}"),
    (2, f"Dear all\n  {LINE.upper().replace(' ', ',  ')}!\nbye"),
    (3, f"{prose(4, 21)}\nmiddle\n{prose(4, 21)}"),
    (4, f"{prose(5, 9)} {' '.join(PASSAGE.split()[:30])} {prose(6, 30)}"),
]


@pytest.fixture(scope="module")
def cleaned(at_scale):
    docs = documents(
        at_scale,
        [
            *reversed(SHARED_PASSAGE_DOCUMENTS),
            *EDGE_CASE_DOCUMENTS,
            *LINES,
            EDGE_CASE_DOCUMENTS[4],
        ],
    )
    return rows(remove_repeated_text(docs.withColumn("original", F.col("text"))))


def test_keeps_only_first_occurrence_of_line(cleaned):
    texts = {row["doc_id"]: row["text"] for row in cleaned}
    assert (
        texts.items()
        >= {**dict(LINES), 2: "bye", 3: f"{prose(4, 21)}\nmiddle\n"}.items()
    )


def test_removes_duplicate_lines_regardless_of_length(at_scale):
    lines = {count: prose(300 + count, count) for count in range(1, 21)}
    first_text = "\n".join(lines.values())
    duplicates = [
        (100 + count, f"above {count}\n\n{line.upper()}!\nbelow {count}")
        for count, line in lines.items()
    ]
    actual = rows(
        remove_repeated_text(
            documents(at_scale, [*duplicates, *lines.items(), (0, first_text)])
        )
    )
    surrounding_texts = {
        100 + count: f"above {count}\n\nbelow {count}" for count in lines
    }
    assert {row["doc_id"]: row["text"] for row in actual} == {
        0: first_text,
        **dict.fromkeys(lines, ""),
        **surrounding_texts,
    }


def test_detects_duplicate_passage_at_any_offset(cleaned):
    passage_rows = sorted(
        (row for row in cleaned if row["doc_id"] in range(100, 130)),
        key=lambda row: row["doc_id"],
    )
    assert passage_rows[0]["removed_spans"] == []
    for row in passage_rows[1:]:
        [span] = row["removed_spans"]
        removed = row["original"][span["start"] : span["end"]].strip()
        assert removed in PASSAGE and len(removed.split()) >= 40


def test_removed_spans_match_removed_text(cleaned):
    for row in (row for row in cleaned if row["removed_spans"]):
        removed_offsets = {
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        }
        assert row["text"] == "".join(
            char for i, char in enumerate(row["original"]) if i not in removed_offsets
        )
        assert row["removed_chars"] == len(removed_offsets)


def test_edge_case_rows_are_unchanged(cleaned):
    edge_case_rows = [
        row
        for row in cleaned
        if (row["doc_id"], row["original"]) in EDGE_CASE_DOCUMENTS
    ]
    assert len(edge_case_rows) == len(EDGE_CASE_DOCUMENTS) + 1
    assert all(
        row["text"] == row["original"] and row["removed_chars"] == 0
        for row in edge_case_rows
    )
    assert {row[name] for row in cleaned for name in CLASHING_COLUMNS} == {"mine"}


def test_ranked_paragraph_dedup_matches_brute_force(spark):
    rng, seen, expected = random.Random(1), set(), {}
    paragraph_pool = [f"{prose(n, 2)}\n{prose(n + 50, n % 3)}.\n \n" for n in range(40)]
    corpus = {doc_id: rng.choices(paragraph_pool, k=4) for doc_id in range(30)}
    for doc_id in sorted(
        corpus, key=lambda doc_id: (doc_id % 3 == 0, -(doc_id // 5), doc_id)
    ):
        expected[doc_id] = ""
        for paragraph in corpus[doc_id]:
            words = tuple(tokenize_words(paragraph))
            expected[doc_id] += paragraph if len(words) < 3 or words not in seen else ""
            seen.add(words)
    docs = documents(
        spark, [(doc_id, "".join(paragraphs)) for doc_id, paragraphs in corpus.items()]
    )
    rank = F.when(F.col("doc_id") % 3 != 0, -F.floor(F.col("doc_id") / 5))
    deduplicated_df = remove_repeated_text(
        docs,
        rank=rank,
        settings=SubstringDedupSettings("paragraph", 3, window_words=None),
    )
    assert {row["doc_id"]: row["text"] for row in rows(deduplicated_df)} == expected
