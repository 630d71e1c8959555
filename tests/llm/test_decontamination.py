"""Tests for benchmark decontamination, checked against brute-force tiling of all pairs. The benchmark is synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxledger.llm.decontamination import TilingSettings, find_leaks, flag_contaminated
from rxledger.llm.tiling import greedy_tiles
from rxledger.runtime import records_to_dataframe
from tests.compare import rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    tokenize_words,
)

BENCHMARK_WORDS = prose(1, 30, "qué ço bû èf gy wæ").split()


def reference_tiles(item: list, doc: list, min_length: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    for length in range(min(len(item), len(doc)), min_length - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == doc[doc_start : doc_start + length]
                ):
                    (
                        item[item_start : item_start + length],
                        doc[doc_start : doc_start + length],
                    ) = ["item tile"] * length, ["doc tile"] * length
                    tiles.append((item_start, doc_start, length))
    return tiles


def make_benchmark_df(spark, pairs):
    return records_to_dataframe(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in pairs],
        "item_id bigint, text string",
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_tiling_marks_longest_matches_first(item, doc, min_length):
    assert greedy_tiles(np.uint64(item), np.uint64(doc), min_length) == reference_tiles(
        item, doc, min_length
    )


def test_flags_reordered_and_reformatted_leaks_but_not_edge_cases(spark):
    fragments = (
        " ".join(BENCHMARK_WORDS[20:]).upper(),
        ", ".join(BENCHMARK_WORDS[:8]),
        "\n".join(BENCHMARK_WORDS[8:20]),
    )
    reordered = f". 😀 {prose(2, 9)} ".join(fragments)
    contaminated = {
        1: (reordered, 1),
        2: (f"{LONG_TEXT} {' '.join(BENCHMARK_WORDS)}", 1),
        3: (" ".join(BENCHMARK_WORDS[:15]), 0.5),
    }
    clean = [
        (4, " ".join(BENCHMARK_WORDS[:14] * 3)),
        (5, " ".join(reversed(BENCHMARK_WORDS))),
        (1, "yes"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = documents(
        spark,
        [
            *((doc_id, text) for doc_id, (text, _) in contaminated.items()),
            (1, reordered),
            *clean,
        ],
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            (8, " ".join(BENCHMARK_WORDS)),
            (7, " ".join(BENCHMARK_WORDS)),
            (9, None),
            (10, ""),
            (None, "yes"),
        ],
    )
    actual = rows(flag_contaminated(docs_df, benchmark_df))
    assert len(actual) == 4 + len(clean)
    for row in actual:
        outcome = (
            row["contaminated"],
            row["leaked_items"],
            row["item_id"],
            row["coverage"],
        )
        is_clean = (row["doc_id"], row["text"]) in clean
        assert outcome == (
            (False, 0, None, 0)
            if is_clean
            else (True, 1, 7, contaminated[row["doc_id"]][1])
        )
        for item_start, word_count, start, end in map(dict.values, row["tiles"]):
            assert (
                tokenize_words(row["text"][start:end])
                == BENCHMARK_WORDS[item_start : item_start + word_count]
            )


def test_seed_filters_have_no_false_negatives(at_scale):
    rng = random.Random(3)
    phrases = [prose(n, rng.randint(2, 7)) for n in range(14)]
    items = list(
        {
            " ".join([phrases[0], *rng.sample(phrases, rng.randint(0, 3))]): None
            for _ in range(30)
        }
    )
    texts = [" ".join(rng.choices(phrases, k=4)) for _ in range(40)]
    expected = {
        (doc_id, item_id): pytest.approx(coverage)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (
            coverage := sum(tile[2] for tile in reference_tiles(item, text.split(), 3))
            / len(item)
        )
        >= 0.6
    }
    tiling_settings = TilingSettings(
        min_tile_words=3, min_coverage=0.6, common_seed_items=3
    )
    input_dfs = documents(at_scale, enumerate(texts)), make_benchmark_df(
        at_scale, enumerate(items)
    )
    actual = rows(find_leaks(*input_dfs, settings=tiling_settings))
    assert (
        len(actual) > 20
        and {(row["doc"]["id"], row["item_id"]): row["coverage"] for row in actual}
        == expected
    )
