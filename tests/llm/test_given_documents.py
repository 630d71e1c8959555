"""Tests for decontamination and substring deduplication on the sample corpus, checked against a naive n-gram search."""

import re
from collections.abc import Iterator

import pytest

from rxledger.llm.queries import (
    benchmark_leaks,
    read_corpus_table,
    texts_without_repeats,
)
from rxledger.llm.substring_dedup import SubstringDedupSettings
from tests.compare import rows
from tests.llm.corpus import tokenize_words

# Word n-grams of this length do not match by chance.
CONTAMINATION_NGRAM_SIZE = 13


def word_ngrams(text: str | None, ngram_size: int) -> Iterator[tuple[str, ...]]:
    words = tokenize_words(text)
    return zip(*(words[offset:] for offset in range(ngram_size)))


def find_docs_with_repeated_ngrams(texts: dict[int, str], ngram_size: int) -> set[int]:
    seen, doc_ids = set(), set()
    for doc_id in sorted(texts):
        for ngram_hash in map(hash, word_ngrams(texts[doc_id], ngram_size)):
            if ngram_hash in seen:
                doc_ids.add(doc_id)
            seen.add(ngram_hash)
    return doc_ids


def find_duplicate_lines(texts: dict[int, str]) -> Iterator[tuple[int, int, int]]:
    """Yield (doc_id, start, end) for each line with the same word sequence as an earlier line."""
    seen = set()
    for doc_id in sorted(texts):
        for line in re.finditer(r".+", texts[doc_id] or ""):
            if words := tuple(tokenize_words(line[0])):
                if words in seen:
                    yield doc_id, *line.span()
                seen.add(words)


@pytest.fixture(scope="module")
def texts(spark, corpus_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in rows(read_corpus_table(spark, corpus_dir, "documents"))
    }


def test_contamination_flags_match_benchmark_ngram_overlap(spark, corpus_dir, texts):
    items = rows(read_corpus_table(spark, corpus_dir, "benchmark"))
    benchmark_ngrams = {
        ngram
        for item in items
        for ngram in word_ngrams(item["text"], CONTAMINATION_NGRAM_SIZE)
    }
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if not benchmark_ngrams.isdisjoint(word_ngrams(text, CONTAMINATION_NGRAM_SIZE))
    }
    flagged_ids = {
        row["doc_id"]
        for row in rows(benchmark_leaks(spark, corpus_dir))
        if row["contaminated"]
    }
    assert expected_ids and flagged_ids == expected_ids


def test_removes_duplicate_lines_and_passages_and_preserves_other_documents(
    spark, corpus_dir, texts
):
    settings = SubstringDedupSettings()
    deduplicated = {
        row["doc_id"]: row for row in rows(texts_without_repeats(spark, corpus_dir))
    }
    changed_ids = {
        doc_id for doc_id, text in texts.items() if deduplicated[doc_id]["text"] != text
    }
    required_ids, allowed_ids = (
        find_docs_with_repeated_ngrams(texts, ngram_size)
        for ngram_size in (settings.passage_words, settings.window_words)
    )
    duplicate_lines = list(find_duplicate_lines(texts))
    assert (
        required_ids
        and duplicate_lines
        and required_ids
        <= changed_ids
        <= allowed_ids | {doc_id for doc_id, _, _ in duplicate_lines}
    )
    for doc_id, start, end in duplicate_lines:
        assert any(
            span["start"] <= start and end <= span["end"]
            for span in deduplicated[doc_id]["removed_spans"]
        )
