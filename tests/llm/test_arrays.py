"""Tests for array-based tokenization, checked against a regular expression."""

import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rxledger.llm.arrays import Words, chunk_texts


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text("aZ9_ .\n\0éİßЖ中— ́😀"), min_size=1, max_size=5))
def test_tokens_and_source_offsets_match_regex(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    matches = [
        (text_idx, match)
        for text_idx, text in enumerate(texts)
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
    ]
    assert words.vocabulary.take(words.codes).to_pylist() == [
        pc.utf8_lower(match[0]).as_py() for _, match in matches
    ]
    assert words.offsets().tolist() == [list(match.span()) for _, match in matches]
    assert words.owners().tolist() == [text_idx for text_idx, _ in matches]


def test_chunking_keeps_texts_intact_and_isolates_oversized_text():
    texts = pa.array(["ab", "", "cd", "e" * 9, "f", "g"])
    assert [texts[chunk].to_pylist() for chunk in chunk_texts(texts, 4)] == [
        ["ab", "", "cd"],
        ["e" * 9],
        ["f", "g"],
    ]
