"""Tests for mixed-language identification. The three languages defined here are synthetic."""

import zlib

import numpy as np
import pytest

from rxledger.llm.language_id import (
    estimate_proportions,
    fit_language_model,
    identify_languages,
)
from rxledger.llm.queries import language_predictions, read_corpus_table
from tests.compare import index_by, rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose

SYLLABLES = {
    "ka": "ka lo mi tu ren sha vo ni pel dra",
    "zh": "жу бы ще ёк эх юр",
    "qu": "qué ço bû èf gy wæ",
}


def make_language_text(language: str, seed: int, word_count: int) -> str:
    return prose(seed, word_count, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (language, make_language_text(language, seed, 200))
        for language in SYLLABLES
        for seed in range(5)
    ]
    samples += [
        (None, make_language_text("qu", 9, 5_000)),
        ("digits", "123 456"),
        ("zh", None),
        ("ka", ""),
    ]
    return fit_language_model(
        documents(
            spark,
            enumerate(text for _, text in samples),
            lang=[lang for lang, _ in samples],
        )
    )


def test_expectation_maximisation_finds_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(0).random((300, 2)) ** [3, 4]
    grid = np.linspace(0, 1, 1_001)
    best_share = grid[np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0).argmax()]
    assert estimate_proportions(likelihoods) == pytest.approx(
        [best_share, 1 - best_share], abs=2e-3
    )


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    mixtures = [
        {"zh": 300},
        {"qu": 210, "ka": 90},
        {"ka": 150, "zh": 90, "qu": 60},
        {"ka": 299, "zh": 1},
    ]
    texts = [
        " ".join(
            make_language_text(language, 99, count)
            for language, count in mixture.items()
        )
        for mixture in mixtures
    ]
    for row in rows(identify_languages(documents(spark, enumerate(texts)), model)):
        expected_shares = {
            language: count / 300
            for language, count in mixtures[row["doc_id"]].items()
            if count > 1
        }
        assert {
            entry["lang"]: entry["share"] for entry in row["languages"]
        } == pytest.approx(expected_shares, abs=0.02)
        assert (row["lang_pred"], row["score"]) == (
            next(iter(expected_shares)),
            row["languages"][0]["share"],
        )


def test_handles_edge_case_documents(spark, model):
    assert model.languages == sorted(SYLLABLES)
    predictions = rows(
        identify_languages(
            documents(spark, [*EDGE_CASE_DOCUMENTS, (1, "12 + 3½ = 😀"), (2, "中")]),
            model,
        )
    )
    assert [row["lang_pred"] for row in predictions[:9]] == ["und"] * 3 + ["ka"] * 6
    assert [(row["lang_pred"], row["score"]) for row in predictions[-2:]] == [
        ("und", 0),
        ("ka", 1),
    ]


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    docs_by_id = index_by(
        "doc_id", rows(read_corpus_table(spark, corpus_dir, "documents"))
    )
    predictions = rows(language_predictions(spark, corpus_dir))
    assert len(predictions) == len(docs_by_id) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )
