"""Tests for ordinal regression of toxicity severity. The toxic words are synthetic."""

import json
import random
from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm.queries import read_corpus_table
from rxledger.llm.toxicity import (
    SeverityModel,
    ToxicitySettings,
    drop_toxic,
    fit_cumulative_link,
    fit_severity_model,
    score_toxicity,
)
from rxledger.runtime import records_to_dataframe
from tests.compare import rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, prose

TOXIC_WORDS_BY_GRADE = {0: "", 1: "Bah! " * 3, 2: "grumbo, " * 3, 5: "ZORKWAD " * 3}
GRADES = dict(
    enumerate(
        random.Random(0).choices(
            list(TOXIC_WORDS_BY_GRADE), weights=[12, 1, 1, 1], k=1_200
        )
    )
)
LABELED_DOCUMENTS = [
    (doc_id, f"{prose(doc_id, 40)} {TOXIC_WORDS_BY_GRADE[grade]}")
    for doc_id, grade in GRADES.items()
]


def make_labels_df(spark, labels):
    return records_to_dataframe(
        spark,
        [{"doc_id": doc_id, "toxic": grade} for doc_id, grade in labels],
        "doc_id long, toxic int",
    )


@pytest.fixture(scope="module")
def model(spark):
    train_labels = [
        *list(GRADES.items())[200:],
        (None, 5),
        (9001, None),
        (9002, 0),
        (9005, 0),
        (9005, 0),
        (777_777, 5),
    ]
    docs = documents(spark, LABELED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    return fit_severity_model(
        docs,
        make_labels_df(spark, train_labels),
        settings=ToxicitySettings(max_rows=900, min_trend=2),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    x = rng.random((6_000, 3))
    ranks = np.searchsorted(
        [1.0, 2.5, 4.5], x @ [4.0, 0.0, 1.5] + rng.logistic(size=len(x))
    )
    weights, thresholds = fit_cumulative_link(
        *np.nonzero(x), x.ravel(), ranks, 3, ToxicitySettings()
    )
    assert weights == pytest.approx([4.0, 0.0, 1.5], abs=0.25)
    assert thresholds == pytest.approx([1.0, 2.5, 4.5], abs=0.25)


def test_predicts_grades_of_held_out_documents(spark, model):
    reloaded = SeverityModel(**json.loads(json.dumps(asdict(model))))
    assert reloaded.grades == list(
        TOXIC_WORDS_BY_GRADE
    ) and reloaded.thresholds == sorted(reloaded.thresholds)
    scored = rows(score_toxicity(documents(spark, LABELED_DOCUMENTS[:200]), reloaded))
    assert (
        np.mean([row["severity_grade"] == GRADES[row["doc_id"]] for row in scored])
        > 0.97
    )
    assert (
        np.mean(
            [abs(row["expected_severity"] - GRADES[row["doc_id"]]) for row in scored]
        )
        < 0.1
    )
    assert all(row["toxic"] == (GRADES[row["doc_id"]] > 0) for row in scored)


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (1, f"{LONG_TEXT} {TOXIC_WORDS_BY_GRADE[5] * 300}")],
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.dtypes == docs.dtypes
    assert [
        (row["doc_id"], row["text"]) for row in rows(non_toxic_df)
    ] == EDGE_CASE_DOCUMENTS


def test_single_grade_model_always_predicts_that_grade(spark):
    docs = documents(spark, LABELED_DOCUMENTS[:5])
    scored = score_toxicity(
        docs, fit_severity_model(docs, make_labels_df(spark, [(1, 0), (2, 0)]))
    )
    assert {(row["expected_severity"], row["toxic"]) for row in rows(scored)} == {
        (0, False)
    }


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, corpus_dir):
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 4 == 0
    scored = score_toxicity(
        docs.filter(held_out), fit_severity_model(docs, labels.filter(~held_out))
    )
    predicted, actual = np.array(
        scored.join(labels, "doc_id").select(scored["toxic"], labels["toxic"]).collect()
    ).T
    assert (
        predicted[actual == 1].mean() >= 0.7 and predicted[actual == 0].mean() <= 0.02
    )
