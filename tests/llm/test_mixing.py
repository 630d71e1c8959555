"""Tests for source mixing: targets must match a reference allocation, and samples must follow the budget and weights."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm.mixing import MixSettings, mix_sources, plan_mix, prose_ratio
from rxledger.llm.queries import TRAINING_MIX
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose

CORPUS = [
    *((n, prose(n, 1 + n * 37 % 900).replace(" ", "\x0b", 1)) for n in range(400)),
    *EDGE_CASE_DOCUMENTS,
]
SOURCES = [
    *(
        ["hot", "hot", "b", "Z", "é", None][n % 6] if n > 5 else "tiny"
        for n in range(400)
    ),
    *["blank"] * 3,
]
SOURCES += ["long", *["b"] * 6]


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: max_epochs * sizes[source]
        for source in weights
        if targets[source] > max_epochs * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | reference_budget_allocation(
            sizes, uncapped_weights, budget - sum(capped.values()), max_epochs
        )
        if capped
        else targets
    )


@pytest.fixture(scope="module")
def planned(spark):
    plan_df = plan_mix(
        documents(spark, CORPUS, source=SOURCES), TRAINING_MIX, prose_ratio("text")
    )
    assert not re.search(
        "Python|Arrow", plan_df._jdf.queryExecution().executedPlan().toString()
    )
    return rows(plan_df)


def test_each_source_is_within_half_a_document_of_reallocated_target(planned):
    assert len(planned) == len(CORPUS)
    sizes = Counter()
    for row in planned:
        assert (
            row["size"] == len((row["text"] or "").encode().split())
            and row["taken"] == row["copies"] * row["size"]
        )
        sizes[row["source"]] += row["size"]
    weights = dict(zip([*sorted(set(sizes) - {None}), None], [3, 1, 2] * 3))
    targets = reference_budget_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    assert targets["tiny"] == 2 * sizes["tiny"] and targets["blank"] == 0
    for source, target in targets.items():
        source_rows = [row for row in planned if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert {
            row["copies"] - target // (sizes[source] or 1) for row in source_rows
        } <= {0, 1}
    assert max(row["copies"] for row in planned) == 2


def test_mix_matches_planned_copies_regardless_of_partitioning(at_scale, planned):
    docs_df = documents(at_scale, CORPUS[::-1], source=SOURCES[::-1])
    mixed_df = mix_sources(docs_df, TRAINING_MIX, prose_ratio("text"))
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row["doc_id"], row["text"]) for row in planned for _ in range(row["copies"])
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows(mixed_df)) == expected


def test_sampling_is_weighted_by_quality(spark):
    bucket = F.col("id") % 4
    docs_df = spark.range(12_000).select(
        F.col("id").alias("doc_id"),
        "id",
        F.lit("word").alias("text"),
        F.when(bucket < 3, "named").alias("source"),
    )
    quality = F.when(bucket == 0, 1.0).when(bucket == 1, 3.0)
    rates_df = (
        plan_mix(docs_df, MixSettings({"named": 1}, budget=0.2), quality)
        .groupBy(bucket)
        .agg(F.avg("copies"))
    )
    low_quality_rate, high_quality_rate, null_quality_rate, null_source_rate = (
        rate for _, rate in sorted(rates_df.collect())
    )
    assert (
        low_quality_rate + high_quality_rate == pytest.approx(0.8)
        and null_quality_rate == null_source_rate == 0
    )
    assert np.log1p(-high_quality_rate) / np.log1p(-low_quality_rate) == pytest.approx(
        3, rel=0.15
    )
