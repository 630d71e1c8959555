"""Tests that rounding predictions to cents uses slow decimal rounding only where it can affect the result."""

from pyspark.sql import functions as F

from rxledger.functions.draws import random_uniform
from rxledger.functions.predictions import round_predicted_cost


def test_rounded_cost_matches_decimal_rounding_including_ties(spark):
    edge_cases = [
        F.lit(value).cast("double") for value in (None, "NaN", "Infinity", 1e300, -0.0)
    ]
    ties = (F.col("id") - 10) / 200
    df = spark.range(5_000).select(
        F.explode(
            F.array(ties, ties + 1e8, random_uniform("id", "cost") * 1e4, *edge_cases)
        ).alias("x")
    )
    expected = F.when(F.col("x") <= 0, 0.0).otherwise(F.bround("x", 2))
    assert (
        df.filter(~round_predicted_cost(F.col("x")).eqNullSafe(expected)).collect()
        == []
    )


def test_skips_decimal_rounding_far_from_ties(spark, monkeypatch):
    monkeypatch.setattr(F, "bround", lambda *_: F.lit(None))
    assert (
        spark.range(1).select(round_predicted_cost(F.col("id") + 12.3461)).first()[0]
        == 12.35
    )
