"""Tests for column expressions against plain Python equivalents."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from rxledger.functions.draws import random_uniform
from rxledger.functions.money import money_sum, spend
from rxledger.functions.numbers import round_half_even, round_half_up
from rxledger.functions.predictions import fixed_band, round_predicted_cost
from rxledger.functions.text import has_visible_text, is_blank, strip
from rxledger.operators.curation import coerce_numeric
from rxledger.runtime import records_to_dataframe


def make_single_column_df(spark, values, data_type="double"):
    return records_to_dataframe(
        spark, [{"x": value} for value in values], f"x {data_type}"
    )


def evaluate(spark, values, column_fn, data_type="double"):
    return [
        row[0]
        for row in make_single_column_df(spark, values, data_type)
        .select(column_fn(F.col("x")))
        .collect()
    ]


def test_coerce_numeric_parses_only_finite_decimal_strings(spark):
    valid = {
        "12": 12.0,
        " -1.50 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.200E+02": 120.0,
        "007": 7.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x10",
        "$5",
        "1,204",
        "1\t",
        "1\n",
    ]
    parsed = coerce_numeric(
        make_single_column_df(spark, [*valid, *invalid], "string"), ["X"]
    ).collect()
    assert [row.x for row in parsed] == [*valid.values(), *[None] * len(invalid)]


def test_round_half_up_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    values = [1.005, 2.675, -0.125, 0.004, -0.004, 0.005, 1e9 + 0.125, 123456789012.345]
    values += [
        rng.randrange(-(10**8), 10**8) / 100 / rng.choice([2, 4, 8, 40, 200, 7])
        for _ in range(20_000)
    ]
    expected = [
        float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate(
        spark, [*values, None, math.inf], lambda x: round_half_up(x, 2)
    ) == [*expected, None, math.inf]


def test_round_half_even_matches_numpy(spark):
    values = [eighths / 8 for eighths in range(-50, 50)] + [2.675, 1.005]
    assert (
        evaluate(spark, values, lambda x: round_half_even(x, 2))
        == np.round(values, 2).tolist()
    )


def test_money_is_rounded_after_summing_not_before(spark):
    totals = (
        make_single_column_df(spark, [0.004, 0.004, None])
        .agg(spend("x"), money_sum("x"))
        .first()
    )
    assert tuple(totals) == (0.01, 0.008)


def test_money_sums_do_not_accumulate_floating_point_error(spark):
    amounts_df = spark.range(0, 2_000_000, numPartitions=1).select(
        F.lit(1234567.13).alias("x")
    )
    exact_sum, naive_sum = amounts_df.agg(spend("x"), F.round(F.sum("x"), 2)).first()
    assert exact_sum == 2_469_134_260_000.0 != naive_sum


def test_whitespace_handling(spark):
    texts = ["", "  ", "\t", "\xa0\N{IDEOGRAPHIC SPACE}", "\N{EM SPACE}a b\xa0\n"]
    actual = evaluate(
        spark,
        texts,
        lambda x: F.struct(strip(x), has_visible_text(x), is_blank(x)),
        "string",
    )
    assert [tuple(row) for row in actual] == [
        (t.strip(), bool(t.strip()), not t.strip(" ")) for t in texts
    ]


def test_predicted_costs_are_clipped_at_zero_and_preserve_nulls(spark):
    actual = evaluate(
        spark,
        [510.004, -3.0, None],
        lambda x: F.array(
            round_predicted_cost(x), *fixed_band(round_predicted_cost(x))
        ),
    )
    assert actual == [[510.0, 408.0, 612.0], [0.0, 0.0, 0.0], [None, None, None]]


def test_random_values_are_uniform_and_independent_across_purposes_and_seeds(spark):
    random_columns = {
        "split": random_uniform("id", "split"),
        "fold": random_uniform("id", "fold"),
        "reseeded": random_uniform("id", "split", seed=7),
    }
    values = (
        spark.range(20_000).withColumns(random_columns).drop("id").toPandas().to_numpy()
    )
    assert 0 <= values.min() and values.max() < 1
    assert np.allclose(
        np.quantile(values, [0.2, 0.5, 0.8], axis=0).T, [0.2, 0.5, 0.8], atol=0.015
    )
    assert np.allclose(np.corrcoef(values.T), np.eye(3), atol=0.03)
