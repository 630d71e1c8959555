"""Tests comparing distributed selection and running totals with a sort-based Python reference."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.operators import selection
from rxledger.operators.concentration import spend_pareto, top_fraction_share
from rxledger.operators.ranking import add_running_totals
from rxledger.operators.selection import exact_quantile, head_sample, kth_smallest
from rxledger.runtime import map_concurrently, records_to_dataframe
from tests.compare import assert_same_rows, index_by, rows


def make_prescriber_spend_df(spark, *amounts):
    records = [
        {"prescriber_npi": str(i), "total_drug_cost": amount}
        for i, amount in enumerate(amounts)
    ]
    return records_to_dataframe(
        spark, records, "prescriber_npi string, total_drug_cost double"
    )


def test_kth_smallest_converges_to_exact_value(spark, monkeypatch):
    # Lower the sketch accuracy and top-k limit so a few thousand values need several iterations, as billions would.
    monkeypatch.setattr(selection, "SKETCH_ACCURACY", 40)
    monkeypatch.setattr(selection, "TOP_K_LIMIT", 20)
    rng = random.Random(2)
    values = [rng.lognormvariate(0, 3) for _ in range(2_000)] + [1.0] * 1_000
    rng.shuffle(values)
    df = records_to_dataframe(
        spark, [{"x": value} for value in [*values, None]], "x double"
    )
    ranks = [1, 400, 1_500, sum(value <= 1 for value in values) + 1, 2_900, 3_000]
    actual = map_concurrently(
        spark, lambda k: kth_smallest(df, "x", k, len(values)), ranks
    )
    assert actual == [sorted(values)[k - 1] for k in ranks]
    tie_boundary_quantile = (ranks[3] - 1.5) / (len(values) - 1)
    expected = np.quantile(values, tie_boundary_quantile)
    assert (
        exact_quantile(df, "x", tie_boundary_quantile)
        == pytest.approx(expected, rel=1e-12)
        != 1
    )


def test_kth_smallest_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="no rank 4"):
        kth_smallest(spark.range(3), "id", 4, 3)


@pytest.mark.parametrize(
    "values", [range(1, 1001), [5], [1] * 50 + [9] * 3, range(201)], ids=len
)
def test_exact_quantile_matches_numpy_interpolation(spark, values):
    df = records_to_dataframe(spark, [{"x": value} for value in values], "x double")
    assert exact_quantile(df, "x", 0.995) == pytest.approx(
        np.quantile(values, 0.995), rel=1e-14
    )


def test_head_sample_selects_lowest_positions_despite_gaps(spark):
    df = spark.range(30_000).select(
        (F.pmod(F.col("id") * 7919, 30_000) * 3).alias("position")
    )
    assert tuple(
        head_sample(df, 12_000, "position").agg(F.count("*"), F.max("position")).first()
    ) == (12_000, 35_997)
    assert head_sample(df, 0, "position") is df


def test_small_head_sample_of_large_table_uses_sketch(spark):
    assert sorted(
        row.id for row in head_sample(spark.range(1_500_000), 3, "id").collect()
    ) == [0, 1, 2]


def test_running_totals_across_slices_with_skew_and_ties(tiny_partitions):
    rng = random.Random(3)
    records = [
        {
            "g": rng.choice(["hot", "hot", "hot", "a", None]),
            "key": f"{i:03}",
            "v": rng.choice([0, 0, 5, i, -3]),
        }
        for i in range(400)
    ]
    expected = []
    for group in ("hot", "a", None):
        group_rows = sorted(
            (row for row in records if row["g"] == group),
            key=lambda row: (-row["v"], row["key"]),
        )
        totals = list(accumulate(row["v"] for row in group_rows))
        expected += [
            {
                **row,
                "rank": i + 1,
                "running_total": totals[i],
                "group_rows": len(group_rows),
                "group_total": totals[-1],
            }
            for i, row in enumerate(group_rows)
        ]
    df = records_to_dataframe(
        tiny_partitions, records, "g string, key string, v bigint"
    )
    assert_same_rows(
        rows(add_running_totals(df, "v", "key", by=["g"], slices=13)), expected
    )


def test_pareto_core_includes_row_crossing_cutoff(tiny_partitions):
    pareto = index_by(
        "spend_rank",
        rows(
            spend_pareto(
                make_prescriber_spend_df(tiny_partitions, 6, 25, 50, 4, 15),
                "prescriber_npi",
            )
        ),
    )
    assert [pareto[rank]["in_core"] for rank in range(1, 6)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert pareto[3]["cumulative_share"] == 0.9


def test_pareto_core_excludes_row_after_exactly_eighty_percent(spark):
    pareto = rows(
        spend_pareto(
            make_prescriber_spend_df(spark, 0.7, 0.1, 0.1, 0.1), "prescriber_npi"
        )
    )
    assert sorted(row["prescriber_npi"] for row in pareto if row["in_core"]) == [
        "0",
        "1",
    ]


def test_shares_are_null_when_total_spend_is_not_positive(spark):
    pareto = rows(
        spend_pareto(make_prescriber_spend_df(spark, 5, -9, None), "prescriber_npi")
    )
    assert {
        (row["spend_share"], row["cumulative_share"], row["in_core"]) for row in pareto
    } == {(None, None, False)}


def test_ties_at_cutoff_do_not_expand_top_quintile(spark):
    assert tuple(
        top_fraction_share(
            make_prescriber_spend_df(spark, 20, 50, 20, 20, -10, 0)
        ).first()
    ) == (6, 2, 70, 20, 100, 0.7)
