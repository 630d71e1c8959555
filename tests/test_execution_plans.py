"""Tests for physical plan properties that affect scalability."""

import re
from functools import partial
from threading import get_ident
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators import audit
from rxledger.operators.curation import curate
from rxledger.operators.keys import broadcast_if_small
from rxledger.operators.requests import deduplicate_calls, explode_request_batches
from rxledger.operators.scoring import (
    add_batch_counts,
    score_items,
    score_whole_batches,
)
from rxledger.plans.curation import curate_year
from rxledger.queries import all_queries
from rxledger.runtime import run_concurrently, get_shared_folder
from rxledger.schema import RAW_TYPES
from rxledger.sources.claim_csv import scan_typed_csv
from rxledger.sources.model_store import load_cost_model
from rxledger.sources.tables import read_table
from tests.builders import HEADER, make_claim, to_dataframe, add_sequential_ids


@pytest.fixture(scope="module")
def plan_of(spark, tables_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_physical_plan(all_queries()[name](spark, tables_dir))


@pytest.fixture
def plans_of(spark, plan_of, monkeypatch):
    """Like ``plan_of``, but also include the plan of every DataFrame the query checkpoints."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append((get_ident(), get_physical_plan(df)))
        or original_checkpoint(df),
    )
    return lambda name: "\n".join(
        [
            plan_of(name),
            *(plan for thread_id, plan in plans if thread_id == get_ident()),
        ]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_reports_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("specialty_analysis")
    assert "GreaterThan(tot_clms,100.0)" in plan and "TakeOrderedAndProject" in plan
    assert get_scanned_columns(plan) == {
        "prscrbr_npi",
        "prscrbr_type",
        "tot_clms",
        "tot_drug_cst",
    }


def test_deduplication_drops_duplicates_before_shuffle_and_prunes_columns(plans_of):
    plan = plans_of("drug_prescriber_concentration")
    assert re.search(
        r"Exchange hashpartitioning\(prescriber_npi.*\n.*WindowGroupLimit .* Partial",
        plan,
    )
    assert get_scanned_columns(plan) == {
        "row_id",
        "prscrbr_npi",
        "gnrc_name",
        "tot_clms",
        "tot_drug_cst",
    }


def test_top_prescribers_applies_partial_limit_before_shuffle(plan_of):
    plan = plan_of("top_prescribers_by_drug")
    assert re.search(
        r"Exchange hashpartitioning\(generic_name.*\n.*WindowGroupLimit .* 10, Partial",
        plan,
    )


def test_top_prescribers_and_drug_totals_share_one_deduplication(plans_of):
    plan = plans_of("top_prescribers_by_drug")
    assert (
        plan.count("FileScan")
        == plan.count("Exchange hashpartitioning(prescriber_npi")
        == 1
    )


def test_curation_scans_landed_file_once(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(HEADER)
    raw_df = scan_typed_csv(spark, str(tmp_path), position="position")
    assert get_physical_plan(curate(raw_df, 2023, "position")).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["prescriber_spend_pareto", "state_spend_concentration", "specialty_drug_mix"],
)
def test_rankings_avoid_single_partition_shuffles(plan_of, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("validate_requests", "parseJson"),
        ("encode_requests", "parseJson"),
    ],
)
def test_json_is_parsed_once(plan_of, name, parser):
    assert plan_of(name).count(parser) == 1


def test_batch_scoring_uses_one_shuffle(spark, tables_dir, price_list_model):
    log_df = read_table(spark, tables_dir, "cost_request_batches")
    model = load_cost_model(spark, price_list_model)
    items_df = add_batch_counts(
        explode_request_batches(deduplicate_calls(log_df, "batch_id"))
    )
    for responses_df in (
        score_whole_batches(log_df, model),
        score_items(items_df, model),
    ):
        assert get_physical_plan(responses_df).count("Exchange hashpartitioning") == 1


def test_state_filter_prunes_partitions(spark, lake):
    curate_year(
        to_dataframe(
            spark,
            "raw_claims",
            add_sequential_ids([make_claim("1"), make_claim("2", state="NY")]),
        ),
        lake,
        2023,
    )
    plan = get_physical_plan(
        lake.curated(2023).read().filter(F.col("prescriber_state") == "NY")
    )
    assert "(1 paths)" in plan and re.search(
        r"PartitionFilters: \[.*prescriber_state#\d+ = NY", plan
    )


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    large_df = spark.range(10**9)
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 100))
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df, limit_bytes=20_000), "id")
    )
    assert "SortMergeJoin" in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df, limit_bytes=10_000), "id")
    )


def test_quarantine_uses_skew_join_for_hot_key_duplicates(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    monkeypatch.setattr(
        audit, "broadcast_if_small", partial(broadcast_if_small, limit_bytes=0)
    )
    npi = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    columns = {
        name: F.lit(None).cast(data_type) for name, data_type in RAW_TYPES.items()
    }
    raw_df = session.range(30_000, numPartitions=8).withColumns(
        columns | {"prscrbr_npi": npi, "tot_clms": F.lit(1.0)}
    )

    rejected_df = audit.find_rejected_claims(
        raw_df.withColumnRenamed("id", "row_id")
    ).select("row_id", "kept_row_id")
    assert sorted(map(tuple, rejected_df.collect())) == [
        (row_id, 0) for row_id in range(3, 30_000, 3)
    ]
    assert "SortMergeJoin(skew=true)" in get_physical_plan(rejected_df)


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_concurrent_steps_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.owner", "caller")
    assert run_concurrently(
        spark, lambda: sc.getLocalProperty("test.owner"), lambda: 2
    ) == ["caller", 2]
