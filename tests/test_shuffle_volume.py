"""Jobs that affect a few claims must not shuffle the full table, even when there are too many keys to broadcast."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators import keys
from rxledger.plans.curation import curate_year, quarantine_year
from rxledger.plans.revisions import merge_revisions
from rxledger.schema import RAW_TYPES
from rxledger.sources.tables import stream_table
from rxledger.streaming.common import StreamSettings
from rxledger.streaming.loads import start_revision_upsert_stream
from tests.builders import add_file, to_dataframe, make_revision
from tests.task_metrics import task_metrics

ROWS, REPEATS = 5_000, 50
NAME_BYTES = 2_048
SINGLE_SHUFFLE_BYTES = ROWS * NAME_BYTES
REVISIONS = [make_revision(i, 1, npi=str(i), drug=None, cost=7) for i in range(20)]


@pytest.fixture
def wide_claims(spark):
    """Yield claims with long, incompressible synthetic names, with the key broadcast limit set to zero."""
    name = F.concat(
        *(
            F.sha2(F.concat_ws(" ", "row_id", F.lit(part)), 512)
            for part in range(NAME_BYTES // 128)
        )
    )
    columns = {column: F.lit(None).cast(dtype) for column, dtype in RAW_TYPES.items()}
    npi = (F.col("row_id") % (ROWS - REPEATS)).cast("string")
    columns |= {
        "prscrbr_npi": npi,
        "prscrbr_last_org_name": name,
        "tot_clms": F.lit(1.0),
    }
    spark.conf.set(keys.BROADCAST_LIMIT_SETTING, "0")
    yield spark.range(ROWS).toDF("row_id").withColumns(columns)
    spark.conf.unset(keys.BROADCAST_LIMIT_SETTING)


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    ("words", "most_passed"), [(keys.SIEVE_WORDS, 101), (2, 1_000)]
)
def test_prefilter_has_no_lost_rows_or_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(keys, "SIEVE_WORDS", words)
    df = spark.range(1_000).withColumn(
        "key", F.nullif(F.col("id").cast("string"), F.lit("0"))
    )
    candidate_ids, excluded_ids = map(
        ids, keys.prefilter_by_keys(df, df.filter("id < 100"), ["key"])
    )
    assert candidate_ids[:100] == list(range(100)) and len(candidate_ids) <= most_passed
    assert sorted(candidate_ids + excluded_ids) == list(range(1_000))


def test_curation_and_merge_shuffle_full_rows_only_to_partition_output(
    spark, wide_claims, lake
):
    with task_metrics(spark) as curation_metrics:
        curate_year(wide_claims, lake, 2023)
    with task_metrics(spark) as merge_metrics:
        merge_revisions(to_dataframe(spark, "claim_revisions", REVISIONS), lake, 2023)
    assert lake.revised(2023).read().agg(
        F.count("*"), F.sum("total_drug_cost")
    ).first() == (ROWS - REPEATS, 140)
    assert 0 < curation_metrics["shuffleWriteBytes"] < 1.5 * SINGLE_SHUFFLE_BYTES
    assert 0 < merge_metrics["shuffleWriteBytes"] < 1.5 * SINGLE_SHUFFLE_BYTES


def test_streaming_merge_shuffles_full_rows_only_to_partition_output(
    spark, wide_claims, lake, tmp_path, monkeypatch
):
    shuffle_bytes = []

    def merge_with_metrics(*args):
        with task_metrics(spark) as merge_metrics:
            merge_revisions(*args)
        shuffle_bytes.append(merge_metrics["shuffleWriteBytes"])

    monkeypatch.setattr("rxledger.streaming.loads.merge_revisions", merge_with_metrics)
    curate_year(wide_claims, lake, 2023)
    add_file(tmp_path, "claim_revisions", REVISIONS)
    stream_df = stream_table(spark, str(tmp_path), "claim_revisions")
    start_revision_upsert_stream(
        stream_df, lake, 2023, StreamSettings(f"{tmp_path}/progress")
    ).awaitTermination()
    assert lake.revised(2023).read().agg(
        F.count("*"), F.sum("total_drug_cost")
    ).first() == (ROWS - REPEATS, 140)
    assert 0 < sum(shuffle_bytes) < 1.5 * SINGLE_SHUFFLE_BYTES


def test_quarantine_shuffles_only_rows_with_duplicate_keys(spark, wide_claims, lake):
    with task_metrics(spark) as metrics:
        removed_df = quarantine_year(wide_claims, lake, 2023)
    assert dict(removed_df.select("kept_row_id", "row_id").collect()) == {
        n: ROWS - REPEATS + n for n in range(REPEATS)
    }
    assert 0 < metrics["shuffleWriteBytes"] < 0.2 * SINGLE_SHUFFLE_BYTES


def test_merge_copies_unrevised_rows_of_large_files_in_order_without_shuffle(
    spark, wide_claims, lake
):
    lake = replace(lake, rows_per_file=900)
    state = F.when(F.col("row_id") % 2 == 0, "A/B")
    curate_year(wide_claims.withColumn("prscrbr_state_abrvtn", state), lake, 2023)
    is_unrevised = F.col("prescriber_npi").cast("int") >= len(REVISIONS)
    original_rows = lake.curated(2023).read().filter(is_unrevised).collect()
    original_conf = spark.conf.getAll
    with task_metrics(spark) as merge_metrics:
        merge_revisions(to_dataframe(spark, "claim_revisions", REVISIONS), lake, 2023)
    assert 0 < merge_metrics["shuffleWriteBytes"] < 0.05 * SINGLE_SHUFFLE_BYTES
    assert Counter(lake.curated(2023).read().filter(is_unrevised).collect()) == Counter(
        original_rows
    )
    assert lake.curated(2023).read().filter(~is_unrevised).select(
        "total_drug_cost"
    ).collect() == [(7,)] * len(REVISIONS)
    for path in Path(lake.curated(2023).path).glob("*/*.parquet"):
        npis = pq.ParquetFile(path).read(["prescriber_npi"])[0].to_pylist()
        assert npis == sorted(npis) and len(npis) <= 900
    assert spark.conf.getAll == original_conf


def test_micro_batches_do_not_shuffle_large_files_or_accumulate_small_files(
    spark, wide_claims, lake, tmp_path, monkeypatch
):
    shuffle_bytes, file_counts = [], []

    def merge_with_metrics(*args):
        with task_metrics(spark) as merge_metrics:
            merge_revisions(*args)
        shuffle_bytes.append(merge_metrics["shuffleWriteBytes"])
        file_counts.append(len(list(Path(lake.curated(2023).path).glob("*/*.parquet"))))

    monkeypatch.setattr("rxledger.streaming.loads.merge_revisions", merge_with_metrics)
    curate_year(wide_claims.withColumn("prscrbr_state_abrvtn", F.lit("CA")), lake, 2023)
    for batch in (REVISIONS[:10], REVISIONS[10:]):
        add_file(tmp_path, "claim_revisions", batch)
    stream_df = stream_table(spark, str(tmp_path), "claim_revisions", files_per_batch=1)
    start_revision_upsert_stream(
        stream_df, lake, 2023, StreamSettings(f"{tmp_path}/progress")
    ).awaitTermination()
    assert lake.revised(2023).read().agg(
        F.count("*"), F.sum("total_drug_cost")
    ).first() == (ROWS - REPEATS, 140)
    assert 0 < sum(shuffle_bytes) < 0.05 * SINGLE_SHUFFLE_BYTES
    assert file_counts == [2, 2]
