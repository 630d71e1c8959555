"""Tests for the pipeline on known cases and for every query on empty tables. Texts and toxic terms are synthetic."""

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from rxledger.llm import (
    decontamination,
    language_id,
    queries,
    search,
    site_templates,
    token_store,
    toxicity,
)
from rxledger.llm.__main__ import main
from rxledger.runtime import map_concurrently, records_to_dataframe
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose

BENCHMARK_TEXT = prose(1_000, 40)
TOXIC_DOCUMENTS = [(n, f"{prose(n, 100)} {'zorkwad ' * 3}") for n in range(100, 120)]
CLEAN_DOCUMENTS = [(n, prose(n, 900 if n == 7 else 100)) for n in range(60)]
DUPLICATE_AND_CONTAMINATED_DOCUMENTS = [
    (200, CLEAN_DOCUMENTS[3][1].upper()),
    (201, f"{CLEAN_DOCUMENTS[7][1]} more"),
    (202, f"{prose(202, 50)} {BENCHMARK_TEXT}"),
]
CORPUS = (
    CLEAN_DOCUMENTS
    + TOXIC_DOCUMENTS
    + DUPLICATE_AND_CONTAMINATED_DOCUMENTS
    + EDGE_CASE_DOCUMENTS
)
QUERIES = [*queries.QUERIES, corpus_pipeline.run]


def write_tables(spark, directory: Path, **records: list[dict]) -> str:
    def write_table(name: str) -> None:
        df = records_to_dataframe(spark, records.get(name, []), queries.SCHEMAS[name])
        df.coalesce(1).write.parquet(str(directory / f"{name}.parquet"))

    map_concurrently(spark, write_table, queries.SCHEMAS)
    return str(directory)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in CORPUS],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id >= 100)}
            for doc_id, _ in CLEAN_DOCUMENTS[:40] + TOXIC_DOCUMENTS[:12]
        ],
        benchmark=[{"item_id": 1, "text": BENCHMARK_TEXT}],
    )
    docs_df = input_df = documents(spark, CORPUS, source=["a", "b", None] * len(CORPUS))
    id_counts_by_stage = [Counter(doc_id for doc_id, _ in CORPUS)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        id_counts_by_stage.append(Counter(row["doc_id"] for row in rows(docs_df)))

    raw, non_toxic, deduplicated, decontaminated, mixed, encoded = id_counts_by_stage
    assert raw - non_toxic == Counter(doc_id for doc_id, _ in TOXIC_DOCUMENTS)
    assert non_toxic - deduplicated == Counter([200, 201, 9002, 9003, 9005])
    assert deduplicated - decontaminated == Counter([202])
    assert (
        mixed != decontaminated
        and mixed <= decontaminated + decontaminated
        and encoded == mixed
    )


@pytest.fixture(scope="module")
def without_rows(spark, tmp_path_factory, pool):
    data_dir = write_tables(spark, tmp_path_factory.mktemp("empty_corpus"))
    return {
        query: pool.submit(lambda query: rows(query(spark, data_dir)), query)
        for query in QUERIES
    }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(without_rows, query):
    assert without_rows[query].result() == []


def test_cli_runs_query(spark, tmp_path, capsys):
    data_dir = write_tables(spark, tmp_path, pages=[{"page_id": 1, "html": "<p>Hello"}])
    main(["page_texts", "--tables", data_dir, "--output", data_dir])
    assert (
        spark.read.parquet(json.loads(capsys.readouterr().out)["output_path"])
        .first()
        .text
        == "Hello"
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_objects = (
        site_templates.Page,
        search.Shard,
        token_store.Encoder,
        decontamination.greedy_tiles,
        toxicity.SeverityModel,
        language_id.LanguageModel,
    )
    unpickle_script = "import pickle, sys; sys.modules['rxledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_objects),
        cwd=tmp_path,
        check=True,
    )
