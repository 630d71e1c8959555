"""Pipeline that turns raw documents into the token files of a training mix.

Each stage takes the session, the output of the previous stage, and the input table directory. Its result is
written as Parquet before the next stage reads it, so executor loss only recomputes part of one stage.

Null and empty texts pass the filters, count as near duplicates of each other, and are encoded as just the end token.
Duplicate rows are reduced to one. Extra columns are preserved until the last stage. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rxledger.llm.decontamination import drop_contaminated
from rxledger.llm.mixing import mix_sources, prose_ratio
from rxledger.llm.queries import (
    TRAINING_MIX,
    fit_labelled_severity_model,
    read_corpus_table,
    stored_token_digests,
)
from rxledger.llm.simhash import drop_near_duplicates
from rxledger.llm.toxicity import drop_toxic
from rxledger.runtime import new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and drop the documents it flags as toxic."""
    return drop_toxic(docs, fit_labelled_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id, so that every source approximates its target."""
    return mix_sources(docs, TRAINING_MIX, prose_ratio("text"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each row's location, length and checksum."""
    return stored_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing results to a new subdirectory of the shared directory."""
    output_dir = new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
