"""Entry points that run each corpus operator with production settings, given a session and a table directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.decontamination import flag_contaminated
from rxledger.llm.language_id import fit_language_model, identify_languages
from rxledger.llm.line_dedup import remove_duplicate_lines
from rxledger.llm.mixing import MixSettings, plan_mix, prose_ratio
from rxledger.llm.search import build_index, search
from rxledger.llm.simhash import near_duplicate_groups
from rxledger.llm.site_templates import extract_main_text
from rxledger.llm.substring_dedup import remove_repeated_text
from rxledger.llm.token_ids import Vocabulary
from rxledger.llm.token_store import write_token_store
from rxledger.llm.toxicity import SeverityModel, fit_severity_model, score_toxicity
from rxledger.runtime import materialize, new_folder, ensure_min_parallelism
from rxledger.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}

TRAINING_MIX = MixSettings(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
LANGUAGE_FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_EVERY = 100


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus_table(spark, tables_dir, "documents"), "doc_id"
    )


def fit_labelled_severity_model(spark: SparkSession, tables_dir: str) -> SeverityModel:
    """Fit the toxicity model on the labelled documents."""
    return fit_severity_model(
        *(
            read_corpus_table(spark, tables_dir, name)
            for name in ("documents", "labels")
        )
    )


def stored_token_digests(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to a token store, then read it back to get each one's offset, token count and checksum.

    ``path`` defaults to a new folder in the shared folder, ``tokenizer_dir`` to the TOKENIZER_DIR environment variable.
    """
    vocabulary = Vocabulary.from_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", END_ID
    )
    store = write_token_store(
        docs, path or new_folder(docs.sparkSession, "tokens"), vocabulary
    )
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return store.read().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing site boilerplate."""
    pages = ensure_min_parallelism(
        read_corpus_table(spark, tables_dir, "pages"), "page_id"
    )
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and report the removed spans."""
    cleaned = remove_repeated_text(_read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "text", "removed_chars", "removed_spans")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, tables_dir))


def texts_without_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report the removed lines."""
    cleaned = remove_duplicate_lines(read_corpus_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's expected severity and flag those rejected as toxic."""
    scored = score_toxicity(
        _read_documents(spark, tables_dir),
        fit_labelled_severity_model(spark, tables_dir),
    )
    return scored.select("doc_id", "expected_severity", "severity_grade", "toxic")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == HELD_OUT_FOLD
    docs = _read_documents(spark, tables_dir).withColumn("held_out", held_out)
    predicted = identify_languages(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "languages")


def bm25_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each document whose id is divisible by 100."""
    docs = _read_documents(spark, tables_dir)
    return search(
        materialize(build_index(docs)), docs.filter(F.col("doc_id") % QUERY_EVERY == 0)
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the binary token files."""
    return stored_token_digests(read_corpus_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, using prose ratio as its quality."""
    plan = plan_mix(
        read_corpus_table(spark, tables_dir, "documents"),
        TRAINING_MIX,
        prose_ratio("text"),
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the match locations."""
    flagged = flag_contaminated(
        _read_documents(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "coverage", "leaked_items", "item_id", "tiles"
    )


QUERIES = (
    page_texts,
    texts_without_repeats,
    simhash_groups,
    texts_without_duplicate_lines,
    toxicity_scores,
    language_predictions,
    bm25_neighbours,
    token_digests,
    source_mix,
    benchmark_leaks,
)
