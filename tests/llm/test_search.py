"""Tests for BM25 search, checked against exhaustive scoring of all documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rxledger.llm.postings import Bm25Settings, Shard, build_shard
from rxledger.llm.queries import bm25_neighbours, read_corpus_table
from rxledger.llm.search import build_index, search
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, tokenize_words


def reference_bm25_hits(
    corpus: list[tuple], queries: list[tuple], bm25: Bm25Settings
) -> dict:
    doc_terms = [(doc_id, Counter(tokenize_words(text))) for doc_id, text in corpus]
    avg_doc_length = sum(term_freqs.total() for _, term_freqs in doc_terms) / len(
        doc_terms
    )
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    idfs = {
        term: math.log1p((len(doc_terms) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }

    def score_document(terms: set, term_freqs: Counter) -> float:
        length_norm = bm25.k1 * (
            1 - bm25.b + bm25.b * term_freqs.total() / avg_doc_length
        )
        return math.fsum(
            idfs[term]
            * term_freqs[term]
            * (bm25.k1 + 1)
            / (term_freqs[term] + length_norm)
            for term in terms & term_freqs.keys()
        )

    def get_top_k(terms: set) -> list:
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in doc_terms
            if (score := score_document(terms, term_freqs))
        ]
        return sorted(hits, key=lambda hit: (-hit[1], hit[0] is not None, hit[0]))[
            : bm25.k
        ]

    return {
        query_id: hits
        for query_id, text in queries
        if (hits := get_top_k(set(tokenize_words(text))))
    }


def assert_same_hits(actual: list[dict], expected: dict):
    hits = defaultdict(list)
    for row in sorted(actual, key=lambda row: row["rank"]):
        hits[row["query_id"]].append(
            (row["doc_id"], pytest.approx(row["score"], rel=1e-6))
        )
    assert hits == expected


def test_returns_exact_top_k_across_shards_and_query_blocks(at_scale, tmp_path):
    corpus = [
        *((n, prose(n % 250, 5 + n % 250)) for n in range(400)),
        *((500 - n, "tie ka") for n in range(9)),
    ]
    corpus += EDGE_CASE_DOCUMENTS
    queries = [*corpus[:400:20], *EDGE_CASE_DOCUMENTS[:7], *EDGE_CASE_DOCUMENTS[8:]]
    queries += [(1001, "Tie, tie!"), (1002, "absent"), (1003, "ka")]
    build_index(documents(at_scale, corpus), shard_bytes=40_000).write.parquet(
        str(tmp_path / "index")
    )
    index_df = at_scale.read.parquet(str(tmp_path / "index"))
    bm25 = Bm25Settings(k=4, block_size=4)
    assert index_df.count() > 8
    hits_df = search(
        index_df, documents(at_scale, queries), bm25=bm25, block_terms=4_000
    )
    assert_same_hits(rows(hits_df), reference_bm25_hits(corpus, queries, bm25))


def test_finds_exact_neighbours_for_every_hundredth_sample_document(spark, corpus_dir):
    corpus = [
        (row["doc_id"], row["text"])
        for row in rows(read_corpus_table(spark, corpus_dir, "documents"))
    ]
    queries = [(doc_id, text) for doc_id, text in corpus if doc_id % 100 == 0]
    assert_same_hits(
        rows(bm25_neighbours(spark, corpus_dir)),
        reference_bm25_hits(corpus, queries, Bm25Settings()),
    )


def test_skips_most_postings_for_common_terms():
    texts = pa.array(
        [
            f"the of {prose(n, 30 + n % 40)} {'rare' * (n % 100 == 0)}"
            for n in range(3_000)
        ]
    )
    [shard_record] = build_shard(pa.array(range(3_000)), texts).to_struct_array()
    shard = Shard(shard_record, pa.array(["the", "of", "rare"]), 50, Bm25Settings())
    doc_ids, _ = shard.search(np.arange(3), np.array([0.1, 0.1, 4.0]))
    assert len(doc_ids) >= 10 and not (doc_ids % 100).any()
    assert shard.postings_read < shard.sizes.sum() / 20
