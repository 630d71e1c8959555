"""Exact top-k BM25 batch search over a sharded inverted index.

Each task indexes its own documents into size-bounded shards, so building the index needs no shuffle and frequent
terms cause no skew. Queries are weighted with corpus-wide statistics and packed into size-bounded blocks. Blocks
are cross joined with shards, each pair is searched by ``postings``, and the per-shard top results are merged.
Neither side is broadcast, so both can scale with the corpus.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.arrays import Words, chunk_texts
from rxledger.llm.postings import (
    MAX_SHARD_DOCUMENTS,
    SCORE_UNIT,
    SHARD_SCHEMA,
    Bm25Settings,
    Shard,
    build_shard,
)
from rxledger.llm.rows import DOC_KEY_TYPE, doc_key, sanitize_text
from rxledger.runtime import materialize

SHARD_BYTES = 24 * 2**20
TERMS_PER_QUERY_BLOCK = 300_000
# Each task searches this many index partitions sequentially, so later ones start with high pruning thresholds.
PARTITIONS_PER_TASK = 4
# Sentinel for a null id in the index.
_NO_ID = -(2**63)


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build an inverted index with one row per shard, covering at most ``shard_bytes`` of text or one longer text.

    Terms are lowercased runs of letters, marks and digits. Null and empty texts count as documents of length 0,
    and duplicate rows are indexed once per occurrence. Store or materialize the result before searching it.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_bytes = batch["text"].nbytes
            target_bytes = text_bytes / math.ceil(text_bytes / shard_bytes)
            for chunk in (
                batch[span]
                for span in chunk_texts(
                    batch["text"], min(shard_bytes, 1.05 * target_bytes)
                )
            ):
                for start in range(0, len(chunk), MAX_SHARD_DOCUMENTS):
                    yield build_shard(
                        *chunk[start : start + MAX_SHARD_DOCUMENTS].columns
                    )

    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    return docs.select(
        ids.alias("id"), sanitize_text(text_col).alias("text")
    ).mapInArrow(build_shards, SHARD_SCHEMA)


def _build_query_blocks(
    index: DataFrame, queries: DataFrame, num_docs: int, block_terms: int
) -> DataFrame:
    """Group distinct queries into numbered blocks, keeping each query's indexed ``terms`` and their IDFs."""

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        def to_term_lists(words: Words) -> pa.Array:
            terms = words.vocabulary.cast(texts.type).take(words.codes)
            return pa.ListArray.from_arrays(words.bounds.astype(np.int32), terms)

        return pa.concat_arrays(
            [to_term_lists(Words.of(texts[chunk])) for chunk in chunk_texts(texts)]
        )

    sizes = index.select(F.inline(F.arrays_zip("terms", "list_sizes"))).toDF(
        "term", "size"
    )
    idfs = sizes.groupBy("term").agg(
        F.log1p((num_docs - F.sum("size") + 0.5) / (F.sum("size") + 0.5)).alias("idf")
    )
    terms = queries.distinct().select(
        "query", F.explode(F.array_distinct(tokenize("text"))).alias("term")
    )
    # Materialize the aggregation before the join, so a skewed term shared by every query can be split across tasks.
    query_terms = terms.join(materialize(idfs), "term")
    weighted = materialize(
        query_terms.groupBy("query").agg(
            F.collect_list(F.struct("term", "idf")).alias("terms")
        )
    )
    count = math.ceil(
        (weighted.agg(F.sum(F.size("terms"))).first()[0] or 1) / block_terms
    )
    partitioned = weighted.withColumn(
        "block", F.pmod(F.hash("query"), F.lit(count))
    ).repartitionById(count, "block")
    return materialize(
        partitioned.groupBy("block").agg(
            F.collect_list(F.struct("query", "terms")).alias("queries")
        )
    )


class _BlockSearch:
    """Accumulates the top-k results for a block of queries across shards."""

    def __init__(self, queries: pa.StructArray, mean_length: float, bm25: Bm25Settings):
        self.mean_length, self.bm25 = mean_length, bm25
        self.keys = pa.concat_arrays([queries.field("query")])
        terms = queries.field("terms")
        coded = terms.flatten().field("term").dictionary_encode()
        ends = terms.value_lengths().to_numpy().cumsum()[:-1]
        self.vocabulary = coded.dictionary
        self.terms = np.split(coded.indices.to_numpy(), ends)
        self.idfs = np.split(terms.flatten().field("idf").to_numpy().copy(), ends)
        self.best = [(np.empty(0, np.int64), np.empty(0))] * len(queries)

    def add(self, record: pa.StructScalar) -> None:
        """Search a shard and merge its hits into each query's top-k results."""
        shard = Shard(record, self.vocabulary, self.mean_length, self.bm25)
        k = self.bm25.k
        for i, (ids, scores) in enumerate(self.best):
            new_ids, new_scores = shard.search(
                self.terms[i], self.idfs[i], scores[-1] if len(scores) == k else 1.0
            )
            if len(new_ids):
                ids = np.append(ids, new_ids)
                scores = np.append(scores, new_scores)
                order = np.lexsort((ids, -scores))[:k]
                self.best[i] = ids[order], scores[order]

    def results(self) -> pa.RecordBatch:
        """Return each query's top-k document ids and scores."""
        ids, scores = zip(*self.best)
        keys = self.keys.take(np.repeat(np.arange(len(ids)), list(map(len, ids))))
        return pa.record_batch(
            {
                "query": keys,
                "id": np.concatenate(ids),
                "score": np.concatenate(scores) * SCORE_UNIT,
            }
        )


def search(
    index: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bm25: Bm25Settings = Bm25Settings(),
    block_terms: int = TERMS_PER_QUERY_BLOCK,
) -> DataFrame:
    """Return each query's top-k documents as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``index`` is the stored output of ``build_index``. A query consists of the distinct terms in its full text.
    Results must match at least one term, so null or empty queries return no rows. Ties are broken by ascending id,
    and queries are deduplicated. Scores are accurate to six digits.
    """
    totals = F.sum(F.size("ids")), F.sum(
        F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, x: acc + x)
    )
    num_docs, num_words = (value or 1 for value in index.agg(*totals).first())
    keyed_queries = queries.select(
        doc_key(id_col, text_col).alias("query"), sanitize_text(text_col).alias("text")
    )
    blocks = _build_query_blocks(index, keyed_queries, num_docs, block_terms)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {}
        for batch in batches:
            for shard, block, block_queries in zip(*batch.columns):
                if block not in searches:
                    searches[block] = _BlockSearch(
                        block_queries.values, num_words / num_docs, bm25
                    )
                searches[block].add(shard)
        return (block_search.results() for block_search in searches.values())

    parallelism = index.sparkSession.sparkContext.defaultParallelism
    shards = index.coalesce(
        max(parallelism, index.rdd.getNumPartitions() // PARTITIONS_PER_TASK)
    )
    shard_block_pairs = shards.select(F.struct("*").alias("shard")).join(
        blocks.hint("shuffle_replicate_nl")
    )
    hits = shard_block_pairs.mapInArrow(
        search_shards, f"query {DOC_KEY_TYPE}, id bigint, score double"
    )
    ranked = hits.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")),
    )
    return ranked.filter(F.col("rank") <= bm25.k).select(
        F.col("query.id").alias("query_id"),
        "rank",
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"),
        "score",
    )
