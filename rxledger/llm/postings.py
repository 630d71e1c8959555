"""Build an inverted index shard and search it with block-max WAND (Broder et al., 2003; Ding and Suel, 2011).

WAND scores a document only if the upper bounds of its terms reach the current k-th best score. The papers' cursor
loop advances one posting at a time, which is too slow in Python, so the same three steps are vectorized here:

1. Pivot selection. The longest posting lists, whose combined bounds stay well below the threshold, are "lagging"
   and never scanned. A pivot must occur in one of the other ("leading") lists and reach the threshold once the
   lagging bounds are added to its score.
2. Block-max check. The lagging lists' bounds are replaced by their maxima in the pivot's document block.
3. Evaluation. The remaining pivots are looked up in the lagging lists, best first, and the threshold is raised.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxledger.llm.arrays import Words, sizes_to_offsets, concat_ranges, chunk_texts

SHARD_SCHEMA = (
    "ids array<bigint>, lengths array<int>, terms array<string>, list_sizes array<int>, documents binary, "
    "frequencies binary"
)
MAX_SHARD_DOCUMENTS = 2**16
# Term scores are quantized to multiples of this, so sums are exact in any order and identical documents tie.
SCORE_UNIT = 2.0**-30
# Posting lists covering at least this fraction of the shard's documents may lag. They are dense, for O(1) lookups.
LONG_LIST_FRACTION = 1 / 16
# Cap on the summed lagging bounds as a fraction of the threshold. Higher skips more postings but leaves more pivots.
LAG_FRACTION = 0.6


@dataclass(frozen=True)
class Bm25Settings:
    """BM25 parameters, the number of results ``k``, and the number of documents per block-max block."""

    k: int = 10
    k1: float = 1.2
    b: float = 0.75
    block_size: int = 32

    def __post_init__(self):
        if self.k < 1 or self.block_size < 1 or self.k1 < 0 or not 0 <= self.b <= 1:
            raise ValueError(
                "k and block_size must be positive, k1 at least 0, and b from 0 to 1."
            )


def build_shard(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build an inverted index shard as a single row. Documents are sorted by length to tighten the block maxima."""
    order = pc.sort_indices(pc.binary_length(texts))
    ids, texts = ids.take(order), texts.take(order)
    terms = []
    documents = []
    frequencies = []
    lengths = []
    for chunk in chunk_texts(texts):
        words = Words.of(texts[chunk])
        pairs, counts = np.unique(
            words.codes.astype(np.int64) << 16 | words.owners() + chunk.start,
            return_counts=True,
        )
        terms.append(
            pa.DictionaryArray.from_arrays(
                (pairs >> 16).astype(np.int32), words.vocabulary
            )
        )
        documents.append(pairs.astype(np.uint16))
        frequencies.append(counts.astype(np.uint32))
        lengths.append(words.counts.astype(np.int32))
    terms = pa.chunked_array(terms).unify_dictionaries().combine_chunks()
    term_ids = terms.indices.to_numpy()
    term_order = (
        np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))) & 2**32 - 1
    )
    list_columns = {
        "ids": ids,
        "lengths": pa.array(np.concatenate(lengths)),
        "terms": terms.dictionary.cast(texts.type),
        "list_sizes": pa.array(np.bincount(term_ids).astype(np.int32)),
    }
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            },
            "documents": [
                np.concatenate(documents)[term_order].astype("<u2").tobytes()
            ],
            "frequencies": [
                np.concatenate(frequencies)[term_order].astype("<u4").tobytes()
            ],
        }
    )


class Shard:
    """A stored shard's posting lists for the terms in ``vocabulary``, scored using the corpus-wide mean length."""

    def __init__(
        self,
        record: pa.StructScalar,
        vocabulary: pa.Array,
        mean_length: float,
        bm25: Bm25Settings,
    ):
        self.bm25 = bm25
        self.ids = record["ids"].values.to_numpy()
        all_sizes = np.append(record["list_sizes"].values.to_numpy(), 0)
        term_indices = (
            pc.index_in(vocabulary, record["terms"].values)
            .fill_null(len(all_sizes) - 1)
            .to_numpy()
        )
        self.sizes = all_sizes[term_indices]
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        posting_indices = concat_ranges(
            sizes_to_offsets(all_sizes)[term_indices], self.sizes
        )
        self.documents = np.frombuffer(record["documents"].as_buffer(), "<u2")[
            posting_indices
        ]
        frequencies = np.frombuffer(record["frequencies"].as_buffer(), "<u4")[
            posting_indices
        ]
        length_norm = bm25.k1 * (
            1 - bm25.b + bm25.b * record["lengths"].values.to_numpy() / mean_length
        )
        self.impacts = (
            frequencies * (bm25.k1 + 1) / (frequencies + length_norm[self.documents])
        ).astype(np.float32)

        long_indices = np.flatnonzero(self.sizes >= LONG_LIST_FRACTION * len(self.ids))
        self.long_rows = np.full(len(vocabulary), -1)
        self.long_rows[long_indices] = np.arange(len(long_indices))
        num_blocks = -(-len(self.ids) // bm25.block_size)
        self.long_lists = np.zeros(
            (len(long_indices), num_blocks * bm25.block_size), np.float32
        )
        for row, start, size in zip(
            self.long_lists, self.starts[long_indices], self.sizes[long_indices]
        ):
            row[self.documents[start : start + size]] = self.impacts[
                start : start + size
            ]
        self.block_maxima = self.long_lists.reshape(
            len(long_indices), num_blocks, bm25.block_size
        ).max(axis=2)
        self.list_maxima = self.block_maxima.max(axis=1)
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, idfs: np.ndarray, threshold: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and scores (in ``SCORE_UNIT``), including ties and excluding any below ``threshold``."""
        weights = idfs / SCORE_UNIT
        rows = self.long_rows[terms]
        dense = np.flatnonzero(rows >= 0)
        dense = dense[np.argsort(-self.sizes[terms[dense]])]
        partial = self._walk(terms[rows < 0], weights[rows < 0])
        if threshold <= 1:
            seeds = np.argsort(-partial)[: self.bm25.k]
            threshold = self._raised(
                threshold,
                partial[seeds] + self._skip_to(seeds, rows[dense], weights[dense]),
            )

        bounds = np.ceil(weights[dense] * self.list_maxima[rows[dense]]).cumsum()
        lagging, leading = np.split(
            dense, [np.searchsorted(bounds, LAG_FRACTION * threshold)]
        )
        partial += self._walk(terms[leading], weights[leading])
        rows, weights = rows[lagging], weights[lagging]
        pivots = np.flatnonzero(
            partial >= threshold - (bounds[len(lagging) - 1] if len(lagging) else 0)
        )

        block_bounds = np.ceil(weights[:, None] * self.block_maxima[rows]).sum(axis=0)
        pivot_bounds = partial[pivots] + block_bounds[pivots // self.bm25.block_size]
        top_pivots = pivots[np.argsort(-pivot_bounds)[: self.bm25.k]]
        threshold = self._raised(
            threshold, partial[top_pivots] + self._skip_to(top_pivots, rows, weights)
        )
        pivots = pivots[pivot_bounds >= threshold]
        scores = partial[pivots] + self._skip_to(pivots, rows, weights)
        is_top_k = scores >= self._raised(threshold, scores)
        return self.ids[pivots[is_top_k]], scores[is_top_k]

    def _walk(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score all documents by scanning the full posting lists of ``terms``."""
        postings = concat_ranges(self.starts[terms], self.sizes[terms])
        self.postings_read += len(postings)
        scores = np.ceil(np.repeat(weights, self.sizes[terms]) * self.impacts[postings])
        return np.bincount(
            self.documents[postings], scores, self.long_lists.shape[1]
        ).astype(float, copy=False)

    def _skip_to(
        self, documents: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Score the given documents by direct lookup in the long posting lists."""
        self.postings_read += len(rows) * len(documents)
        return np.ceil(
            weights[:, None] * self.long_lists[rows[:, None], documents]
        ).sum(axis=0)

    def _raised(self, threshold: float, scores: np.ndarray) -> float:
        k = self.bm25.k
        return (
            max(threshold, np.partition(scores, -k)[-k])
            if len(scores) >= k
            else threshold
        )
