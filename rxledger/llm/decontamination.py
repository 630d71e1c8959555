"""Detect documents that contain benchmark test items, including fragmented or reordered copies.

Documents and items are joined on seeds: hashes of word n-grams, where n is the minimum tile length. Pairs whose
shared seeds could cover enough of the item are verified with greedy string tiling, and scored by the fraction of
the item's words that the tiles cover. Matching ignores case and punctuation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.generators import inline_struct
from rxledger.llm.arrays import CHUNK_BYTES, Words, chunk_by_size, chunk_texts
from rxledger.llm.rows import doc_key, filter_by_keys, sanitize_text, join_results
from rxledger.llm.tiling import KarpRabin, greedy_tiles
from rxledger.operators.keys import broadcast_if_small
from rxledger.runtime import materialize

# Approximate Bloom filter bits per seed, capped at 2**27 bits (16 MiB) in total. Saturation only adds false positives.
BLOOM_BITS_PER_SEED = 1024
MAX_BLOOM_EXPONENT = 27

_TILE_FIELDS = ("item_word", "words", "doc_start", "doc_end")


@dataclass(frozen=True)
class TilingSettings:
    """Thresholds for contamination detection.

    An item has leaked into a document if tiles of at least ``min_tile_words`` cover ``min_coverage`` of its words.
    Seeds found in more than ``common_seed_items`` items are excluded from the join, except for items that could
    reach the coverage threshold through common seeds alone.
    """

    min_tile_words: int = 4
    min_coverage: float = 0.5
    common_seed_items: int = 32

    def __post_init__(self):
        if self.min_tile_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_tile_words must be positive, and min_coverage above 0 and at most 1."
            )


def _seed_hashes(
    text_col: str, ngram_size: int, bloom_filter: np.ndarray | None = None
) -> Column:
    """Return the hashes of all word n-grams in order, keeping only those that pass ``bloom_filter`` if it is given."""

    def hash_ngrams(words: Words) -> pa.Array:
        starts = np.flatnonzero(words.words_left() >= ngram_size)
        seeds = KarpRabin(words.hashes()).hashes(ngram_size)[starts]
        if bloom_filter is not None:
            bit_indices = (seeds >> 65 - (8 * len(bloom_filter)).bit_length()).astype(
                np.intp
            )
            mask = bloom_filter[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1
            starts, seeds = starts[mask], seeds[mask]
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds).astype(np.int32), seeds.view(np.int64)
        )

    @F.arrow_udf("array<bigint>")
    def compute_seeds(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_ngrams(Words.of(texts[chunk])) for chunk in chunk_texts(texts)]
        )

    return compute_seeds(text_col)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a size-capped, single-hash Bloom filter on ``seed``, used to prune most of the corpus before the join."""
    exponent = min(
        (BLOOM_BITS_PER_SEED * max(seeds.count(), 1)).bit_length(), MAX_BLOOM_EXPONENT
    )
    bit_index = F.shiftrightunsigned("seed", 64 - exponent)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_words = (
        seeds.groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**exponent // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _count_covered_words(starts: Column, ngram_size: int) -> Column:
    """Count the distinct word positions covered by the seeds that begin at ``starts``."""
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda pos: F.sequence(pos, pos + ngram_size - 1))
            )
        )
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs with enough seed coverage, which is an upper bound on tile coverage."""
    ngram_size = settings.min_tile_words
    seeds = items.select(
        "item", "item_words", F.posexplode("seeds").alias("position", "seed")
    )
    seed_flags = seeds.groupBy("seed").agg(
        (F.count_distinct("item") > settings.common_seed_items).alias("is_common")
    )
    seeds = seeds.join(materialize(seed_flags), "seed")
    # Common seeds are excluded from the join and assumed to match every document, so there are no false negatives.
    common_words = _count_covered_words(
        F.collect_list(F.when(F.col("is_common"), F.col("position"))), ngram_size
    )
    per_item = seeds.groupBy("item", "item_words").agg(common_words.alias("granted"))
    assumed_coverage = per_item.filter(
        F.col("granted") / F.col("item_words") < settings.min_coverage
    ).drop("item_words")
    join_seeds = seeds.join(assumed_coverage, "item", "left").filter(
        ~F.col("is_common") | F.col("granted").isNull()
    )
    join_seeds = materialize(join_seeds.drop("is_common").fillna({"granted": 0}))

    doc_seeds = texts.select(
        "doc",
        F.explode(
            F.array_distinct(
                _seed_hashes("text", ngram_size, _build_bloom_filter(join_seeds))
            )
        ).alias("seed"),
    )
    pairs = doc_seeds.join(broadcast_if_small(join_seeds), "seed").groupBy(
        "doc", "item", "item_words", "granted"
    )
    upper_bounds = pairs.agg(
        (
            F.col("granted")
            + _count_covered_words(F.collect_set("position"), ngram_size)
        ).alias("reach")
    )
    return upper_bounds.filter(
        F.col("reach") / F.col("item_words") >= settings.min_coverage
    ).select("doc", "item")


def _find_tiles(item_col: str, text_col: str, min_length: int) -> Column:
    def tile_pairs(items: Words, docs: Words) -> list[list[tuple]]:
        offsets, results = docs.offsets(), []
        sequences = (
            np.split(words.hashes(), words.bounds[1:-1]) for words in (items, docs)
        )
        for item, doc, first_word in zip(*sequences, docs.bounds):
            tiles, spans = (
                sorted(greedy_tiles(item, doc, min_length)),
                offsets[first_word:],
            )
            results.append(
                [
                    (item_pos, size, spans[doc_pos, 0], spans[doc_pos + size - 1, 1])
                    for item_pos, doc_pos, size in tiles
                ]
            )
        return results

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: int' for name in _TILE_FIELDS)}>>")
    def greedy_tiling(items: pa.Array, docs: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            pc.add(pc.binary_length(items), pc.binary_length(docs)).to_numpy(),
            CHUNK_BYTES,
        )
        tiles = [
            result
            for chunk in chunks
            for result in tile_pairs(Words.of(items[chunk]), Words.of(docs[chunk]))
        ]
        return pa.array(
            tiles, pa.list_(pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int32())))
        )

    return greedy_tiling(item_col, text_col)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return one row per ``doc`` (id and digest) and leaked ``item_id``, with its ``coverage`` and ``tiles``.

    ``benchmark`` must have ``item_id`` and ``text`` columns and can be any size. Items are deduplicated by text,
    keeping the smallest id. Null items and items shorter than a tile never match. Each tile holds its starting
    word index in the item, its word count, and its code point range in the document.
    """
    ngram_size = settings.min_tile_words
    texts = docs.select(
        doc_key(id_col, text_col).alias("doc"), sanitize_text(text_col).alias("text")
    )
    unique_items = benchmark.groupBy(sanitize_text("text").alias("item_text")).agg(
        F.min("item_id").alias("item_id")
    )
    hashed_items = unique_items.select(
        "*",
        F.unhex(F.md5("item_text")).alias("item"),
        _seed_hashes("item_text", ngram_size).alias("seeds"),
    )
    items = (
        materialize(hashed_items)
        .withColumn("item_words", F.size("seeds") + ngram_size - 1)
        .filter(F.size("seeds") > 0)
    )

    candidates = materialize(_find_candidates(texts, items, settings))
    pairs = texts.join(broadcast_if_small(candidates), "doc").dropDuplicates(
        ["doc", "item"]
    )
    pairs = pairs.join(broadcast_if_small(items.drop("seeds")), "item")
    tiled = pairs.select(
        "*",
        inline_struct(
            F.struct(_find_tiles("item_text", "text", ngram_size).alias("tiles"))
        ),
    )
    coverage = F.aggregate(
        "tiles", F.lit(0), lambda acc, tile: acc + tile["words"]
    ) / F.col("item_words")
    leaks = tiled.select("doc", "item_id", coverage.alias("coverage"), "tiles")
    return leaks.filter(F.col("coverage") >= settings.min_coverage)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Add ``contaminated``, a ``leaked_items`` count, and the top match's ``item_id``, ``coverage`` and ``tiles``.

    The top match has the highest coverage, with ties broken by smallest item id. Clean documents get a null item,
    no tiles and a coverage of 0. Null and empty documents are always clean, and an empty benchmark flags nothing.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "leaked_items": F.coalesce(result["items"], F.lit(0)),
            "item_id": result["worst"]["item_id"],
            "coverage": F.coalesce(result["worst"]["coverage"], F.lit(0.0)),
            "tiles": F.coalesce(result["worst"]["tiles"], F.array()),
        }

    top_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    ).alias("worst")
    leaks = find_leaks(docs, benchmark, id_col, text_col, settings)
    per_doc = leaks.groupBy("doc").agg(F.count("*").alias("items"), top_match)
    return join_results(
        docs, doc_key(id_col, text_col), materialize(per_doc), build_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return the rows that contain no leaked benchmark item, with all columns unchanged."""
    contaminated_keys = (
        find_leaks(docs, benchmark, id_col, text_col, settings).select("doc").distinct()
    )
    return filter_by_keys(
        docs, doc_key(id_col, text_col), materialize(contaminated_keys), listed=False
    )
