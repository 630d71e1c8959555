"""Resample sources to target mixture weights using only built-in Spark functions.

Each source's target is first filled with full epochs of its documents. The remainder is filled by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential random key divided
by its quality weight, and documents are selected in key order until their cumulative size reaches the remainder.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.draws import DEFAULT_SEED, random_uniform
from rxledger.llm.rows import doc_key, sanitize_text, temp_column_name, join_results
from rxledger.operators.keys import broadcast_if_small, null_safe_join
from rxledger.operators.ranking import add_running_totals
from rxledger.runtime import materialize

_RESULT_COLUMNS = ("size", "source_size", "target", "copies", "taken")


@dataclass(frozen=True)
class MixSettings:
    """Settings for allocating ``budget`` times the corpus size by ``weights``, capped at ``max_epochs`` per source.

    Weights are either a mapping by source name (None is the null source; unlisted sources get weight 0), or a
    sequence assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or not all(0 <= value < float("inf") for value in [*values, self.budget])
            or self.max_epochs < 1
        ):
            raise ValueError(
                "There must be weights, they and the budget must be 0 or more, and max_epochs positive."
            )


def word_count(text_col: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def prose_ratio(text_col: str) -> Column:
    """Return the fraction of letters and whitespace as a simple quality weight in [0, 1], or null for empty text."""
    text = sanitize_text(text_col)
    return 1 - F.try_divide(
        F.regexp_count(text, F.lit(r"[^a-z \p{L}\p{M}\s]")), F.length(text)
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = add_running_totals(
        sources.withColumn("last", F.isnull("source")),
        "source_size",
        "source",
        rank_by="last",
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def compute_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a ``target`` word count to each row of ``source`` and ``source_size``.

    Excess budget from capped sources is redistributed to the others by weight until none exceeds its cap.
    Only aggregates are collected to the driver, so this scales to any number of sources.
    """
    weighted = materialize(_with_weights(sources, settings.weights))
    weight = F.col("weight")
    cap = F.col("source_size") * float(settings.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        total, capped, uncapped_weight = (
            value or 0 for value in weighted.agg(*sums).first()
        )
        if (
            not uncapped_weight
            or (rate := (settings.budget * total - capped) / uncapped_weight)
            <= words_per_weight
        ):
            return weighted.select(
                *sources.columns,
                F.least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = rate


def _build_sampling_plan(doc_stats: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the result columns for each distinct ``doc`` from its ``source``, ``size`` and ``quality``."""
    by_doc = doc_stats.groupBy("doc", "source", "size")
    deduped = materialize(
        by_doc.agg(F.sum("size").alias("words"), F.max("quality").alias("quality"))
    )
    targets = compute_source_targets(
        deduped.groupBy("source").agg(F.sum("words").alias("source_size")), settings
    )
    exponential = -F.log1p(-random_uniform("doc", "mix", settings.seed))
    sort_key = F.when(F.col("quality") > 0, exponential / F.col("quality")).otherwise(
        float("inf")
    )
    ordered = add_running_totals(
        deduped.withColumn("key", sort_key),
        "words",
        "doc",
        by=["source"],
        rank_by="key",
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    # Include the document that crosses the target only if doing so brings the total closer to the target.
    is_sampled = F.col("running_total") - F.col("words") / 2 < remainder
    with_targets = null_safe_join(
        ordered, broadcast_if_small(targets), ["source"], "inner"
    )
    with_copies = with_targets.withColumn(
        "copies", (epochs + is_sampled.cast("int")).cast("int")
    )
    return materialize(
        with_copies.withColumn("taken", F.col("copies") * F.col("size")).select(
            "doc", *_RESULT_COLUMNS
        )
    )


def _build_keyed_plan(
    docs: DataFrame,
    settings: MixSettings,
    quality: Column | None,
    id_col: str,
    text_col: str,
    source_col: str,
) -> tuple[Column, DataFrame]:
    quality = (
        F.lit(1.0) if quality is None else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    source = F.col(source_col).cast("string")
    key = doc_key(id_col, sanitize_text(text_col), source)
    doc_stats = docs.select(key, source, word_count(text_col), quality).toDF(
        "doc", "source", "size", "quality"
    )
    return key, _build_sampling_plan(doc_stats, settings)


def plan_mix(
    docs: DataFrame,
    settings: MixSettings,
    quality: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add the sampling plan: ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    Documents are never split, so a source deviates from its target by at most half a document. Null or empty text
    has size 0, and sources with only such texts are not sampled. A null source is treated as a separate source.
    Documents with null or non-positive ``quality`` are sampled last. Duplicate rows all count and are sampled
    together using their highest quality. Ties are broken by id, so the mix is deterministic for a given seed.
    """
    key, plan = _build_keyed_plan(docs, settings, quality, id_col, text_col, source_col)
    return join_results(
        docs, key, plan, lambda result: {name: result[name] for name in _RESULT_COLUMNS}
    )


def mix_sources(
    docs: DataFrame,
    settings: MixSettings,
    quality: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each input row, unchanged, once for each of the ``copies`` that ``plan_mix`` assigns to it."""
    (key, plan), name = _build_keyed_plan(
        docs, settings, quality, id_col, text_col, source_col
    ), temp_column_name(docs)
    with_copies = join_results(
        docs, key, plan.select("doc", "copies"), lambda result: {name: result["copies"]}
    )
    return with_copies.withColumn(
        name, F.explode(F.array_repeat(F.lit(0), F.col(name)))
    ).drop(name)
