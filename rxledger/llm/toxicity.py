"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is a weighted sum of sparse features: its words and their stems. All grades share one set of
weights and differ only in their threshold: P(grade <= k) = sigmoid(threshold[k] - score). With two grades there
is a single threshold, and the expected severity is the probability of the higher grade.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.arrays import Words, chunk_texts
from rxledger.llm.rows import sanitize_text, with_computed_columns
from rxledger.operators.keys import first_per_key
from rxledger.runtime import materialize

STEM_LENGTHS = (4, 6)
# A feature's value is count ** COUNT_POWER / sqrt(word count / TYPICAL_WORDS). With this normalisation a few insults
# are enough to flag a short text, while in a long text they are neither diluted nor accumulated by chance.
COUNT_POWER = 0.75
TYPICAL_WORDS, FEWEST_WORDS = 100, 30


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_rows`` labelled texts are sampled, by the hash of their id.

    At most ``max_features`` are selected. Each must occur in at least ``min_texts`` texts, whose mean grade must
    exceed the overall mean by ``min_trend`` standard errors and ``min_effect`` standard deviations; the latter
    filters out common words. ``l1`` and ``l2`` regularise the weights, which are constrained to be non-negative
    so that polite words cannot offset an insult.
    """

    max_rows: int = 40_000
    max_features: int = 2_000
    min_texts: int = 3
    min_trend: float = 3.0
    min_effect: float = 0.25
    l1: float = 0.1
    l2: float = 0.01
    steps: int = 300


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: the ``weights`` of ``features`` and the ascending ``thresholds`` between adjacent ``grades``.

    All fields are plain values, so ``dataclasses.asdict`` is JSON-serialisable. Stem features end in '*'.
    """

    grades: list[int]
    thresholds: list[float]
    features: list[str]
    weights: list[float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the grade probabilities, with one row per text and one column per grade."""
        rows, columns, values = _build_feature_matrix(
            Words.of(texts), pa.array(self.features, pa.large_string())
        )
        scores = np.bincount(rows, values * np.array(self.weights)[columns], len(texts))
        return np.diff(
            _sigmoid(np.array(self.thresholds) - scores[:, None]), prepend=0, append=1
        )

    def severity(self, text_col: str) -> Column:
        """Return a struct column with the ``expected`` severity and the most likely ``grade``."""

        @F.arrow_udf("struct<expected: double, grade: bigint>")
        def ordinal_severity(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [self.probabilities(texts[chunk]) for chunk in chunk_texts(texts)]
            )
            grades = np.array(self.grades)
            return pa.StructArray.from_arrays(
                [probs @ grades, grades[probs.argmax(axis=1)]], ["expected", "grade"]
            )

        return ordinal_severity(sanitize_text(text_col))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _feature_names(words: Words) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems for each stem length (null for words shorter than that length)."""
    yield words.vocabulary
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words.vocabulary, stem_length, 2**31 - 1, "*")
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(words.vocabulary), stem_length), stems, None
        )


def _build_feature_matrix(
    words: Words, features: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse matrix of texts by ``features`` in COO format: rows, columns and values."""
    text_indices = words.owners()
    flat_indices = []
    num_features = max(len(features), 1)
    for names in _feature_names(words):
        columns = pc.index_in(names, features).fill_null(-1).to_numpy()[words.codes]
        flat_indices.append(
            text_indices[columns >= 0] * num_features + columns[columns >= 0]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, num_features)
    return (
        rows,
        columns,
        counts**COUNT_POWER
        / np.sqrt(np.maximum(words.counts[rows], FEWEST_WORDS) / TYPICAL_WORDS),
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` (``text``, ``grade``) pairs, deduplicated so repeated texts don't bias the fit."""
    matched = (
        labels.dropna()
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("id"), "id", "left_semi")
    )
    sample = matched.orderBy(F.xxhash64("id")).limit(max_rows)
    texts = first_per_key(docs.join(F.broadcast(sample), "id"), ["id"], "text").select(
        "text", "grade"
    )
    return materialize(texts.distinct())


def _select_features(
    sample: DataFrame, grades: np.ndarray, settings: ToxicitySettings
) -> list[str]:
    """Select the features with the strongest positive trend across grades (the Cochran-Armitage statistic)."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in chunk_texts(batch["text"])
        ):
            words = Words.of(chunk["text"])
            for names in _feature_names(words):
                encoded = names.dictionary_encode("encode")
                keys = np.sort(
                    encoded.indices.to_numpy().astype(np.int64)[words.codes]
                    * len(chunk)
                    + words.owners()
                )
                feature_idx, text_idx = np.divmod(
                    keys[np.diff(keys, prepend=-1) > 0], len(chunk)
                )
                sums = np.bincount(feature_idx), np.bincount(
                    feature_idx, chunk["grade"].to_numpy()[text_idx]
                ).astype(float)
                yield pa.record_batch(
                    [encoded.dictionary.cast(chunk["text"].type), *sums],
                    ["feature", "texts", "grades"],
                )

    counts = sample.mapInArrow(
        count_features, "feature string, texts bigint, grades double"
    ).dropna()
    totals = counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("grades").alias("grades")
    )
    doc_freq = F.col("texts")
    effect = (F.col("grades") / doc_freq - float(grades.mean())) / float(grades.std())
    trend = F.try_divide(effect * F.sqrt(doc_freq), F.sqrt(1 - doc_freq / len(grades)))
    is_predictive = (
        (doc_freq >= settings.min_texts)
        & (effect >= settings.min_effect)
        & (trend >= settings.min_trend)
    )
    top_features = (
        totals.filter(is_predictive)
        .orderBy(trend.desc(), "feature")
        .limit(settings.max_features)
    )
    return [row.feature for row in top_features.collect()]


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    num_features: int,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum penalised likelihood, using projected RMSprop on a sparse matrix.

    ``ranks`` holds the zero-based dense rank of each row's grade. Thresholds are parameterised as the first
    threshold followed by log increments, which keeps them ordered.
    """
    cum_probs = np.bincount(ranks).cumsum()[:-1] / len(ranks)
    thresholds = np.log(cum_probs / (1 - cum_probs))
    params = np.concatenate(
        [np.zeros(num_features), thresholds[:1], np.log(np.diff(thresholds))]
    )
    weights = params[:num_features]
    threshold_params = params[num_features:]
    grad_sq_sum = np.ones(len(params))
    for step_size in np.linspace(1, 0, settings.steps):
        scores = np.bincount(rows, values * weights[columns], len(ranks))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = _sigmoid(edges[ranks] - scores)
        upper = _sigmoid(edges[ranks + 1] - scores)
        gap_term = 1 / np.expm1(np.diff(edges))[ranks]
        penalty_grad = settings.l1 + settings.l2 * weights
        weight_grad = (
            np.bincount(columns, values * (1 - lower - upper)[rows], num_features)
            + penalty_grad
        )
        threshold_grad = (
            np.bincount(ranks, lower + gap_term)[1:]
            - np.bincount(ranks, 1 - upper + gap_term)[:-1]
        )
        threshold_param_grad = threshold_grad[::-1].cumsum()[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        gradient = np.concatenate(
            [
                np.where((weights > 0) | (weight_grad < 0), weight_grad, 0),
                threshold_param_grad,
            ]
        )
        grad_sq_sum = 0.98 * grad_sq_sum + gradient**2
        params -= step_size * gradient / np.sqrt(grad_sq_sum + 1)
        np.maximum(weights, 0, out=weights)
        thresholds = np.append(
            threshold_params[0], np.exp(threshold_params[1:])
        ).cumsum()
    return weights, thresholds


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: ToxicitySettings = ToxicitySettings(),
) -> SeverityModel:
    """Fit the model to the documents that have an integer grade in ``labels``. Any number of grades is supported.

    Labels with a null id, a null grade or no matching document are ignored. An id with multiple labels gets the
    highest grade. With fewer than two distinct grades, the model always predicts the only grade, or 0 if none.
    """
    texts = docs.select(F.col(id_col), sanitize_text(text_col)).toDF("id", "text")
    grade_labels = labels.select(F.col(id_col), F.col(grade_col).cast("long")).toDF(
        "id", "grade"
    )
    sample = _sample_labelled_texts(texts, grade_labels, settings.max_rows)
    grade_counts = dict(sorted(sample.groupBy("grade").count().collect()))
    if len(grade_counts) < 2:
        return SeverityModel(list(grade_counts) or [0], [], [], [])
    features = _select_features(
        sample, np.repeat(list(grade_counts), list(grade_counts.values())), settings
    )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in chunk_texts(batch["text"])
        ):
            rows, columns, values = _build_feature_matrix(
                Words.of(chunk["text"]), pa.array(features, pa.large_string())
            )
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
            lists = (
                pa.ListArray.from_arrays(offsets, entries)
                for entries in (columns.astype(np.int32), values)
            )
            yield pa.record_batch(
                [chunk["order"], chunk["grade"], *lists],
                ["order", "grade", "columns", "values"],
            )

    schema = "order bigint, grade bigint, columns array<int>, values array<double>"
    with_sort_key = sample.withColumn("order", F.xxhash64("text", "grade"))
    matrix = with_sort_key.mapInArrow(vectorize, schema).toArrow().sort_by("order")
    coo_arrays = pc.list_parent_indices(matrix["columns"]), *map(
        pc.list_flatten, matrix.columns[2:]
    )
    ranks = np.searchsorted(list(grade_counts), matrix["grade"].to_numpy())
    weights, thresholds = fit_cumulative_link(
        *(arr.to_numpy() for arr in coo_arrays), ranks, len(features), settings
    )
    nonzero = np.flatnonzero(weights)
    return SeverityModel(
        list(grade_counts),
        thresholds.tolist(),
        [features[i] for i in nonzero],
        weights[nonzero].tolist(),
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_severity``, the most likely ``severity_grade``, and ``toxic`` (expected >= ``threshold``).

    Null or empty texts have no features and so get the lowest possible severity. Rows are scored independently.
    """

    def build_output_columns(severity: Column) -> dict[str, Column]:
        expected = severity["expected"]
        return {
            "expected_severity": expected,
            "severity_grade": severity["grade"],
            "toxic": expected >= threshold,
        }

    return with_computed_columns(docs, model.severity(text_col), build_output_columns)


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, leaving all columns unchanged."""
    return docs.filter(model.severity(text_col)["expected"] < threshold)
