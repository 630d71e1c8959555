"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modeled as a distribution over byte n-grams, counted across its training texts, and a word's
likelihood is that of its n-grams. A document is modeled as a mixture of languages. Expectation-maximisation (EM)
estimates the mixture weights, and languages are added one at a time while the penalised likelihood improves.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.arrays import Words, to_byte_buffers, chunk_texts
from rxledger.llm.rows import sanitize_text, with_computed_columns

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
MAX_LANGUAGES = 512
# Interpolation weight of the cross-language average distribution, so that unseen n-grams favour no language.
SMOOTHING = 0.01
# Floor on a word's likelihood relative to its most likely language, since names and loanwords occur in any language.
WORD_FLOOR = 1e-3
MAX_ITERATIONS = 100
TOLERANCE = 1e-4

_MIXTURE_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))


@dataclass(frozen=True)
class LanguageSettings:
    """Feature hashing and model selection settings.

    N-grams are hashed into 2**``hash_bits`` buckets, which bounds the model size regardless of the corpus.
    For a document of n words, each additional language must improve the log-likelihood by more than
    log(n) / 2, as in BIC, plus n * ``penalty_per_word``.
    """

    hash_bits: int = 17
    penalty_per_word: float = 0.05


def _hash_ngrams(words: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides, and return the hash bucket and word index of every byte n-gram."""
    space, separator = (pa.scalar(text, words.type) for text in (" ", ""))
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
    ngrams = data.astype(np.uint64)
    buckets = []
    word_indices = []
    for order in range(2, max(NGRAM_ORDERS) + 1):
        ngrams = ngrams[:-1] << 8 | data[order - 1 :]
        if order in NGRAM_ORDERS:
            within_word = byte_to_word[: len(ngrams)] == byte_to_word[order - 1 :]
            buckets.append(
                ngrams[within_word] * np.uint64(0x9E3779B97F4A7C15) >> 64 - hash_bits
            )
            word_indices.append(byte_to_word[order - 1 :][within_word])
    return np.concatenate(buckets).astype(np.intp), np.concatenate(word_indices)


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)


def estimate_proportions(likelihoods: np.ndarray) -> np.ndarray:
    """Estimate maximum-likelihood mixture weights with EM, given one row per word and one column per language."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(MAX_ITERATIONS):
        prev_weights = weights
        weights = (
            weights * (1 / (likelihoods @ weights) @ likelihoods) / len(likelihoods)
        )
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights / weights.sum()


def select_languages(
    likelihoods: np.ndarray, penalty_per_word: float
) -> dict[int, float]:
    """Greedily select languages by penalised likelihood, and return their mixture weights by language index."""
    monolingual_scores = np.log(likelihoods).sum(axis=0)
    selected = [int(monolingual_scores.argmax())]
    weights = np.ones(1)
    score = monolingual_scores.max()
    penalty = np.log(len(likelihoods)) / 2 + penalty_per_word * len(likelihoods)
    while len(selected) < len(monolingual_scores):
        # Try the language that scores best when added with a mixture weight of 0.1.
        trial_scores = np.log(
            0.9 * (likelihoods[:, selected] @ weights)[:, None] + 0.1 * likelihoods
        ).sum(axis=0)
        trial_scores[selected] = -np.inf
        candidate_langs = [*selected, int(trial_scores.argmax())]
        candidate_weights = estimate_proportions(likelihoods[:, candidate_langs])
        candidate_score = np.log(
            likelihoods[:, candidate_langs] @ candidate_weights
        ).sum()
        if candidate_score - penalty <= score:
            break
        selected = candidate_langs
        weights = candidate_weights
        score = candidate_score
    return dict(zip(selected, weights.tolist()))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted ``languages``, each with a row of ``log_probabilities`` over the n-gram buckets."""

    languages: list[str]
    log_probabilities: np.ndarray
    settings: LanguageSettings

    def mixtures(self, texts: pa.Array) -> Iterator[list[tuple[str, float]]]:
        """Yield the (language, share of words) pairs of each text, in descending order of share."""
        if not self.languages:
            yield from ([] for _ in texts)
            return
        words = Words.of(texts)
        buckets, word_indices = _hash_ngrams(words.vocabulary, self.settings.hash_bits)
        # Average over the n-gram orders, since each one covers the same characters.
        log_likelihoods = np.column_stack(
            [np.bincount(word_indices, row[buckets]) for row in self.log_probabilities]
        ) / len(NGRAM_ORDERS)
        likelihoods = (
            np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            + WORD_FLOOR
        )
        has_letter = _has_letter(words.vocabulary)
        for codes in np.split(words.codes, words.bounds[1:-1]):
            doc_likelihoods = likelihoods[codes[has_letter[codes]]]
            mixture = (
                select_languages(doc_likelihoods, self.settings.penalty_per_word)
                if len(doc_likelihoods)
                else {}
            )
            yield sorted(
                ((self.languages[i], share) for i, share in mixture.items()),
                key=lambda x: (-x[1], x[0]),
            )


def fit_language_model(
    train_df: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Fit a model from the n-gram counts of all labelled rows. Languages whose texts have no letters are skipped."""
    num_buckets = 2**settings.hash_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = defaultdict(lambda: np.zeros(num_buckets))
            for sub_batch in (batch[chunk] for chunk in chunk_texts(batch["text"])):
                for language in sub_batch["lang"].unique():
                    words = Words.of(
                        sub_batch["text"].filter(pc.equal(sub_batch["lang"], language))
                    )
                    buckets, word_indices = _hash_ngrams(
                        words.vocabulary, settings.hash_bits
                    )
                    word_counts = np.bincount(words.codes) * _has_letter(
                        words.vocabulary
                    )
                    totals[language] += np.bincount(
                        buckets, word_counts[word_indices], num_buckets
                    )
            for language, counts in totals.items():
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(nonzero)),
                        "bucket": nonzero,
                        "count": counts[nonzero],
                    }
                )

    labelled = (
        train_df.select(F.col(lang_col).cast("string"), sanitize_text(text_col))
        .toDF("lang", "text")
        .dropna()
    )
    counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket bigint, count double"
    )
    totals = counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    per_language = totals.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "count")).alias("counts")
    )
    table = per_language.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if len(table) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has over {MAX_LANGUAGES} values. Is it a column of languages?"
        )

    frequencies = np.zeros((len(table), num_buckets))
    for row, entries in zip(frequencies, table["counts"]):
        row[entries.values.field("bucket").to_numpy()] = entries.values.field(
            "count"
        ).to_numpy()
        row /= row.sum()
    average = (frequencies.sum(axis=0) + 1 / num_buckets) / (len(table) + 1)
    smoothed = np.log((1 - SMOOTHING) * frequencies + SMOOTHING * average).astype(
        np.float32
    )
    return LanguageModel(table["lang"].to_pylist(), smoothed, settings)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``languages`` with their shares, the dominant language as ``lang_pred``, and its share as ``score``.

    Only the text column is read. If the text is null or has no letters, or the model has no languages, the list
    is empty, ``lang_pred`` is 'und' and ``score`` is 0. Ties are broken by language sort order.
    """

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def language_mixture(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                mixture
                for chunk in chunk_texts(texts)
                for mixture in model.mixtures(texts[chunk])
            ],
            _MIXTURE_TYPE,
        )

    def build_columns(mixture: Column) -> dict[str, Column]:
        dominant = F.get(mixture, 0)
        return {
            "lang_pred": F.coalesce(dominant["lang"], F.lit(UNDETERMINED)),
            "score": F.coalesce(dominant["share"], F.lit(0.0)),
            "languages": mixture,
        }

    return with_computed_columns(
        docs, language_mixture(sanitize_text(text_col)), build_columns
    )
