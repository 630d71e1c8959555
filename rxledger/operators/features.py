"""Feature preparation, train/test splitting and categorical encoding for the cost model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.claims import cost_per_claim, drug_type
from rxledger.functions.draws import DEFAULT_SEED, random_uniform
from rxledger.functions.text import names_where
from rxledger.operators.curation import filter_costed_claims
from rxledger.operators.keys import broadcast_if_small
from rxledger.operators.selection import exact_quantile
from rxledger.runtime import map_concurrently

CATEGORICAL_FEATURES = ("state", "specialty", "drug_type", "drug_name")
NUMERICAL_FEATURES = ("total_claims", "total_beneficiaries")
FEATURES = CATEGORICAL_FEATURES + NUMERICAL_FEATURES
TARGET = "cost_per_claim"

UNKNOWN = "Unknown"
UNSEEN_CODE = -1
OUTLIER_QUANTILE = 0.995
TEST_FRACTION = 0.2


def prepare_features(claims: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, six features and target for rows with claims and a cost. Text is not cleaned."""
    features = filter_costed_claims(claims).select(
        *keep,
        F.col("prescriber_state").alias("state"),
        F.col("prescriber_specialty").alias("specialty"),
        drug_type(ignore_white_space=True).alias("drug_type"),
        F.col("generic_name").alias("drug_name"),
        *NUMERICAL_FEATURES,
        cost_per_claim().alias(TARGET),
    )
    return features.fillna(
        {**dict.fromkeys(CATEGORICAL_FEATURES, UNKNOWN), "total_beneficiaries": 0.0}
    )


def trim_upper_quantile(
    df: DataFrame, column: str = TARGET, q: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Keep the rows at or below the exact ``q`` quantile of ``column``."""
    return df.filter(F.col(column) <= F.lit(exact_quantile(df, column, q)))


def build_training_set(
    claims: DataFrame, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Apply ``prepare_features`` and remove high-cost outliers, which would dominate a squared loss."""
    return trim_upper_quantile(prepare_features(claims, keep))


def compute_target_stats(claims: DataFrame) -> DataFrame:
    """Return a single row with the outlier cutoff and the count, range and mean of target values at or below it."""
    features = prepare_features(claims)
    cutoff = F.lit(exact_quantile(features, TARGET, OUTLIER_QUANTILE)).cast("double")
    trimmed_target = F.when(F.col(TARGET) <= cutoff, F.col(TARGET))
    return features.agg(
        F.count("*").alias("costed_rows"),
        cutoff.alias("cutoff"),
        F.count(trimmed_target).alias("prepared_rows"),
        F.min(trimmed_target).alias("min_target"),
        F.max(trimmed_target).alias("max_target"),
        F.avg(trimmed_target).alias("mean_target"),
    )


def train_test_split(
    df: DataFrame,
    key: str = "row_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'), assigned deterministically from the row's key and the seed."""
    return df.withColumn(
        "split",
        F.when(random_uniform(key, "split", seed) < test_fraction, "test").otherwise(
            "train"
        ),
    )


def _count_categories(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    unpivoted = df.unpivot(list(by), list(CATEGORICAL_FEATURES), "feature", "category")
    return unpivoted.groupBy(*by, "feature", "category").agg(
        F.count("*").alias("row_count")
    )


def build_category_codes(
    df: DataFrame, by: Sequence[str] = (), book_ids: Column | None = None
) -> DataFrame:
    """Build one code book per ``by`` group, mapping each feature's sorted categories to zero-based ordinal codes.

    For overlapping code books, ``book_ids`` is an array column listing the code books each group contributes to. The
    result then has a ``book`` column in place of the ``by`` columns.
    """
    counts = _count_categories(df, by)
    if book_ids is not None:
        exploded = counts.withColumn("book", F.explode(book_ids))
        by = ["book"]
        counts = exploded.groupBy("book", "feature", "category").agg(
            F.sum("row_count").alias("row_count")
        )
    code = (
        F.row_number().over(Window.partitionBy(*by, "feature").orderBy("category")) - 1
    )
    return counts.select(*by, "feature", "category", code.alias("code"), "row_count")


def encode(df: DataFrame, code_book: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``features``, an array of the four category codes (-1 if unseen) and the two numerical features.

    The code book should be materialized and can be any size: each feature's lookup table is joined separately and
    broadcast only if it is small enough.
    """

    def build_lookup(name: str) -> DataFrame:
        lookup = code_book.filter(F.col("feature") == name).select(
            *by, "category", "code"
        )
        return broadcast_if_small(
            lookup.withColumnsRenamed({"category": name, "code": f"_{name}_code"})
        )

    encoded = df
    for name, lookup in zip(
        CATEGORICAL_FEATURES,
        map_concurrently(df.sparkSession, build_lookup, CATEGORICAL_FEATURES),
    ):
        encoded = encoded.join(lookup, [*by, name], "left")
    codes = [
        F.coalesce(f"_{name}_code", F.lit(UNSEEN_CODE)) for name in CATEGORICAL_FEATURES
    ]
    return encoded.select(
        *df.columns, F.array(*codes, *NUMERICAL_FEATURES).alias("features")
    )


def unseen_features() -> Column:
    """Return the names of the categorical features that ``encode`` marked as unseen."""
    return names_where(
        {
            name: F.col("features")[i] == UNSEEN_CODE
            for i, name in enumerate(CATEGORICAL_FEATURES)
        }
    )


def find_unseen_categories(df: DataFrame, code_book: DataFrame) -> DataFrame:
    """Return each ``feature`` and ``category`` in ``df`` that is missing from the code book, with its ``row_count``."""
    return _count_categories(df).join(code_book, ["feature", "category"], "left_anti")
