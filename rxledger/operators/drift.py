"""Feature drift between cost model requests and the training data.

Both datasets are aggregated to value counts. Each distance metric then needs the training counts only for values
that appear in requests, which avoids replicating the training set for each day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.generators import unpivot_values
from rxledger.operators.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERICAL_FEATURES,
)
from rxledger.operators.ranking import add_running_totals
from rxledger.operators.requests import (
    deduplicate_calls,
    explode_request_batches,
    validate_requests,
)
from rxledger.runtime import materialize, run_concurrently, union_all

_DAY_AND_FEATURE = ["request_day", "feature"]
_SECONDS_PER_DAY = 86_400


def daily_requests(single_log: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Return the features and UTC call date of all valid requests. Redelivered calls are deduplicated."""
    single_requests = validate_requests(deduplicate_calls(single_log, "request_id"))
    batch_requests = explode_request_batches(
        deduplicate_calls(batch_log, "batch_id"), keep=["sent_at"]
    )
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("sent_at") / _SECONDS_PER_DAY).cast("int")
    )
    return union_all(
        df.filter("is_valid").select(day.alias("request_day"), *FEATURES)
        for df in (single_requests, batch_requests)
    )


def _value_counts(df: DataFrame, by: Sequence[str], count_col: str) -> DataFrame:
    unpivoted = df.select(
        *by, unpivot_values(CATEGORICAL_FEATURES, NUMERICAL_FEATURES, "feature")
    )
    return materialize(
        unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias(count_col))
    )


def _aggregate_daily_drift(
    counts: DataFrame, distance: Column, is_outside_training: Column
) -> DataFrame:
    return counts.groupBy(_DAY_AND_FEATURE).agg(
        F.sum("asked").alias("request_count"),
        distance.alias("distance"),
        F.sum(F.when(is_outside_training, F.col("asked")).otherwise(0)).alias(
            "outside_count"
        ),
    )


def _total_variation(
    asked: DataFrame, trained: DataFrame, training_rows: int
) -> DataFrame:
    """Compute the daily total variation distance for each categorical feature.

    Both distributions sum to 1, so half the sum of absolute differences equals the sum of positive differences.
    """
    categorical = asked.filter(F.col("text").isNotNull())
    daily_totals = categorical.groupBy(_DAY_AND_FEATURE).agg(
        F.sum("asked").alias("requests")
    )
    counts = categorical.join(daily_totals, _DAY_AND_FEATURE).join(
        trained.drop("number"), ["feature", "text"], "left"
    )
    expected = F.coalesce("trained", F.lit(0)) / training_rows * F.col("requests")
    distance = F.sum(F.greatest(F.col("asked") - expected, F.lit(0.0))) / F.sum("asked")
    return _aggregate_daily_drift(counts, distance, F.col("trained").isNull())


def _kolmogorov_smirnov(
    asked: DataFrame, trained: DataFrame, training_rows: int
) -> DataFrame:
    """Compute the daily Kolmogorov-Smirnov statistic for each numerical feature.

    The maximum difference between the two empirical CDFs occurs either at a requested value or just below one.
    """
    keys = ["feature", "number"]
    numerical = asked.filter(F.col("number").isNotNull())
    combined = trained.unionByName(
        numerical.select(keys), allowMissingColumns=True
    ).filter(F.col("number").isNotNull())
    training_counts = combined.groupBy(keys).agg(
        F.coalesce(F.sum("trained"), F.lit(0)).alias("trained")
    )
    training, requests = run_concurrently(
        asked.sparkSession,
        lambda: add_running_totals(
            training_counts, "trained", "number", by=["feature"], rank_by="number"
        ),
        lambda: add_running_totals(
            numerical, "asked", "number", by=_DAY_AND_FEATURE, rank_by="number"
        ),
    )
    counts = requests.join(
        training.select(
            *keys, "trained", F.col("running_total").alias("trained_up_to")
        ),
        keys,
    )
    train_le = F.col("trained_up_to")
    train_lt = F.col("trained_up_to") - F.col("trained")
    d_plus = F.col("running_total") / F.col("group_total") - train_le / training_rows
    d_minus = train_lt / training_rows - (
        F.col("running_total") - F.col("asked")
    ) / F.col("group_total")
    return _aggregate_daily_drift(
        counts,
        F.max(F.greatest(d_plus, d_minus)),
        (train_le == 0) | (train_lt == training_rows),
    )


def request_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Compute a drift ``distance`` from 0 to 1 and an ``outside_count`` per ``request_day`` and ``feature``.

    Categorical features use the total variation distance and count requests with unseen categories. Numerical
    features use the Kolmogorov-Smirnov statistic and count requests outside the training range. Both metrics are null
    if the training set is empty.
    """
    request_counts, training_counts = run_concurrently(
        requests.sparkSession,
        lambda: _value_counts(requests, ["request_day"], "asked"),
        lambda: _value_counts(training, [], "trained"),
    )
    training_rows = (training_counts.agg(F.sum("trained")).first()[0] or 0) // len(
        FEATURES
    )
    drift = union_all(
        metric(request_counts, training_counts, max(training_rows, 1))
        for metric in (_total_variation, _kolmogorov_smirnov)
    )
    return drift.withColumns(
        {
            name: F.when(F.lit(training_rows > 0), F.col(name))
            for name in ("distance", "outside_count")
        }
    )
