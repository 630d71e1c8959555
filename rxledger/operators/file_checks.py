"""Validate delivered files against the schema, the landed copy, and other deliveries."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.numbers import parse_decimal
from rxledger.functions.text import is_blank, names_where
from rxledger.operators.curation import clean_claims
from rxledger.schema import CLAIM_COLUMNS, CLAIM_KEY, RAW_COLUMNS, RAW_MEASURES
from rxledger.sources.claim_csv import BYTE_ORDER_MARK, split_lines
from rxledger.sources.deliveries import Delivery, filter_delivery_lines

_HEADER_PATTERN = (
    rf"(?i)\A{BYTE_ORDER_MARK}?"
    + ",".join(f'(?:{n}|"{n}")' for n in RAW_COLUMNS)
    + r"\z"
)


def _field_count(line: Column) -> Column:
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, '"[^"]*+"', "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def has_expected_header() -> Column:
    """Check whether a delivery's ``header`` lists the 22 claim columns in the expected order."""
    return F.col("header").rlike(_HEADER_PATTERN)


def check_claim_files(claim_files: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Validate each delivery's header and count its blank, malformed and duplicate lines.

    Identical lines are grouped first, so each distinct line is parsed only once.
    """
    line = F.col("line_text")
    distinct_lines = claim_lines.groupBy("file_id", "line_text").agg(
        F.count("*").alias("copies")
    )
    invalid_numbers = [
        F.col(name).isNotNull() & parse_decimal(F.col(name)).isNull()
        for name in RAW_MEASURES
    ]
    line_checks = split_lines(distinct_lines, RAW_COLUMNS).select(
        "file_id",
        "copies",
        is_blank(line).alias("blank"),
        _field_count(line).alias("fields"),
        reduce(operator.or_, invalid_numbers).alias("bad_number"),
    )
    occurrences = F.col("copies")
    is_non_blank = ~F.col("blank")
    metrics = {
        "line_count": occurrences,
        "blank_lines": F.when(~is_non_blank, occurrences),
        "short_lines": F.when(
            is_non_blank & (F.col("fields") < len(RAW_COLUMNS)), occurrences
        ),
        "long_lines": F.when(F.col("fields") > len(RAW_COLUMNS), occurrences),
        "bad_number_lines": F.when(F.col("bad_number"), occurrences),
        "repeated_lines": F.when(is_non_blank, occurrences - 1),
    }
    counts = line_checks.groupBy("file_id").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    header_ok = has_expected_header().alias("header_ok")
    headers = claim_files.select("file_id", "data_year", header_ok)
    return headers.join(counts, "file_id", "left").fillna(0, list(metrics))


def compare_with_landed(
    claim_lines: DataFrame,
    deliveries: Sequence[Delivery],
    landed: DataFrame,
    header: str,
    num_parts: int,
) -> DataFrame:
    """Reconcile one year's deliveries with its landed lines in one shuffle, matching exactly and counting duplicates.

    ``landed`` has one ``value`` per line and contains ``header`` once for each of its ``num_parts`` part files.
    """
    all_lines = (
        filter_delivery_lines(claim_lines, deliveries)
        .select("file_id", "line_text")
        .unionByName(
            landed.select(F.col("value").alias("line_text")), allowMissingColumns=True
        )
    )
    header_count = F.when(
        F.col("line_text") == header.removeprefix(BYTE_ORDER_MARK), num_parts
    ).otherwise(0)
    line_counts = all_lines.groupBy("line_text").agg(
        F.greatest(
            F.count_if(F.col("file_id").isNull()) - header_count, F.lit(0)
        ).alias("landed"),
        F.array(
            *(
                F.count_if(F.col("file_id") == delivery.file_id)
                for delivery in deliveries
            )
        ).alias("delivered"),
    )

    def build_delivery_metrics(index: int, delivery: Delivery) -> Column:
        source_count = F.col("delivered")[index]
        landed_count = F.col("landed")
        size = F.octet_length("line_text") + 1
        metrics = {
            "source_lines": source_count,
            "landed_lines": landed_count,
            "source_bytes": source_count * size,
            "landed_bytes": landed_count * size,
            "missing_lines": source_count - F.least(source_count, landed_count),
            "extra_lines": landed_count - F.least(source_count, landed_count),
        }
        return F.struct(
            F.lit(delivery.file_id).cast("bigint").alias("file_id"),
            F.lit(delivery.data_year).alias("data_year"),
            *(
                F.coalesce(F.sum(metric), F.lit(0)).alias(name)
                for name, metric in metrics.items()
            ),
        )

    totals = line_counts.agg(
        F.array(
            *(build_delivery_metrics(*pair) for pair in enumerate(deliveries))
        ).alias("deliveries")
    )
    matches = (F.col("missing_lines") == 0) & (F.col("extra_lines") == 0)
    return totals.select(F.inline("deliveries")).withColumn("matches", matches)


def diff_curated_rows(raw: DataFrame, is_new: Column, order_column: str) -> DataFrame:
    """Return the curated rows added, removed or changed between each year's old and new delivery in ``raw``.

    A single aggregation deduplicates and matches the deliveries by taking the first row per key from each.
    """
    keys = ["data_year", *CLAIM_KEY]
    value_columns = [name for name in CLAIM_COLUMNS if name not in keys]
    side_filters = {"old": ~is_new, "new": is_new}
    pairs = (
        clean_claims(raw)
        .groupBy(*keys)
        .agg(
            *(
                F.min_by(
                    F.struct(*value_columns), F.when(condition, F.col(order_column))
                ).alias(side)
                for side, condition in side_filters.items()
            )
        )
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    in_both = before.isNotNull() & after.isNotNull()
    change_flags = {
        name: in_both & ~before[name].eqNullSafe(after[name]) for name in value_columns
    }
    return pairs.filter(~before.eqNullSafe(after)).select(
        *keys,
        change_type.alias("change_type"),
        names_where(change_flags).alias("changed_columns"),
        before["total_claims"].alias("old_claims"),
        after["total_claims"].alias("new_claims"),
        before["total_drug_cost"].alias("old_cost"),
        after["total_drug_cost"].alias("new_cost"),
    )
