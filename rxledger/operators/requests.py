"""Parse and validate the JSON bodies of calls to the cost service.

Apart from ``deduplicate_calls``, parsing and validation are stateless and work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.claims import DRUG_TYPES
from rxledger.functions.generators import inline_struct
from rxledger.functions.json_values import (
    as_array,
    as_number,
    as_object,
    as_string,
    parse_with_marker,
    extract_single_value,
)
from rxledger.functions.text import names_where, strip
from rxledger.operators.features import UNKNOWN

# Request fields, in the order in which validation errors are reported.
REQUEST_FIELDS = (
    "state",
    "specialty",
    "drug_type",
    "total_claims",
    "total_beneficiaries",
    "drug_name",
)
MAX_BATCH_SIZE = 100


def deduplicate_calls(calls: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate calls by ``id_column``. Duplicates within each task are dropped before the shuffle."""
    return calls.dropDuplicates([id_column])


def _normalize_fields(payload: Column) -> dict[str, Column]:
    """Normalize each field, using its default if it is absent and null if it has the wrong JSON type."""
    beneficiaries = payload["total_beneficiaries"]
    drug_name = payload["drug_name"]
    return {
        "state": strip(F.upper(as_string(payload["state"]))),
        "specialty": as_string(payload["specialty"]),
        "drug_type": F.lower(as_string(payload["drug_type"])),
        "total_claims": as_number(payload["total_claims"]),
        "total_beneficiaries": F.when(beneficiaries.isNull(), 0.0).otherwise(
            as_number(beneficiaries)
        ),
        "drug_name": F.when(drug_name.isNull(), UNKNOWN).otherwise(
            as_string(drug_name)
        ),
    }


def _invalid_fields() -> Column:
    rules = {name: F.col(name).isNotNull() for name in REQUEST_FIELDS} | {
        "drug_type": F.col("drug_type").isin(*DRUG_TYPES),
        "total_claims": F.col("total_claims") >= 1,
        "total_beneficiaries": F.col("total_beneficiaries") >= 0,
    }
    return names_where({name: ~rule.eqNullSafe(True) for name, rule in rules.items()})


def _parse_body(calls: DataFrame) -> DataFrame:
    parsed = calls.withColumn("document", parse_with_marker(F.col("body")))
    return parsed.withColumn(
        "document", extract_single_value(F.col("document"), F.col("body"))
    )


def _validate(df: DataFrame, request: Column, keep: Sequence[str]) -> DataFrame:
    payloads = df.select(*keep, as_object(request, REQUEST_FIELDS).alias("sent"))
    errors = F.when(F.col("sent").isNull(), F.array(F.lit("body"))).otherwise(
        _invalid_fields()
    )
    validated = payloads.withColumns(_normalize_fields(F.col("sent"))).select(
        "*", inline_struct(F.struct(errors.alias("errors")))
    )
    is_valid = F.size("errors") == 0
    values = [F.when(is_valid, F.col(name)).alias(name) for name in REQUEST_FIELDS]
    return validated.select(*keep, is_valid.alias("is_valid"), "errors", *values)


def validate_requests(calls: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``errors`` and the six normalized fields, which are null unless the ``body`` is valid.

    ``errors`` lists the invalid fields, or is ['body'] if the body is not a JSON object. An explicit null is
    invalid even if the field has a default.
    """
    return _validate(_parse_body(calls), F.col("document"), calls.columns)


def parse_batches(calls: DataFrame) -> DataFrame:
    """Parse each batch ``body`` into ``items``, or null if it is not a JSON object with a "requests" array."""
    return (
        _parse_body(calls)
        .withColumn("items", as_array(F.col("document"), "requests"))
        .drop("document")
    )


def validate_items(batches: DataFrame) -> DataFrame:
    """Explode ``parse_batches`` output into one row per item and validate each as in ``validate_requests``.

    Adds ``item_index``. A batch without items produces one row with a null ``item_index``.
    """
    passthrough_columns = batches.drop("items").columns
    items = batches.select(
        *passthrough_columns, F.posexplode_outer("items").alias("item_index", "item")
    )
    return _validate(items, F.col("item"), [*passthrough_columns, "item_index"])


def explode_request_batches(
    calls: DataFrame, max_size: int = MAX_BATCH_SIZE, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode accepted batches with ``validate_items``. Each rejected batch produces one row with its body.

    ``batch_status`` is either 'accepted' or the rejection reason: 'malformed', 'too_large' or 'empty'.
    """
    size = F.array_size("items")
    reason = (
        F.when(size.isNull(), "malformed")
        .when(size > max_size, "too_large")
        .when(size == 0, "empty")
    )
    batches = parse_batches(calls).select(
        "batch_id",
        *keep,
        reason.otherwise("accepted").alias("batch_status"),
        F.when(reason.isNotNull(), F.col("body")).alias("rejected_body"),
        F.when(reason.isNull(), F.col("items")).alias("items"),
    )
    return validate_items(batches)


def request_outcomes(calls: DataFrame) -> DataFrame:
    """Return each call's ID, the UTC hour it was sent, and its ``outcome``: 'accepted' or its first validation error."""
    # date_trunc would truncate in the session time zone, whose UTC offset may not be a whole number of hours.
    seconds = F.unix_seconds("sent_at")
    hour_start = F.timestamp_seconds(seconds - F.pmod(seconds, 3600))
    outcome = F.coalesce(F.get("errors", 0), F.lit("accepted"))
    return validate_requests(calls).select(
        "request_id", hour_start.alias("hour_start"), outcome.alias("outcome")
    )


def hourly_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count ``request_outcomes`` per hour and outcome."""
    return outcomes.groupBy("hour_start", "outcome").agg(
        F.count("*").alias("request_count")
    )
