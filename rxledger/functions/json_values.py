"""Strict JSON access through Spark's variant type.

``from_json`` coerces 6 to the string '6' and can't distinguish a missing key from a null. Validation needs both
distinctions, and a variant preserves them.

Spark's parser treats a document as malformed if it is nested over 1,000 levels deep, or has a key longer than 50,000
characters or a number longer than 1,000. Duplicate keys are also rejected, unless the session sets
``spark.sql.variant.allowDuplicateKeys``, as ``build_session`` does; then the last value is used.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxledger.functions.numbers import is_finite, parse_decimal


def parse_with_marker(text: Column) -> Column:
    """Parse ``text`` as the first element of an array, followed by an end marker, for ``extract_single_value``.

    Without the marker, Spark would stop after the first JSON value and ignore trailing content.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    return F.try_parse_json(wrapped)


def extract_single_value(parsed: Column, text: Column) -> Column:
    """Return the variant in ``parse_with_marker(text)``, or null unless the text is exactly one JSON value."""
    ends_at_marker = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(ends_at_marker, F.try_variant_get(parsed, "$[0]", "variant"))


def as_object(value: Column, keys: Iterable[str]) -> Column:
    """Return a struct with one variant per key (null for missing keys), or null if ``value`` is not an object."""
    return F.try_variant_get(
        value, "$", f"struct<{', '.join(f'{key}: variant' for key in keys)}>"
    )


def as_array(value: Column, key: str) -> Column:
    """Return the JSON array under ``key`` as variants, or null if ``value`` is not an object with such an array."""
    return F.try_variant_get(value, f"$.{key}", "array<variant>")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def as_number(value: Column) -> Column:
    """Convert a finite JSON number or decimal string to a double. Return null for any other value."""
    value_type = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    parsed = parse_decimal(F.try_variant_get(value, "$", "string"))
    return F.when(
        ~value_type.isin("STRING", "BOOLEAN") & is_finite(number), number
    ).when(value_type == "STRING", parsed)
