"""String helpers. Spark's ``trim`` only removes spaces; Unicode whitespace also includes tabs and no-break spaces."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def has_visible_text(text: Column) -> Column:
    """Check whether the text contains any character other than Unicode whitespace."""
    return text.rlike(f"[^{_SPACE}]")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only space characters."""
    return F.trim(text) == ""


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    # array_compact would disable whole-stage codegen for the entire projection.
    return F.array_remove(
        F.array(
            *(F.when(cond, name).otherwise("") for name, cond in conditions.items())
        ),
        "",
    )
