"""Generator expressions, which expand one row into rows with new columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_dimensions(dimensions: Mapping[str, str | Column]) -> Column:
    """Emit a (``dimension``, ``category``) row per entry, so that one aggregation covers all dimensions."""
    stack_args = [
        expr for name, value in dimensions.items() for expr in (F.lit(name), value)
    ]
    return F.stack(F.lit(len(dimensions)), *stack_args).alias("dimension", "category")


def unpivot_values(
    text_cols: Iterable[str], numeric_cols: Iterable[str], name_col: str
) -> Column:
    """Unpivot columns into rows, with the column name in ``name_col`` and its value in ``text`` or ``number``."""
    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("double")
    rows = [(F.lit(column), F.col(column), null_number) for column in text_cols]
    rows += [
        (F.lit(column), null_text, F.col(column).cast("double"))
        for column in numeric_cols
    ]
    return F.stack(F.lit(len(rows)), *(expr for row in rows for expr in row)).alias(
        name_col, "text", "number"
    )


def inline_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    After a plain projection, the optimizer would copy the expression into every filter that uses a field.
    It can't do so through a generator.
    """
    return F.inline(F.array(struct))
