"""Post-processing of raw predictions for scoring responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxledger.functions.numbers import round_decimal_half_even

BAND_WIDTH = 0.2


def round_predicted_cost(prediction: Column) -> Column:
    """Round a prediction to the nearest cent and clamp negative values to zero. Nulls are preserved."""
    return F.when(prediction <= 0, 0.0).otherwise(
        round_decimal_half_even(prediction, 2)
    )


def fixed_band(cost: Column, width: float = BAND_WIDTH) -> tuple[Column, Column]:
    """Return lower and upper bounds around a predicted cost. This is a heuristic, not a statistical interval."""
    return F.bround(cost * (1 - width), 2), F.bround(cost * (1 + width), 2)
