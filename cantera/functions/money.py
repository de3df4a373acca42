"""Money expressions. Money is decimal end to end, never a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def effective_cost(actual: str = "actual_cost_usd", estimated: str = "estimated_cost_usd") -> Column:
    """What a model call cost: the actual charge, else the estimate."""
    return F.coalesce(F.col(actual), F.col(estimated))


def round_half_up(value: Column, scale: int, precision: int) -> Column:
    """Round a decimal half away from zero and type it ``decimal(precision, scale)``."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """numerator / denominator rounded half up, null when the denominator is 0 or null
    or the result has more digits than the column.

    Both sides are cast to decimal first, so the division is decimal
    arithmetic (14 fractional digits kept) rather than a double.
    """
    num = numerator.cast("decimal(24,6)")
    den = denominator.cast("decimal(22,6)")
    quotient = F.round(F.try_divide(num, den), scale)
    return F.when(den != 0, quotient.try_cast(f"decimal({precision},{scale})"))
