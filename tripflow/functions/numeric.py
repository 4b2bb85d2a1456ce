"""Column expressions for rounding and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, scale: int = 2) -> Column:
    """Round half away from zero and cast to double."""
    return F.round(value, scale).cast("double")


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Return the rounded mean of integers from their sum and count, or null if the count is 0.

    Uses decimal division so that exact ties round correctly, without floating-point error.
    """
    return round_half_away(F.try_divide(total.cast("decimal(20,0)"), count), scale)


def relative_change(current: Column, previous: Column) -> Column:
    """Return the relative change, or null if the previous value is zero or null."""
    return F.try_divide(current - previous, previous)
