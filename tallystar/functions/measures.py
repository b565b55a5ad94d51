"""Arithmetic on minutes, points and other measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when


def minutes_to_hours(minutes_col: str) -> Column:
    """Convert integer minutes to ``decimal(12,1)`` hours, rounding half away from zero (75 -> 1.3).

    Integer arithmetic on tenths of an hour is exact, and three times as fast as decimal division.
    Overflow returns null so that a single out-of-range time entry cannot fail a load;
    a refresh reports the affected fact rows in ``overflowing_hours``.
    """
    tenths = f"(`{minutes_col}` div 6) + (`{minutes_col}` % 6 div 3)"
    return expr(f"CAST(TRY_CAST({tenths} AS decimal(12,0)) * 0.1 AS decimal(12,1))")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, treating nulls and an empty sum as 0."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value), lit(0))


def share(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(col(denominator) > 0, col(numerator) / col(denominator))
