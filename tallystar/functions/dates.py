"""Date and time expressions.

Tracker timestamps have no time zone, so the session time zone never shifts their dates.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    dayofmonth,
    expr,
    lit,
    lpad,
    make_date,
    trunc,
)

DATE_PARTS = ("date_year", "date_month", "date_day")
MONTH_PARTS = DATE_PARTS[:2]
UNDATED = "undated"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def date_parts(timestamp: Column | str) -> list[Column]:
    """Return year, month and day-of-month columns, aliased as in `DATE_PARTS`."""
    return [*month_parts(timestamp), dayofmonth(timestamp).alias("date_day")]


def month_parts(timestamp: Column | str) -> list[Column]:
    """Return year and month columns, aliased as in `MONTH_PARTS`."""
    return [
        F.year(timestamp).alias("date_year"),
        F.month(timestamp).alias("date_month"),
    ]


def date_from_parts() -> Column:
    """Build a date from the `DATE_PARTS` columns."""
    return make_date(*DATE_PARTS)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as a partition value such as ``2024-03``, or `UNDATED` for null."""
    year, month = (
        part.cast("string") for part in (F.year(timestamp), F.month(timestamp))
    )
    return coalesce(concat(year, lit("-"), lpad(month, 2, "0")), lit(UNDATED))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal with the same wall-clock time as ``timestamp``."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def to_local_timestamp(timestamp_col: str, time_zone: str) -> Column:
    """Convert a TIMESTAMP column to the local time in ``time_zone``, as TIMESTAMP_NTZ."""
    utc_timestamp = expr(
        f"{_EPOCH} + unix_micros(`{timestamp_col}`) * INTERVAL 1 MICROSECOND"
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def from_local_timestamp(timestamp_col: str, time_zone: str) -> Column:
    """Convert local time in ``time_zone`` to TIMESTAMP; the inverse of `to_local_timestamp`."""
    since_epoch = (
        f"convert_timezone('{time_zone}', 'UTC', `{timestamp_col}`) - {_EPOCH}"
    )
    return expr(f"timestamp_micros(({since_epoch}) div INTERVAL 1 MICROSECOND)")
