"""Parsing and arithmetic for dates and timestamps stored as strings.

Timestamps are time zone naive (TIMESTAMP_NTZ). Nothing here uses Spark's zoned timestamp type, so
results do not depend on the session time zone, even inside a daylight saving gap.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    hour,
    lit,
    minute,
    month,
    quarter,
    trunc,
    weekofyear,
    year,
)

PERIODS = ("day", "week", "month", "quarter", "year")

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Maps each kind of value to its Spark type, format string and validation regex.
_FORMATS = {
    "date": ("DATE", "yyyy-MM-dd", _DATE_PATTERN),
    "time": ("TIMESTAMP_NTZ", "yyyy-MM-dd HH:mm", _DATE_PATTERN + " [0-9]{2}:[0-9]{2}"),
}


def parse_sql(column: str, kind: str, strict: bool = False) -> str:
    """Build a SQL expression that parses `column` as a "date" or "time", for use in persisted views.

    A plain cast would accept '2025', '2025-3-7' and trailing text, so the format is validated first.
    Invalid values become null, or raise an error if `strict` is set.
    """
    sql_type, datetime_format, pattern = _FORMATS[kind]
    quoted_column = f"`{column}`"
    well_formed = f"octet_length({quoted_column}) = {len(datetime_format)} AND {quoted_column} RLIKE '^{pattern}'"
    parsed_sql = f"IF({well_formed}, try_cast({quoted_column} AS {sql_type}), NULL)"
    if not strict:
        return parsed_sql
    error_sql = f"raise_error(concat('{column} is not a valid {datetime_format}: ', {quoted_column}))"
    return f"IF({quoted_column} IS NULL, NULL, coalesce({parsed_sql}, {error_sql}))"


def parse_date(column: str, strict: bool = False) -> Column:
    """Parse a string column as a date. Values must be valid dates in exactly yyyy-MM-dd format."""
    return expr(parse_sql(column, "date", strict))


def parse_time(column: str, strict: bool = False) -> Column:
    """Parse a string column as TIMESTAMP_NTZ. Values must be valid timestamps in exactly yyyy-MM-dd HH:mm format."""
    return expr(parse_sql(column, "time", strict))


def period_start(date: Column, period: str) -> Column:
    """Truncate `date` to the first day of its period. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return date if period == "day" else trunc(date, period)


def month_index(date: Column) -> Column:
    """Return the number of months since year zero, so subtracting two indexes gives calendar months."""
    return year(date) * 12 + month(date) - 1


def shift_time(timestamp: Column, delta: timedelta) -> Column:
    """Add `delta` to a TIMESTAMP_NTZ column. Every day is treated as 24 hours."""
    return timestamp + lit(delta)


def time_diff(start: Column, end: Column, unit: str) -> Column:
    """Return the number of whole days, hours, minutes or seconds between two TIMESTAMP_NTZ columns."""
    return (end - start).cast(f"interval {unit}").cast("bigint")


def calendar_fields(timestamp: Column) -> list[Column]:
    """Extract aliased calendar fields from a TIMESTAMP_NTZ column. `day_of_week` starts at 0 for Sunday."""
    date = timestamp.cast("date")
    return [
        year(date).alias("year"),
        quarter(date).alias("quarter"),
        month(date).alias("month"),
        dayofmonth(date).alias("day"),
        hour(timestamp).alias("hour"),
        minute(timestamp).alias("minute"),
        dayofyear(date).alias("day_of_year"),
        weekofyear(date).alias("iso_week"),
        (dayofweek(date) - 1).alias("day_of_week"),
        time_diff(expr("TIMESTAMP_NTZ '1970-01-01 00:00'"), timestamp, "second").alias(
            "epoch_seconds"
        ),
    ]
