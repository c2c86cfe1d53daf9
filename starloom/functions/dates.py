"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, lit, trunc, try_make_timestamp_ntz, when


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def has_eight_digits(number: Column) -> Column:
    """Check whether the number has eight digits, as in ``yyyyMMdd``, without validating the date."""
    return number.between(10_000_000, 99_999_999)


def date_from_number(number: Column) -> Column:
    """Convert a ``yyyyMMdd`` integer to a date, returning null if it is invalid.

    Extracting the parts arithmetically is about three times faster than formatting and parsing a string. The
    conversion goes through ``timestamp_ntz`` because ``make_date`` throws on invalid dates in ANSI mode.
    """
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    timestamp = try_make_timestamp_ntz(year, month, day, *[lit(0)] * 3)
    return when(has_eight_digits(number), timestamp.cast("date"))


def null_after(date_col: Column, max_date: date) -> Column:
    """Replace dates after ``max_date`` with null."""
    return when(date_col <= lit(max_date), date_col)


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def completed_years(start: Column, end: Column) -> Column:
    """Count full years from ``start`` to ``end``. In non-leap years, a 29 February anniversary falls on 1 March."""
    start_month_day, end_month_day = (
        F.month(date_col) * 100 + dayofmonth(date_col) for date_col in (start, end)
    )
    return F.year(end) - F.year(start) - (end_month_day < start_month_day).cast("int")
