"""Calendar arithmetic. Weeks start on Monday; days and hours are UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    regexp_extract,
    timestamp_seconds,
    trunc,
    try_element_at,
    unix_seconds,
    weekday,
    when,
    year,
)

from brewline.functions.columns import ColumnOrLiteral, as_column

# The season of each month, starting with January.
MONTH_SEASONS = (
    ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + ["autumn"] * 3 + ["winter"]
)
FISCAL_START_MONTH = 6
SATURDAY = 6


def date_key(day: ColumnOrLiteral) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    day = as_column(day)
    return year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)


def day_of_week(day: ColumnOrLiteral) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(as_column(day)) + 1


def season(day: ColumnOrLiteral) -> Column:
    return try_element_at(lit(MONTH_SEASONS), month(as_column(day)))


def fiscal_year(day: ColumnOrLiteral, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the fiscal year, labelled by the calendar year in which it ends."""
    day = as_column(day)
    if start_month == 1:
        return year(day)
    return year(day) + (month(day) >= start_month).cast("int")


def months_since(day: ColumnOrLiteral, origin: ColumnOrLiteral) -> Column:
    """Count the calendar months from ``origin`` to ``day``, ignoring the day of the month."""
    day, origin = as_column(day), as_column(origin)
    return (year(day) - year(origin)) * 12 + month(day) - month(origin)


def days_since(day: ColumnOrLiteral, start: ColumnOrLiteral) -> Column:
    """Return the number of days from ``start`` to ``day``, or null if ``day`` is before ``start``."""
    days = datediff(as_column(day), as_column(start))
    return when(days >= 0, days)


def event_progress(
    day: ColumnOrLiteral, start: ColumnOrLiteral, end: ColumnOrLiteral
) -> Column:
    """Return the elapsed fraction of an event: 0 at its start, 1 at its end and above 1 afterwards.

    The result is null before ``start`` or if ``end`` is null. The minimum duration is one day.
    """
    duration_days = datediff(as_column(end), as_column(start))
    return days_since(day, start) / when(duration_days < 1, 1).otherwise(duration_days)


def parse_iso_date(text: ColumnOrLiteral) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return regexp_extract(
        as_column(text), r"\A(?!0000)\d{4}-\d{2}-\d{2}\z", 0
    ).try_cast("date")


def utc_hour(timestamp: ColumnOrLiteral) -> Column:
    """Truncate a timestamp to the UTC hour."""
    seconds = unix_seconds(as_column(timestamp))
    return timestamp_seconds(seconds - pmod(seconds, lit(3600)))


def utc_day(timestamp: ColumnOrLiteral) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(as_column(timestamp)) / 86_400).cast("int")
    )


def utc_month(timestamp: ColumnOrLiteral) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def in_interval(
    timestamp: ColumnOrLiteral, start: ColumnOrLiteral, end: ColumnOrLiteral
) -> Column:
    """Check whether ``timestamp`` is in the half-open interval ``[start, end)``."""
    timestamp = as_column(timestamp)
    return (timestamp >= as_column(start)) & (timestamp < as_column(end))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, for use with ``unix_micros``."""
    return duration // timedelta(microseconds=1)
