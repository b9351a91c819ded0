"""Arithmetic on `timestamp_ntz` columns, independent of the session's time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0

WEEKDAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = "January February March April May June July August September October November December".split()

# Match only yyyy-MM-dd HH:mm:ss; a plain cast would also accept dates, offsets and padding.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as a timestamp; null for other formats and invalid dates."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def days_between(start: str, end: str) -> Column:
    """Return the signed fractional days from `start` to `end`, with microsecond precision."""
    return (F.col(end) - F.col(start)).cast("decimal(19, 6)").cast(
        "double"
    ) / SECONDS_PER_DAY


def whole_days_between(start: str, end: str) -> Column:
    """Return the days from `start` to `end`, rounded down: an `end` one hour before `start` gives -1."""
    return F.floor(days_between(start, end))


def add_days(timestamp: Column, days: Column) -> Column:
    """Add fractional days to `timestamp`, rounded to the nearest microsecond; null on overflow."""
    return F.try_add(timestamp, F.try_multiply(F.expr("INTERVAL 1 DAY"), days))


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def weekday_name(timestamp: Column) -> Column:
    return F.get(F.lit(WEEKDAY_NAMES), F.weekday(timestamp))


def month_name(timestamp: Column) -> Column:
    return F.get(F.lit(MONTH_NAMES), F.month(timestamp) - 1)
