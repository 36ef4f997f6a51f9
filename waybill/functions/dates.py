"""Column expressions for yyyyMMdd date keys, ISO dates and UTC timestamps.

All of them are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    try_make_timestamp_ntz,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def to_date_key_literal(day: date) -> int:
    """Convert a Python date to a yyyyMMdd integer for comparison with date keys."""
    return day.year * 10_000 + day.month * 100 + day.day


def month_key(date_key: Column) -> Column:
    """Extract the yyyyMM part of a date key."""
    return floor(date_key / 100).cast("int")


def key_to_date(date_key: Column) -> Column:
    """Convert an eight-digit key to a date, or null if invalid. Days never roll over a month."""
    year = floor(date_key / 10_000).cast("int")
    month = month_key(date_key) % 100
    day = date_key % 100
    # Unlike `make_date`, this returns null for an invalid date even in ANSI mode.
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(date_key.between(10_000_000, 99_999_999), midnight.cast("date"))


def date_to_key(date_col: Column) -> Column:
    """Convert a date column to a yyyyMMdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid."""
    return when(text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text).try_cast(
        "date"
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(SECONDS_PER_HOUR)))
