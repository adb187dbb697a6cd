"""Expressions for timestamps, calendar periods and state time zones.

All timestamps are ``timestamp_ntz``. Spark's ``timestampdiff``, ``date_trunc`` and ``unix_timestamp``
convert these values using the session time zone, so this module avoids them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.text import as_column

# Time zone by state code. Unlisted and unknown states use the default.
STATE_TIME_ZONES = {
    "1": "Australia/Sydney",
    "2": "Australia/Melbourne",
    "3": "Australia/Brisbane",
    "4": "Australia/Adelaide",
    "5": "Australia/Perth",
    "6": "Australia/Hobart",
    "7": "Australia/Darwin",
    "8": "Australia/Sydney",
}
DEFAULT_TIME_ZONE = "Australia/Sydney"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_local_time(utc: Column | str, state: Column | str) -> Column:
    """Convert a UTC timestamp to a state's local time, accounting for daylight saving."""
    time_zones = F.create_map(
        *(F.lit(text) for pair in STATE_TIME_ZONES.items() for text in pair)
    )
    time_zone = F.coalesce(
        F.try_element_at(time_zones, as_column(state)), F.lit(DEFAULT_TIME_ZONE)
    )
    return F.convert_timezone(F.lit("UTC"), time_zone, utc)


def parse_timestamp(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from start to end, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from start to end, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the whole wall-clock seconds since the Unix epoch."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the hours since the Unix epoch, rounded down."""
    return F.unix_date(as_column(timestamp).cast("date")) * 24 + F.hour(timestamp)


def hour_start(hour_index: Column | str) -> Column:
    """Convert an ``epoch_hour`` value to the timestamp at the start of that hour."""
    return F.expr(_EPOCH) + F.make_dt_interval(hours=as_column(hour_index))


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return F.weekday(as_column(timestamp).cast("date")) >= 5


def day_type(timestamp: Column | str) -> Column:
    """Classify a timestamp or date as ``weekend`` or ``weekday``."""
    return F.when(is_weekend(timestamp), "weekend").otherwise("weekday")


def format_day(date: Column | str) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return F.replace(as_column(date).cast("string"), F.lit("-"))


def format_month(date: Column | str) -> Column:
    """Format a date as ``YYYYMM``."""
    return F.substring(format_day(date), 1, 6)


def extract_day_from_path(path: Column | str) -> Column:
    """Extract the delivery day (the first eight consecutive digits) from a path, or null if absent."""
    return F.regexp_substr(path, F.lit("[0-9]{8}"))


def parse_day(day: Column | str) -> Column:
    """Parse a ``YYYYMMDD`` date, returning null if invalid."""
    return F.try_to_date(day, "yyyyMMdd")
