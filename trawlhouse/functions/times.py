"""Date and timestamp parsing and formatting.

Strings are validated against a regex and then parsed with an explicit time zone, so results do not depend
on the session time zone or locale. Invalid dates and times return null instead of raising an error.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# English day and month names used in HTTP dates.
_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_HTTP_TIME = rf"(?:{'|'.join(_WEEKDAYS)}), [0-9]{{2}} (?:{'|'.join(_MONTHS)}) [0-9]{{4}} {_CLOCK} GMT"
_ISO_TIME = rf"{_DATE}T{_CLOCK}(?:\.[0-9]+)?Z"
_PLAIN_TIME = rf"{_DATE} {_CLOCK}"

# Timestamp formats for build metadata, checked manifest rows and baseline manifest rows.
BUILD_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
CHECK_TIME_FORMAT = "%Y-%m-%d %H:%M:%S UTC"
BASELINE_TIME_FORMAT = "%Y-%m-%dT%H:%M:%SZ"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def format_utc(dt: datetime, fmt: str) -> str:
    """Format a datetime in UTC. Naive datetimes are assumed to be UTC."""
    return (dt.astimezone(timezone.utc) if dt.tzinfo else dt).strftime(fmt)


def utc_timestamp(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are assumed to be UTC."""
    return F.expr(f"timestamp'{format_utc(dt, '%Y-%m-%dT%H:%M:%S.%fZ')}'")


def utc_year(timestamp_expr: str) -> Column:
    """Extract the UTC year from a timestamp."""
    return F.expr(
        f"year(date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400))))"
    )


def parse_date_prefix(expr: str) -> Column:
    """Parse the leading yyyy-MM-dd date of a string."""
    return F.expr(
        f"CASE WHEN {expr} RLIKE r'^{_DATE}' THEN try_cast(left({expr}, 10) AS date) END"
    )


def parse_station_time(date_expr: str, time_expr: str) -> Column:
    """Parse a UTC timestamp from date and time strings such as ``2019-03-04Z`` and ``09:19:29.000Z``.

    A null time defaults to midnight, and fractional seconds are truncated.
    """
    time_expr = f"coalesce({time_expr}, '00:00:00')"
    return F.expr(rf"""
        CASE WHEN {date_expr} RLIKE r'^{_DATE}Z\z' AND {time_expr} RLIKE r'^{_CLOCK}'
             THEN try_cast(concat(left({date_expr}, 10), 'T', left({time_expr}, 8), 'Z') AS timestamp) END
        """)


def parse_source_time(expr: str) -> Column:
    """Parse a UTC timestamp in HTTP date, ISO 8601 or yyyy-MM-dd HH:mm:ss format, with an optional `` UTC`` suffix."""
    month = f"find_in_set(substr({expr}, 9, 3), '{','.join(_MONTHS)}')"
    return F.expr(rf"""
        try_cast(CASE
            WHEN {expr} RLIKE r'^{_HTTP_TIME}( UTC)?\z' THEN concat(
                substr({expr}, 13, 4), '-', {month}, '-', substr({expr}, 6, 2), substr({expr}, 17, 9), 'Z')
            WHEN {expr} RLIKE r'^{_ISO_TIME}( UTC)?\z' THEN substring_index({expr}, ' ', 1)
            WHEN {expr} RLIKE r'^{_PLAIN_TIME}( UTC)?\z' THEN concat(left({expr}, 19), 'Z')
        END AS timestamp)
        """)
