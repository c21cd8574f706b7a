"""Timestamp parsing, bucketing and formatting.

Calendar fields are computed from epoch seconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    from_utc_timestamp,
    get,
    lit,
    lower,
    lpad,
    pmod,
    regexp_replace,
    rpad,
    split,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Western Indonesian Time (WIB), the time zone in which the covered outlets publish.
NEWSROOM_ZONE = "+07:00"

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?\z"
_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_RFC_2822_PATTERN = (
    r"(?i)\A(?:[a-z]+,\s*)?(\d\d?)\s+([a-z]{3})\s+(\d{4})\s+(\d\d:\d\d)(?::(\d\d))?"
    r"\s+(?:([+-]\d\d)(\d\d)|GMT|UTC|UT)\z"
)


def parse_iso(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]``, defaulting to UTC. Return null if invalid."""
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_zone = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp")
    )


def rfc_2822_to_iso(text: Column) -> Column:
    """Convert a feed date such as ``Mon, 27 Apr 2026 10:30 +0700`` to an ISO 8601 string, preserving its offset.

    Return null for other formats. Calendar validation is left to ``parse_iso``.
    """
    parts = split(
        when(
            text.rlike(_RFC_2822_PATTERN),
            regexp_replace(text, _RFC_2822_PATTERN, "$1,$2,$3,$4,$5,$6,$7"),
        ),
        ",",
    )
    day, month_name, year, hour_and_minute, second, zone_hours, zone_minutes = (
        get(parts, i) for i in range(7)
    )
    month = find_in_set(lower(month_name), lit(",".join(_MONTHS)))
    date = concat(year, lit("-"), _zero_pad(month), lit("-"), _zero_pad(day))
    time = concat(hour_and_minute, lit(":"), rpad(second, 2, "00"))
    offset = concat(rpad(zone_hours, 3, "+00"), lit(":"), rpad(zone_minutes, 2, "00"))
    return concat(date, lit("T"), time, offset)


def _local_epoch_seconds(instant: Column | str, zone: str) -> Column:
    timestamp = col(instant) if isinstance(instant, str) else instant
    return unix_seconds(
        timestamp if zone == "UTC" else from_utc_timestamp(timestamp, zone)
    )


def local_date(instant: Column | str, zone: str = "UTC") -> Column:
    """Return the date of a timestamp in the given time zone."""
    return date_from_unix_date(
        floor(_local_epoch_seconds(instant, zone) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(instant: Column | str, zone: str = "UTC") -> Column:
    """Return whole hours since the epoch, so consecutive clock hours map to consecutive integers."""
    return floor(_local_epoch_seconds(instant, zone) / SECONDS_PER_HOUR)


def hour_start(hours_since_epoch: Column) -> Column:
    """Return the start timestamp of a UTC ``epoch_hour``."""
    return timestamp_seconds(hours_since_epoch * SECONDS_PER_HOUR)


def hour_of_day(instant: Column | str, zone: str = "UTC") -> Column:
    """Return the hour of day (0-23) in the given time zone."""
    return pmod(epoch_hour(instant, zone), lit(24)).cast("int")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def _zero_pad(number: Column, width: int = 2) -> Column:
    return lpad(number.cast("int").cast("string"), width, "0")


def format_time_of_day(
    instant: Column | str, separator: str = ":", zone: str = "UTC"
) -> Column:
    """Format the time of day as ``HH:mm:ss`` with the given separator. Return null for null input."""
    seconds = pmod(_local_epoch_seconds(instant, zone), lit(SECONDS_PER_DAY))
    sep = lit(separator)
    return concat(
        _zero_pad(seconds / 3600),
        sep,
        _zero_pad(seconds % 3600 / 60),
        sep,
        _zero_pad(seconds % 60),
    )


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in UTC, the format used for article timestamps."""
    fraction = _zero_pad(pmod(unix_micros(instant), lit(MICROS_PER_SECOND)), 6)
    return concat(
        local_date(instant).cast("string"),
        lit("T"),
        format_time_of_day(instant),
        lit("."),
        fraction,
    )


def hour_label(hour: Column) -> Column:
    """Format an hour of day as a range, from ``00:00 - 01:00`` to ``23:00 - 24:00``."""
    return concat(_zero_pad(hour), lit(":00 - "), _zero_pad(hour + 1), lit(":00"))
