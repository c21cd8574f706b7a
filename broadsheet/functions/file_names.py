"""Build and parse flush file names of the form ``news_<channel>_yyyy-MM-dd_HH-mm-ss.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    when,
    year,
)

from broadsheet.functions.text import first_non_empty
from broadsheet.functions.times import format_time_of_day, local_date, parse_iso

UNKNOWN_DAY = "unknown"

_DAY_PATTERN = r"\d{4}-\d\d-\d\d"
_FLUSH_TIMESTAMP_PATTERN = rf"({_DAY_PATTERN}_\d\d-\d\d-\d\d)\.json\z"


def flush_file_name(channel: Column, instant: Column | str) -> Column:
    """Build the flush file name for a channel and timestamp."""
    timestamp_parts = [
        local_date(instant).cast("string"),
        format_time_of_day(instant, "-"),
    ]
    return concat(concat_ws("_", lit("news"), channel, *timestamp_parts), lit(".json"))


def file_day(file_name: Column | str) -> Column:
    """Extract the first ``yyyy-MM-dd`` substring without validating it, or ``unknown`` if there is none."""
    return first_non_empty(
        regexp_extract(file_name, _DAY_PATTERN, 0), default=UNKNOWN_DAY
    )


def file_date(file_name: Column | str) -> Column:
    """Return ``file_day`` as a date, or null if it is missing or invalid."""
    date = regexp_extract(file_name, _DAY_PATTERN, 0).try_cast("date")
    return when(year(date) > 0, date)


def flushed_at(file_name: Column | str) -> Column:
    """Parse the file name's UTC timestamp suffix, returning null if it is missing or invalid."""
    timestamp_str = regexp_extract(file_name, _FLUSH_TIMESTAMP_PATTERN, 1)
    return parse_iso(
        regexp_replace(timestamp_str, r"_(\d\d)-(\d\d)-(\d\d)", "T$1:$2:$3")
    )
