"""Publish the trend report as a single nested JSON document, and read it back."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from broadsheet.functions.json_text import parse_json_object
from broadsheet.functions.numbers import percent
from broadsheet.plans.report import (
    ALL_CHANNELS,
    HOUR,
    SOURCE,
    WORD,
    extract_report_items,
    select_report_counts,
    count_report_items,
)
from broadsheet.schemas import CHANNELS
from broadsheet.sources.archive_files import export_archive_files, read_archive_files
from broadsheet.sources.articles import read_articles
from broadsheet.storage.documents import read_document, write_document
from broadsheet.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

DEFAULT_TOPIC = "News trends"

WORDS_TYPE = "array<struct<word: string, count: bigint>>"
SOURCES_TYPE = "array<struct<source: string, article_count: bigint, pct: double>>"
_HOURS_TYPE = "array<struct<hour: int, article_count: bigint>>"
_REPORT_TYPE = (
    "struct<timestamp: string, topic: string, analyses: struct<"
    f"top_words: {WORDS_TYPE}, source_distribution: {SOURCES_TYPE}, volume_by_hour: {_HOURS_TYPE}>>"
)


def latest_report_path(folder: str) -> str:
    """Return the fixed path of the latest report in ``folder``."""
    return f"{folder}/latest.json"


def format_run_time(run_time: datetime) -> str:
    """Format a run time for output documents: ISO 8601 in UTC, without an offset."""
    return f"{run_time.astimezone(UTC):%Y-%m-%dT%H:%M:%S.%f}"


def build_report_json(counts: DataFrame, topic: str, run_time: datetime) -> DataFrame:
    """Build the report JSON from ``select_report_counts`` output: top words, 24 hours and one entry per source."""
    label, count = col("label"), col("item_count")

    def collect_sorted(kind: str, sort_key: Column, *fields: Column) -> Column:
        entry = struct(sort_key.alias("order"), struct(*fields).alias("entry"))
        return sort_array(collect_list(when(col("kind") == kind, entry)))["entry"]

    sections = counts.agg(
        collect_sorted(WORD, -count, label.alias("word"), count.alias("count")).alias(
            "top_words"
        ),
        collect_sorted(
            SOURCE, -count, label.alias("source"), count.alias("article_count")
        ).alias("sources"),
        collect_sorted(
            HOUR,
            lit(0),
            label.try_cast("int").alias("hour"),
            count.alias("article_count"),
        ).alias("hours"),
        F.sum(when(col("kind") == SOURCE, count)).alias("sourced"),
    )
    sources_with_pct = transform(
        "sources",
        lambda entry: entry.withField(
            "pct", percent(entry["article_count"], col("sourced"))
        ),
    )
    analyses = struct(
        "top_words",
        sources_with_pct.alias("source_distribution"),
        col("hours").alias("volume_by_hour"),
    )
    report = struct(
        lit(format_run_time(run_time)).alias("timestamp"),
        lit(topic).alias("topic"),
        analyses.alias("analyses"),
    )
    return sections.select(to_json(report).alias("content"))


def save_report(
    counts: DataFrame,
    folder: str,
    topic: str = DEFAULT_TOPIC,
    run_time: datetime | None = None,
    keep_copy: bool = True,
) -> None:
    """Overwrite the latest report, first saving a timestamped copy under ``history`` if ``keep_copy`` is set."""
    run_time = run_time or datetime.now(UTC)
    document = build_report_json(counts, topic, run_time)
    if keep_copy:
        history_path = (
            f"{folder}/history/report_{run_time.astimezone(UTC):%Y%m%d_%H%M%S_%f}.json"
        )
        write_document(document, history_path)
        document = read_document(counts.sparkSession, history_path)
    write_document(document, latest_report_path(folder))


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest report as a ``report`` struct column; no rows if it is missing, null if it is unreadable."""
    content = read_document(spark, latest_report_path(folder))
    return content.select(
        parse_json_object(col("content"), _REPORT_TYPE).alias("report")
    )


def section_entries(section: str, entries: Column, **fields: str | None) -> Column:
    """Convert array entries to flat structs with ``section`` and ``pos``; ``fields`` maps output to input names."""

    def flatten_entry(entry: Column, index: Column) -> Column:
        values = {
            name: lit(None) if field is None else entry[field]
            for name, field in fields.items()
        }
        values["label"] = values["label"].cast("string")
        aliased_cols = (value.alias(name) for name, value in values.items())
        return struct(
            lit(section).alias("section"), (index + 1).alias("pos"), *aliased_cols
        )

    return transform(entries, flatten_entry)


def report_entries(report: DataFrame) -> DataFrame:
    """Flatten the three sections of the ``read_report`` output to one row per entry."""
    field_mappings = {
        "top_words": {"label": "word", "item_count": "count", "pct": None},
        "source_distribution": {
            "label": "source",
            "item_count": "article_count",
            "pct": "pct",
        },
        "volume_by_hour": {"label": "hour", "item_count": "article_count", "pct": None},
    }
    sections = (
        section_entries(name, col("report.analyses")[name], **fields)
        for name, fields in field_mappings.items()
    )
    return report.select(inline(concat(*sections)))


def publish_report(
    articles: DataFrame,
    folder: str,
    topic: str = DEFAULT_TOPIC,
    run_time: datetime | None = None,
) -> dict[str, int]:
    """Compute and save the report in one pass over ``articles``. Nothing is written if the input is empty.

    Returns the record count per channel, plus the total under ``all``.
    """
    counts = materialize(
        select_report_counts(
            count_report_items(
                extract_report_items(articles, more_kinds={"channel": col("channel")})
            )
        )
    )
    channel_counts = (
        counts.filter(col("kind") == "channel").select("label", "item_count").collect()
    )
    record_counts = dict.fromkeys(CHANNELS, 0) | dict(channel_counts)
    record_counts[ALL_CHANNELS] = sum(record_counts.values())
    log.info("records read: %s", record_counts)
    if record_counts[ALL_CHANNELS]:
        save_report(counts, folder, topic, run_time)
    else:
        log.warning("the archive is empty; no report was written")
    return record_counts


def trend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as JSON Lines, publish the trend report from those files and return its entries."""
    folder = scratch_folder(spark, "trend-report")
    export_archive_files(read_articles(spark, data_dir), f"{folder}/archive")
    publish_report(read_archive_files(spark, f"{folder}/archive"), f"{folder}/reports")
    return report_entries(read_report(spark, f"{folder}/reports"))
