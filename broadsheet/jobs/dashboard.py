"""Build the JSON document for the dashboard's three panels: trending words, sources and recent news."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    to_json,
)

from broadsheet.functions.json_text import parse_json_object, string_struct_type
from broadsheet.jobs.trend_report import (
    SOURCES_TYPE,
    WORDS_TYPE,
    publish_report,
    read_report,
    format_run_time,
    section_entries,
)
from broadsheet.operators.rows import union_all
from broadsheet.plans.display import (
    NOT_AVAILABLE,
    TRENDING_WORDS,
    get_most_recent_articles,
)
from broadsheet.sources.articles import read_articles
from broadsheet.sources.snapshots import get_latest_snapshots, explode_snapshots
from broadsheet.sources.tables import read_table
from broadsheet.storage.documents import read_document, write_document
from broadsheet.storage.scratch import scratch_folder

_PANELS_TYPE = (
    f"struct<trending_words: {WORDS_TYPE}, source_distribution: {SOURCES_TYPE}, "
    f"recent_news: array<{string_struct_type(['title', 'url', 'timestamp'])}>>"
)


def publish_dashboard(
    report: DataFrame, snapshots: DataFrame, path: str, run_time: datetime | None = None
) -> None:
    """Write the dashboard document from the output of ``read_report`` and one snapshot per channel.

    A missing or unreadable input leaves its panels empty. Recent articles are passed through unchanged.
    """
    articles = explode_snapshots(snapshots, ["fetch_timestamp"]).withColumnRenamed(
        "pos", "arrival"
    )
    recent_articles = get_most_recent_articles(articles, "arrival").select(
        struct("pos", "article").alias("recent")
    )
    combined = union_all([report, recent_articles]).agg(
        first("report", ignorenulls=True).alias("report"),
        sort_array(collect_list("recent"))["article"].alias("articles"),
    )
    panels = {
        "timestamp": lit(format_run_time(run_time or datetime.now(UTC))),
        "analysis_time": coalesce("report.timestamp", lit(NOT_AVAILABLE)),
        "trending_words": coalesce(
            F.slice("report.analyses.top_words", 1, TRENDING_WORDS), array()
        ),
        "source_distribution": coalesce("report.analyses.source_distribution", array()),
    }
    json_prefix = regexp_replace(
        to_json(struct(*(value.alias(name) for name, value in panels.items()))),
        r"\}\z",
        "",
    )
    document = concat(
        json_prefix, lit(',"recent_news":['), array_join("articles", ","), lit("]}")
    )
    write_document(combined.select(document), path)


def dashboard_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read a dashboard document and flatten it to one row per panel entry."""
    null_fields = dict.fromkeys(
        ["label", "item_count", "pct", "url", "fetch_timestamp"]
    )
    field_mappings = {
        "trending_words": null_fields | {"label": "word", "item_count": "count"},
        "source_distribution": null_fields
        | {"label": "source", "item_count": "article_count", "pct": "pct"},
        "recent_news": null_fields
        | {"label": "title", "url": "url", "fetch_timestamp": "timestamp"},
    }
    document = read_document(spark, path).select(
        parse_json_object(col("content"), _PANELS_TYPE).alias("panels")
    )
    sections = (
        section_entries(name, col("panels")[name], **fields)
        for name, fields in field_mappings.items()
    )
    return document.select(inline(concat(*sections)))


def dashboard_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard from the archive's report and the latest saved snapshots, and return its entries."""
    folder = scratch_folder(spark, "dashboard")
    publish_report(read_articles(spark, data_dir), f"{folder}/reports")
    snapshots = get_latest_snapshots(read_table(spark, data_dir, "snapshot_files"))
    publish_dashboard(
        read_report(spark, f"{folder}/reports"), snapshots, f"{folder}/dashboard.json"
    )
    return dashboard_entries(spark, f"{folder}/dashboard.json")
