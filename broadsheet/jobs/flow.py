"""End-to-end pipeline: polls, messages, archive, snapshots, report and dashboard."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from broadsheet.jobs.dashboard import publish_dashboard
from broadsheet.jobs.ingest import ApiProducer, IngestSummary, RssProducer
from broadsheet.jobs.trend_report import (
    DEFAULT_TOPIC,
    publish_report,
    read_report,
    report_entries,
)
from broadsheet.session import run_concurrently
from broadsheet.sources.archive_files import read_archive_files
from broadsheet.sources.messages import stream_messages
from broadsheet.sources.snapshots import read_live_snapshots
from broadsheet.sources.tables import read_table
from broadsheet.storage import files
from broadsheet.storage.scratch import scratch_folder
from broadsheet.streaming.archiver import Archiver
from broadsheet.streaming.job import drain_all
from broadsheet.streaming.snapshots import LiveSnapshots


@dataclass(frozen=True)
class PipelineSummary:
    """Per-channel ingest summaries and the archive's record counts after a pipeline run."""

    api: IngestSummary
    rss: IngestSummary
    archived: dict[str, int]


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str, topic: str = DEFAULT_TOPIC
) -> PipelineSummary:
    """Incrementally process the polls in ``data_dir`` into ``output_dir``.

    Writes ``topics``, ``archive``, ``snapshots``, ``reports``, ``dashboard.json`` and ``state``. Every
    stage persists its progress, so the pipeline can be rerun after an interruption at any point.
    """
    topics_dir = f"{output_dir}/topics"
    state_dir = f"{output_dir}/state"
    files.make_folder(spark, topics_dir)
    api_producer = ApiProducer(spark, topics_dir, f"{state_dir}/api")
    rss_producer = RssProducer(
        spark, topics_dir, f"{state_dir}/rss", read_table(spark, data_dir, "feeds")
    )
    ingest_summaries = run_concurrently(
        spark,
        lambda: api_producer.run(read_table(spark, data_dir, "api_responses")),
        lambda: rss_producer.run(read_table(spark, data_dir, "feed_fetches")),
    )

    messages = stream_messages(spark, topics_dir)
    drain_all(
        Archiver(messages, f"{output_dir}/archive", f"{state_dir}/archiver"),
        LiveSnapshots(messages, f"{output_dir}/snapshots", f"{state_dir}/snapshots"),
    )

    archived_counts = publish_report(
        read_archive_files(spark, f"{output_dir}/archive"),
        f"{output_dir}/reports",
        topic,
    )
    snapshots = read_live_snapshots(spark, f"{output_dir}/snapshots")
    publish_dashboard(
        read_report(spark, f"{output_dir}/reports"),
        snapshots,
        f"{output_dir}/dashboard.json",
    )
    return PipelineSummary(*ingest_summaries, archived_counts)


def polls_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landed polls, starting from empty state, and return the report's entries."""
    output_dir = scratch_folder(spark, "flow")
    run_pipeline(spark, data_dir, output_dir)
    return report_entries(read_report(spark, f"{output_dir}/reports"))
