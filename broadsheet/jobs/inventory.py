"""Storage inventory: the sizes of the archive folders and the dashboard's input files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract

from broadsheet.functions.file_names import UNKNOWN_DAY
from broadsheet.functions.text import first_non_empty
from broadsheet.jobs.trend_report import latest_report_path, publish_report
from broadsheet.operators.rows import empty_frame, union_all
from broadsheet.schemas import CHANNELS
from broadsheet.session import run_concurrently
from broadsheet.sources.archive_files import channel_folder, export_archive_files
from broadsheet.sources.articles import read_articles
from broadsheet.sources.snapshots import snapshot_path
from broadsheet.storage import files
from broadsheet.storage.scratch import scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StorageStatus:
    """Channels with no archive folder, dashboard input sizes in bytes (None if missing) and the report file count."""

    missing_channels: list[str]
    file_bytes: dict[str, int | None]
    report_files: int


def check_storage(
    spark: SparkSession, archive_dir: str, reports_dir: str, snapshots_dir: str
) -> StorageStatus:
    """Check and log the status of both channel folders, the latest and historical reports, and both snapshots."""
    paths = {"report": latest_report_path(reports_dir)}
    paths |= {
        f"{channel} snapshot": snapshot_path(snapshots_dir, channel)
        for channel in CHANNELS
    }
    status = StorageStatus(
        [
            channel
            for channel in CHANNELS
            if not files.exists(spark, channel_folder(archive_dir, channel))
        ],
        {name: files.file_size(spark, path) for name, path in paths.items()},
        len(files.list_data_files(spark, reports_dir)),
    )
    for channel in status.missing_channels:
        log.warning("the archive has no folder for the %s channel", channel)
    for name, size in status.file_bytes.items():
        log.info("%s: %s", name, "missing" if size is None else f"{size} bytes")
    log.info("the report folder holds %d files", status.report_files)
    return status


def build_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count records, data files and bytes per channel and ``file_day`` partition, using only the stored files.

    File counts come from a file listing because empty files produce no rows when read.
    """
    stats_dfs = [
        empty_frame(
            spark,
            "channel string, file_path string, file_size bigint, count bigint, listed int",
        )
    ]
    for channel in CHANNELS:
        folder = channel_folder(archive_dir, channel)
        if files.exists(spark, folder):
            lines = spark.read.text(folder, recursiveFileLookup=True)
            listing = spark.createDataFrame(
                pa.table({"file_path": pa.array(lines.inputFiles(), pa.string())})
            )
            line_counts = lines.groupBy(
                "_metadata.file_path", "_metadata.file_size"
            ).count()
            file_stats = union_all([line_counts, listing.withColumn("listed", lit(1))])
            stats_dfs.append(file_stats.withColumn("channel", lit(channel)))
    day = first_non_empty(
        regexp_extract("file_path", r".*/file_day=([^/]+)/", 1), default=UNKNOWN_DAY
    )
    return (
        union_all(stats_dfs)
        .fillna(0)
        .groupBy("channel", day.alias("file_day"))
        .agg(
            F.sum("count").alias("record_count"),
            F.sum("listed").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
            F.max("file_size").alias("largest_file_bytes"),
        )
    )


def archive_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive partitioned by channel and day, and return partition statistics to track storage growth."""
    output_dir = scratch_folder(spark, "inventory")
    articles = read_articles(spark, data_dir)
    run_concurrently(
        spark,
        lambda: export_archive_files(articles, f"{output_dir}/archive", by_day=True),
        lambda: publish_report(articles, f"{output_dir}/reports"),
    )
    check_storage(
        spark,
        f"{output_dir}/archive",
        f"{output_dir}/reports",
        f"{output_dir}/snapshots",
    )
    return build_inventory(spark, f"{output_dir}/archive")
