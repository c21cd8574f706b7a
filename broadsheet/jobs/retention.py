"""Apply a seven-day file retention policy to a working copy of the archive."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, lit, unix_micros

from broadsheet.functions.file_names import flushed_at
from broadsheet.functions.times import local_date, to_micros
from broadsheet.sources.articles import ARTICLES_SCHEMA, read_articles
from broadsheet.storage.scratch import materialize, scratch_folder
from broadsheet.storage.versioned import VersionedTable

RETENTION = timedelta(days=7)


class RetainedArchive:
    """A copy of the archive without expired files. The source archive is never modified.

    A file expires if it was flushed more than ``retention`` before ``as_of``, which defaults to the latest
    flush time. Files with no timestamp in their name never expire. The copy is partitioned by flush day.
    ``fill`` and ``expire`` both return one row per evaluated file, with its ``flushed_at``, ``record_count``
    and ``expired`` flag.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ):
        self._retention = retention
        self.table = VersionedTable(
            spark, path, f"{ARTICLES_SCHEMA}, flush_day date", ["flush_day"]
        )

    def fill(self, articles: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Overwrite the copy with the unexpired rows of ``articles``; expired rows are never written."""
        file_statuses, is_expired = self._judge(articles, as_of)
        self.table.replace(
            articles.filter(~is_expired).withColumn(
                "flush_day", local_date(flushed_at("file_name"))
            )
        )
        return file_statuses

    def expire(self, as_of: datetime | None = None) -> DataFrame:
        """Remove files that have expired by ``as_of`` from the copy. Nothing is written if none have expired.

        Fully expired day partitions are dropped, and only the partition at the cutoff is rewritten. Folders
        written by this instance are deleted immediately; ``list_unused_folders`` lists those from earlier runs.
        """
        file_statuses, is_expired = self._judge(self.table.read(), as_of)
        affected_days = (
            file_statuses.filter("expired")
            .agg(collect_set(local_date("flushed_at").cast("string")))
            .first()[0]
        )
        if affected_days:
            self.table.replace_partitions(
                self.table.read([max(affected_days)]).filter(~is_expired),
                dropping=affected_days,
            )
            self.table.vacuum()
        return file_statuses

    def _judge(
        self, articles: DataFrame, as_of: datetime | None
    ) -> tuple[DataFrame, Column]:
        counts = materialize(
            articles.groupBy("channel", "file_name").agg(
                count("*").alias("record_count")
            )
        )
        flush_time = flushed_at("file_name")
        if as_of is None:
            as_of_micros = counts.agg(F.max(unix_micros(flush_time))).first()[0] or 0
        else:
            as_of_micros = to_micros(
                as_of.replace(tzinfo=as_of.tzinfo or UTC)
                - datetime.fromtimestamp(0, UTC)
            )
        is_expired = coalesce(
            unix_micros(flush_time) < as_of_micros - to_micros(self._retention),
            lit(False),
        )
        file_statuses = counts.select(
            "channel",
            "file_name",
            flush_time.alias("flushed_at"),
            "record_count",
            is_expired.alias("expired"),
        )
        return file_statuses, is_expired


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a working copy of the archive with seven-day retention and return each file's expiry status."""
    return RetainedArchive(spark, scratch_folder(spark, "working-copy")).fill(
        read_articles(spark, data_dir)
    )
