"""Consumer that appends articles from both topics to the file archive with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    desc,
    lit,
    now,
    struct,
    to_json,
    when,
)

from broadsheet.functions.file_names import flush_file_name
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import union_all
from broadsheet.operators.skew import broadcast_if_small
from broadsheet.schemas import ARTICLE_COLUMNS, TABLES
from broadsheet.sources.archive_files import flush_folder, read_archive_files
from broadsheet.sources.messages import (
    MESSAGE_ID,
    topic_to_channel,
    decode_messages,
    filter_news_topics,
    stored_article_struct,
)
from broadsheet.sources.tables import read_table
from broadsheet.storage import files
from broadsheet.storage.versioned import VersionedTable
from broadsheet.streaming.deliveries import DeduplicatingJob

ARCHIVER_GROUP = "news-consumer-group"
REJECTED = "rejected"

_PARTITION_KEYS = ["topic", "msg_partition"]


class Archiver(DeduplicatingJob):
    """Writes JSON Lines to ``<output>/<channel>/file_day=<day>/news_<channel>_<flush time>.json/``.

    Values that are not JSON objects go to ``<output>/rejected`` in the same layout. A flush only creates
    folders it has rows for, and skips any that an interrupted attempt already published.
    """

    _cache_batches = False

    def results(self) -> DataFrame:
        return read_archive_files(self.spark, self.output).select(
            *MESSAGE_ID, *ARTICLE_COLUMNS
        )

    def _wanted(self) -> DataFrame:
        return filter_news_topics(self.source)

    def _rows(self) -> DataFrame:
        return self._wanted().withColumns(
            {"channel": topic_to_channel(col("topic")), "read_at": current_timestamp()}
        )

    def _take(self, messages: DataFrame, batch_name: str) -> None:
        is_valid = col("problem").isNull()
        rejected_json = to_json(
            struct(*_PARTITION_KEYS, "msg_offset", "problem", "msg_value")
        )
        route = when(is_valid, col("channel")).otherwise(REJECTED)
        # Spark gives a retried batch the same ``read_at``, so the flush name is stable across retries.
        lines = decode_messages(messages, ["consumer_timestamp"]).select(
            flush_file_name(route, "read_at").alias("flush"),
            when(is_valid, stored_article_struct())
            .otherwise(rejected_json)
            .alias("line"),
        )
        with files.StagingFolder(self.spark, self.output) as staging:
            # AQE sizes the deduplication shuffle's partitions, and therefore the output files, to fit the flush.
            lines.write.partitionBy("flush").text(staging.path)
            for part in files.list_visible_names(self.spark, staging.path):
                target = f"{flush_folder(self.output, part.removeprefix('flush='))}/{batch_name}"
                if not files.exists(self.spark, target):
                    staging.publish(target, part)


class ResumingArchiver(Archiver):
    """An archiver that resumes from a consumer group's committed offsets.

    The starting offsets are fixed when the state folder is first used. After each flush, the current
    ``positions`` are saved in commit log format so that another consumer can resume from them.
    """

    _cache_batches = True

    def __init__(
        self,
        source: DataFrame,
        output: str,
        state: str,
        commits: DataFrame,
        group: str = ARCHIVER_GROUP,
    ):
        super().__init__(source, output, state)
        self._group = group
        self._reached = VersionedTable(
            self.spark, f"{state}/positions", TABLES["consumer_commits"]
        )
        self._start = VersionedTable(
            self.spark, f"{state}/start", TABLES["consumer_commits"]
        )
        if not self._start.version:
            self._start.replace(get_resume_offsets(commits, group))
        self._start_offsets = broadcast_if_small(
            self._start.read().select(*_PARTITION_KEYS, "next_offset")
        )

    def positions(self) -> DataFrame:
        """Return the next offset to archive for each partition, in the ``consumer_commits`` schema."""
        return (self._reached if self._reached.version else self._start).read()

    def results(self) -> DataFrame:
        """Return the archived articles, each with its partition's starting offset as ``resumed_from``."""
        start_offsets = self._start_offsets.select(
            topic_to_channel(col("topic")).alias("channel"),
            "msg_partition",
            col("next_offset").alias("resumed_from"),
        )
        archived = (
            super().results().join(start_offsets, ["channel", "msg_partition"], "left")
        )
        return archived.select(
            *MESSAGE_ID, "resumed_from", "url", "title", "source", "fetch_timestamp"
        )

    def _wanted(self) -> DataFrame:
        messages = super()._wanted().join(self._start_offsets, _PARTITION_KEYS, "left")
        is_unread = coalesce(col("msg_offset") >= col("next_offset"), lit(True))
        return messages.filter(is_unread).drop("next_offset")

    def _flush(self, batch: DataFrame, batch_id: int) -> None:
        super()._flush(batch, batch_id)
        batch_offsets = batch.select(
            *_PARTITION_KEYS, (col("msg_offset") + 1).alias("next_offset")
        )
        max_offset = F.max("next_offset").alias("next_offset")
        next_offsets = (
            union_all([self.positions(), batch_offsets])
            .groupBy(*_PARTITION_KEYS)
            .agg(max_offset)
        )
        self._reached.replace(
            next_offsets.withColumns(
                {"group_name": lit(self._group), "committed_at": now()}
            )
        )


def get_resume_offsets(commits: DataFrame, group: str = ARCHIVER_GROUP) -> DataFrame:
    """Return the group's latest commit per partition (lowest offset on ties), even if an earlier one was higher."""
    group_commits = filter_news_topics(commits).filter(col("group_name") == group)
    return top_k(
        group_commits, _PARTITION_KEYS, [desc("committed_at"), "next_offset"], 1, "age"
    ).drop("age")


def archive_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both topics from the earliest offsets into a new archive and return its articles."""
    return Archiver.replay(spark, data_dir)


def consumer_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages that the archiver's consumer group has not read yet, and return them."""
    return ResumingArchiver.replay(
        spark, data_dir, commits=read_table(spark, data_dir, "consumer_commits")
    )
