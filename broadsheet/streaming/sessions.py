"""Sessionize each source's messages into publishing sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from broadsheet.functions.numbers import round_down
from broadsheet.functions.times import local_date, to_micros, micros_between
from broadsheet.sources.messages import extract_message_articles
from broadsheet.storage.scratch import materialize
from broadsheet.storage.versioned import VersionedTable
from broadsheet.streaming.deliveries import DeduplicatingJob

_SOURCE_KEYS = ["channel", "source"]


def session_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of open and closed sessions at ``path``, partitioned by the epoch day of their current end."""
    schema = "channel string, source string, started_at timestamp, ended_at timestamp, article_count bigint"
    return VersionedTable(spark, path, f"{schema}, last_day int", ["last_day"])


class SourceSessions(DeduplicatingJob):
    """Maintains the ``session_table`` at ``output``; a session continues while messages are at most ``gap`` apart.

    Each batch is merged with the stored sessions recent enough to be affected by it, usually those from the
    current day. A late message can therefore extend a session or merge two sessions.
    """

    def __init__(
        self,
        source: DataFrame,
        output: str,
        state: str,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(source, output, state)
        self._gap = to_micros(gap)
        self._table = session_table(self.spark, output)

    def results(self) -> DataFrame:
        return self._table.read().drop("last_day")

    def _rows(self) -> DataFrame:
        return extract_message_articles(self.source, ["source"]).filter(
            col("source").isNotNull()
        )

    def _take(self, messages: DataFrame, batch_name: str) -> None:
        if self._table.notes.get("batch") == batch_name:
            return
        # Messages in a gap-sized time bucket always share a session, so pre-aggregate them to shrink hot sources.
        time_bucket = round_down(unix_micros("msg_time"), self._gap + 1)
        columns = {
            "started_at": col("msg_time"),
            "ended_at": col("msg_time"),
            "article_count": lit(1),
        }
        partial_sessions = _merge_sessions(
            messages.withColumns(columns | {"session": time_bucket})
        )
        affected_days = set()
        if self._table.version:
            partial_sessions = materialize(partial_sessions)
            lookback_start = timestamp_micros(
                F.min(unix_micros("started_at")) - self._gap
            )
            first_day = partial_sessions.agg(
                unix_date(local_date(lookback_start))
            ).first()[0]
            affected_days = {
                day
                for day in self._table.partitions
                if first_day is not None and int(day) >= first_day
            }

        source_window = Window.partitionBy(*_SOURCE_KEYS).orderBy("started_at")
        previous_end = F.max("ended_at").over(
            source_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = _merge_sessions(
            partial_sessions.unionByName(
                self._table.read(affected_days).drop("last_day")
            )
            .withColumn(
                "is_start", micros_between(previous_end, "started_at") > self._gap
            )
            .withColumn("session", count_if("is_start").over(source_window))
        )
        output_df = sessions.withColumn("last_day", unix_date(local_date("ended_at")))
        self._table.replace_partitions(
            output_df, {"batch": batch_name}, dropping=affected_days
        )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one row per source and ``session``."""
    aggregations = {"started_at": F.min, "ended_at": F.max, "article_count": F.sum}
    merged_df = partial_sessions.groupBy(*_SOURCE_KEYS, "session").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
    return merged_df.drop("session")


def stream_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics and return each source's sessions, using a 30-minute inactivity gap."""
    return SourceSessions.replay(spark, data_dir)
