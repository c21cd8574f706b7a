"""Deduplicate messages by URL, with a time to live (TTL) on each URL's state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from broadsheet.functions.times import to_micros
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import union_all
from broadsheet.operators.skew import broadcast_if_small, lookup_join
from broadsheet.schemas import API
from broadsheet.sources.messages import extract_message_articles
from broadsheet.storage.scratch import materialize
from broadsheet.streaming.remembering import BatchResult, StatefulJob

_DEDUP_KEYS = ["channel", "url"]


class UrlDeduplicator(StatefulJob):
    """Emits a message unless one with the same channel and URL was emitted less than ``period`` earlier.

    Dropped duplicates do not extend the period. Batches should arrive in ``msg_time`` order. A task processes
    ``lookahead`` messages per URL at a time; a URL with more in a batch needs extra iterations, at most one
    per period that the batch spans, each starting where the previous period ended.
    """

    _output_schema = (
        "channel string, msg_partition int, msg_offset bigint, msg_time timestamp, "
        "url string, title string, source string"
    )
    _memory_schema = "channel string, url string, free_at bigint"
    _memory_key = "free_at"

    def __init__(
        self,
        source: DataFrame,
        output: str,
        state: str,
        period: timedelta = timedelta(hours=24),
        lookahead: int = 1000,
    ):
        super().__init__(source, output, state)
        self._period = to_micros(period)
        self._lookahead = lookahead

    def _rows(self) -> DataFrame:
        articles = extract_message_articles(
            self.source, ["url", "title", "source"]
        ).fillna("", "url")
        valid_df = articles.filter((col("channel") == API) | (col("url") != ""))
        return valid_df.withColumn("at", unix_micros("msg_time"))

    def _advance(self, batch_df: DataFrame, batch_id: int) -> BatchResult:
        expiry_df = None
        if self._memory.notes:
            expiry_df = self.memory().join(
                broadcast_if_small(batch_df.select(*_DEDUP_KEYS).distinct()),
                _DEDUP_KEYS,
                "left_semi",
            )
        iterations = []
        while not iterations or not expiry_df.isEmpty():
            iterations.append(
                materialize(
                    self._next_passes(
                        batch_df, expiry_df, "inner" if iterations else "left"
                    )
                )
            )
            pending_df = iterations[-1].filter("has_more")
            expiry_df = pending_df.select(
                *_DEDUP_KEYS,
                (element_at("passed", -1)["at"] + self._period).alias("free_at"),
            )

        deduplicated_df = union_all(iterations).select(*_DEDUP_KEYS, inline("passed"))
        new_state_df = deduplicated_df.withColumn("free_at", col("at") + self._period)
        min_time, max_time = batch_df.agg(F.min("at"), F.max("at")).first()
        return BatchResult(
            deduplicated_df,
            new_state_df,
            (min_time + self._period, max_time + self._period),
            forget_below=max_time + 1,
        )

    def _next_passes(
        self, batch_df: DataFrame, expiry_df: DataFrame | None, how: str
    ) -> DataFrame:
        """Return, per URL, the next messages to emit once its TTL expires (``passed``) and whether more may remain."""
        if expiry_df is not None:
            ttl_expired = coalesce(col("at") >= col("free_at"), lit(True))
            batch_df = lookup_join(batch_df, expiry_df, _DEDUP_KEYS, how).filter(
                ttl_expired
            )
        sort_keys = ["at", "msg_partition", "msg_offset"]
        queues = (
            top_k(batch_df, _DEDUP_KEYS, sort_keys, self._lookahead, "place")
            .groupBy(*_DEDUP_KEYS)
            .agg(
                sort_array(
                    collect_list(struct(*sort_keys, "msg_time", "title", "source"))
                ).alias("queue")
            )
        )

        def append_unless_duplicate(acc: Column, message: Column) -> Column:
            ttl_expired = message["at"] >= element_at(acc, -1)["at"] + self._period
            return when(ttl_expired, array_append(acc, message)).otherwise(acc)

        emitted = aggregate("queue", array(get("queue", 0)), append_unless_duplicate)
        return queues.select(
            *_DEDUP_KEYS,
            emitted.alias("passed"),
            (size("queue") == self._lookahead).alias("has_more"),
        )


def stream_url_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics and emit each URL at most once per channel every 24 hours."""
    return UrlDeduplicator.replay(spark, data_dir)
