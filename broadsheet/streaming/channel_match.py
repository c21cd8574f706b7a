"""Streaming interval join of the two topics to find RSS articles that the headline APIs also deliver."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, unix_micros

from broadsheet.functions.numbers import round_down
from broadsheet.functions.times import to_micros
from broadsheet.operators.skew import salted_join
from broadsheet.schemas import API, RSS
from broadsheet.sources.messages import MESSAGE_ID, extract_message_articles
from broadsheet.storage.batches import BatchFolder
from broadsheet.storage.ledger import EVERYTHING, Ledger
from broadsheet.storage.scratch import materialize
from broadsheet.streaming.deliveries import DeduplicatingJob

_SCHEMA = "rss_partition int, rss_offset bigint, api_partition int, api_offset bigint, url string, lag_micros bigint"
_STATE_SCHEMA = (
    "channel string, msg_partition int, msg_offset bigint, url string, at bigint"
)


class ChannelMatch(DeduplicatingJob):
    """Appends to ``output`` each pair of RSS and API messages with the same URL, at most ``max_lag`` apart.

    Each batch reads only the stored messages within ``max_lag`` of its time range. By default, messages may
    arrive in any order and any of them could still match, so all are retained. Setting ``max_disorder`` bounds
    how far a message may lag behind an earlier batch, which lets the job evict state that can no longer match.
    If a message arrives later than that, the job fails rather than silently missing its matches.
    """

    def __init__(
        self,
        source: DataFrame,
        output: str,
        state: str,
        max_lag: timedelta = timedelta(hours=1),
        max_disorder: timedelta | None = None,
    ):
        super().__init__(source, output, state)
        self._reach = to_micros(max_lag)
        self._max_disorder = max_disorder
        self._pairs = BatchFolder(self.spark, output, _SCHEMA)
        self._memory = Ledger(self.spark, f"{state}/memory", _STATE_SCHEMA, "at")

    def results(self) -> DataFrame:
        return self._pairs.read()

    def memory(self) -> DataFrame:
        """Return the messages currently held in the join state."""
        return self._memory.read()

    def _rows(self) -> DataFrame:
        articles = extract_message_articles(self.source, ["url"]).filter(
            col("url") != ""
        )
        return articles.select(*MESSAGE_ID, "url", unix_micros("msg_time").alias("at"))

    def _take(self, messages: DataFrame, batch_name: str) -> None:
        if self._memory.notes.get("batch") == batch_name:
            return
        messages = materialize(messages)
        min_time, max_time = messages.agg(F.min("at"), F.max("at")).first()
        if min_time is None:
            return
        if min_time - self._reach < self._memory.floor:
            raise ValueError(
                "a message is later than max_disorder allows, and its partners may be forgotten"
            )
        buffered = self._memory.read(
            (min_time - self._reach, max_time + self._reach)
        ).withColumn("is_new", lit(False))
        self._pairs.append(
            batch_name,
            self._new_pairs(
                buffered.unionByName(messages.withColumn("is_new", lit(True)))
            ),
        )
        retention_cutoff = (
            EVERYTHING[0]
            if self._max_disorder is None
            else max_time - to_micros(self._max_disorder) - self._reach
        )
        self._memory.append(
            messages, {"batch": batch_name}, (min_time, max_time), retention_cutoff
        )

    def _new_pairs(self, messages: DataFrame) -> DataFrame:
        def select_channel(channel: str) -> DataFrame:
            suffixes = {
                "msg_partition": "partition",
                "msg_offset": "offset",
                "at": "at",
                "is_new": "is_new",
            }
            channel_messages = messages.filter(col("channel") == channel)
            return channel_messages.select(
                "url",
                *(
                    col(name).alias(f"{channel}_{suffix}")
                    for name, suffix in suffixes.items()
                ),
            )

        # Buckets are wide enough that all matches for a message fall in at most two of them.
        def to_bucket(time_column: str, shift: int = 0) -> Column:
            return round_down(col(time_column) + shift, 2 * self._reach + 1)

        candidate_buckets = array_distinct(
            array(to_bucket("api_at", -self._reach), to_bucket("api_at", self._reach))
        )
        rss = select_channel(RSS).withColumn("period", to_bucket("rss_at"))
        api = select_channel(API).withColumn("period", explode(candidate_buckets))
        pairs = salted_join(rss, api, ["url", "period"]).withColumn(
            "lag_micros", col("api_at") - col("rss_at")
        )
        return pairs.filter(
            (F.abs("lag_micros") <= self._reach)
            & (col("rss_is_new") | col("api_is_new"))
        )


def stream_channel_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics and join messages that have the same URL and are at most an hour apart."""
    return ChannelMatch.replay(spark, data_dir, max_disorder=timedelta(0))
