"""Breaking news alerts for words that appear in several sources within an hour after a day with no mentions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
)

from broadsheet.functions.numbers import round_down
from broadsheet.functions.times import to_micros
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import union_all
from broadsheet.operators.skew import broadcast_if_small
from broadsheet.sources.articles import explode_distinct_words
from broadsheet.sources.messages import extract_message_articles
from broadsheet.storage.scratch import materialize
from broadsheet.streaming.remembering import BatchResult, StatefulJob


class BreakingWords(StatefulJob):
    """Appends an alert when a word emerges after ``inactivity_gap`` and reaches ``min_sources`` within ``window``.

    Batches should arrive in ``msg_time`` order. Time is bucketed into periods of length ``inactivity_gap``, so
    only the first mention in a period can be an emergence. The state therefore needs only the first and last
    mention per word, period and source, retained for at most the last three periods. Each batch looks up
    state only for the words it contains.
    """

    _output_schema = "word string, emerged_at timestamp, alerted_at timestamp"
    _memory_schema = (
        "word string, period bigint, source string, first bigint, last bigint"
    )
    _memory_key = "period"

    def __init__(
        self,
        source: DataFrame,
        output: str,
        state: str,
        inactivity_gap: timedelta = timedelta(hours=24),
        window: timedelta = timedelta(hours=1),
        min_sources: int = 3,
    ):
        if window > inactivity_gap:
            raise ValueError("the window must not be longer than the silence")
        super().__init__(source, output, state)
        self._silence = to_micros(inactivity_gap)
        self._window = to_micros(window)
        self._sources = min_sources

    def _rows(self) -> DataFrame:
        articles = extract_message_articles(self.source, ["title", "source"])
        event_time = unix_micros("msg_time")
        return articles.select(
            "title", "source", event_time.alias("first"), event_time.alias("last")
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> BatchResult:
        group_keys = ["word", "period", "source"]
        time_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
        min_time, max_time = batch.agg(*time_aggs).first()
        stream_start = min(min_time, self._memory.notes.get("began", min_time))

        bucketed = explode_distinct_words(batch).withColumn(
            "period", round_down(col("first"), self._silence)
        )
        mentions = new_mentions = materialize(
            bucketed.groupBy(*group_keys).agg(*time_aggs, lit(False).alias("known"))
        )
        if self._memory.notes:
            stored_mentions = self.memory().join(
                broadcast_if_small(new_mentions.select("word").distinct()),
                "word",
                "left_semi",
            )
            grouped = union_all(
                [new_mentions, stored_mentions.withColumn("known", lit(True))]
            ).groupBy(*group_keys)
            mentions = materialize(
                grouped.agg(*time_aggs, F.max("known").alias("known"))
            )
        retention_cutoff = max_time - self._window - 2 * self._silence + 1
        period_range = min_time - self._silence, max_time
        return BatchResult(
            self._new_alerts(mentions, stream_start),
            new_mentions,
            period_range,
            retention_cutoff,
            {"began": stream_start},
        )

    def _new_alerts(self, mentions: DataFrame, stream_start: int) -> DataFrame:
        """Return the emergences that now meet the source threshold but did not with ``known`` mentions alone."""
        first_seen = col("first")
        previous_last_seen = lag("last").over(
            Window.partitionBy("word").orderBy("period")
        )
        emergences = (
            mentions.groupBy("word", "period")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("quiet_since", coalesce(previous_last_seen, lit(stream_start)))
            .filter(first_seen - col("quiet_since") > self._silence)
            .withColumn(
                "period", explode(array("period", col("period") + self._silence))
            )
            .select("word", "period", first_seen.alias("emerged"))
        )
        source_mentions = (
            mentions.filter(col("source").isNotNull())
            .join(emergences, ["word", "period"])
            .filter(first_seen < col("emerged") + self._window)
            .groupBy("word", "emerged", "source")
            .agg(F.min("first").alias("first"), F.max("known").alias("known"))
        )
        ranked = top_k(
            source_mentions,
            ["word", "emerged"],
            [desc("known"), "first", "source"],
            self._sources,
            "place",
        )
        return ranked.filter((col("place") == self._sources) & ~col("known")).select(
            "word",
            timestamp_micros("emerged").alias("emerged_at"),
            timestamp_micros("first").alias("alerted_at"),
        )


def stream_breaking_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics and return alerts for emerging words that reached three sources within an hour."""
    return BreakingWords.replay(spark, data_dir)
