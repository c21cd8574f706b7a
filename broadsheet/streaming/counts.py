"""Streaming counts: five-minute volume, trending words and the running trend report. Late data is never dropped.

Each batch's new messages are counted and merged into the stored counts exactly once, in the affected partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from broadsheet.functions.numbers import round_down
from broadsheet.functions.times import local_date, to_micros
from broadsheet.jobs.trend_report import (
    DEFAULT_TOPIC,
    read_report,
    report_entries,
    save_report,
)
from broadsheet.operators.ranking import top_k
from broadsheet.operators.skew import broadcast_if_small
from broadsheet.plans.display import TRENDING_WORDS
from broadsheet.plans.report import (
    extract_report_items,
    select_report_counts,
    count_report_items,
)
from broadsheet.sources.articles import with_fetch_day, explode_words
from broadsheet.sources.messages import MESSAGE_ID, extract_message_articles
from broadsheet.storage.ledger import Ledger
from broadsheet.storage.scratch import materialize
from broadsheet.storage.versioned import VersionedTable
from broadsheet.streaming.deliveries import DeduplicatingJob


class WindowedVolume(DeduplicatingJob):
    """Maintains article counts per channel and tumbling ``window`` of fetch time, including arbitrarily late data."""

    _SCHEMA = (
        "channel string, window_start timestamp, article_count bigint, first_time timestamp, "
        "last_time timestamp, day date"
    )

    def __init__(
        self,
        source: DataFrame,
        output: str,
        state: str,
        window: timedelta = timedelta(minutes=5),
    ):
        super().__init__(source, output, state)
        self._window = to_micros(window)
        self._table = VersionedTable(self.spark, output, self._SCHEMA, ["day"])

    def results(self) -> DataFrame:
        return self._table.read().drop("day")

    def _rows(self) -> DataFrame:
        return with_fetch_day(
            extract_message_articles(self.source, ["fetch_timestamp"])
        ).select(*MESSAGE_ID, "fetched_ts")

    def _take(self, messages: DataFrame, batch_name: str) -> None:
        def aggregate_windows(windows: DataFrame) -> DataFrame:
            return windows.groupBy("day", "channel", "window_start").agg(
                F.sum("article_count").alias("article_count"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )

        fetch_time = col("fetched_ts")
        start = timestamp_micros(round_down(unix_micros(fetch_time), self._window))
        columns = {
            "window_start": start,
            "day": local_date(start),
            "first_time": fetch_time,
            "last_time": fetch_time,
        }
        self._table.merge(
            messages.withColumns(columns | {"article_count": lit(1)}),
            aggregate_windows,
            batch_name,
        )


class TrendingWords(DeduplicatingJob):
    """Maintains the ``k`` most frequent headline words in each sliding window of ``msg_time``.

    All word counts are stored per ``slide``, partitioned into periods one window long. Each batch re-ranks the
    windows containing its messages, which reads three periods unless some messages are late.
    """

    _SCHEMA = "window_start timestamp, word_rank int, word string, word_count bigint, day date"
    _COUNTS = "slot bigint, word string, word_count bigint, period bigint"

    def __init__(
        self,
        source: DataFrame,
        output: str,
        state: str,
        k: int = TRENDING_WORDS,
        window: timedelta = timedelta(hours=6),
        slide: timedelta = timedelta(hours=1),
    ):
        if window % slide:
            raise ValueError("the window must be a multiple of the slide")
        super().__init__(source, output, state)
        self._k = k
        self._window = to_micros(window)
        self._slide = to_micros(slide)
        self._counts = VersionedTable(
            self.spark, f"{state}/counts", self._COUNTS, ["period"]
        )
        self._table = VersionedTable(self.spark, output, self._SCHEMA, ["day"])

    def results(self) -> DataFrame:
        return self._table.read().drop("day")

    def _rows(self) -> DataFrame:
        articles = extract_message_articles(self.source, ["title"])
        return articles.select(
            *MESSAGE_ID,
            "title",
            round_down(unix_micros("msg_time"), self._slide).alias("slot"),
        )

    def _take(self, messages: DataFrame, batch_name: str) -> None:
        def sum_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy("period", "slot", "word").agg(
                F.sum("word_count").alias("word_count")
            )

        columns = {
            "period": round_down(col("slot"), self._window),
            "word_count": lit(1),
        }
        batch_counts = materialize(
            sum_counts(explode_words(messages).withColumns(columns))
        )
        self._counts.merge(batch_counts, sum_counts, batch_name)

        window_starts = [
            row[0]
            for row in batch_counts.select("slot")
            .distinct()
            .select(self._window_starts())
            .distinct()
            .collect()
        ]
        window_bounds = (
            bound
            for start in window_starts
            for bound in (start, start + self._window - 1)
        )
        counts = (
            self._counts.read(
                {str(bound - bound % self._window) for bound in window_bounds}
            )
            .withColumn("start", self._window_starts())
            .filter(col("start").isin(window_starts))
            .groupBy(timestamp_micros("start").alias("window_start"), "word")
            .agg(F.sum("word_count").alias("word_count"))
        )
        self._table.merge(materialize(self._top_lists(counts)), self._newest_lists)

    def _window_starts(self) -> Column:
        return explode(
            sequence(
                col("slot") - self._window + self._slide, col("slot"), lit(self._slide)
            )
        )

    def _top_lists(self, counts: DataFrame) -> DataFrame:
        ranked = top_k(
            counts, ["window_start"], [desc("word_count"), "word"], self._k, "word_rank"
        )
        return ranked.withColumn("day", local_date("window_start"))

    def _newest_lists(self, rankings: DataFrame) -> DataFrame:
        """Merge each window's old and new rankings. Counts never decrease, so stale rows cannot displace new ones."""
        return self._top_lists(
            rankings.groupBy("window_start", "word").agg(
                F.max("word_count").alias("word_count")
            )
        )


class RunningReport(DeduplicatingJob):
    """Overwrites the trend report in the ``output`` folder after each batch, reading each message only once.

    An entry can only enter the report in a batch that increases its count, so each batch looks up the totals for
    its own words, sources and hours and compares them with the current report entries.
    """

    _SCHEMA = "kind string, label string, item_count bigint"

    def __init__(
        self, source: DataFrame, output: str, state: str, topic: str = DEFAULT_TOPIC
    ):
        super().__init__(source, output, state)
        self._topic = topic
        self._totals = Ledger(
            self.spark,
            f"{state}/totals",
            f"{self._SCHEMA}, digest bigint",
            "digest",
            _get_latest_totals,
        )
        self._shown = VersionedTable(self.spark, f"{state}/shown", self._SCHEMA)

    def results(self) -> DataFrame:
        return report_entries(read_report(self.spark, self.output))

    def _rows(self) -> DataFrame:
        return extract_message_articles(
            self.source, ["title", "source", "fetch_timestamp"]
        )

    def _take(self, messages: DataFrame, batch_name: str) -> None:
        if self._totals.notes.get("batch") == batch_name:
            return
        totals = materialize(count_report_items(extract_report_items(messages)))
        if self._totals.notes:
            batch_keys = broadcast_if_small(totals.select("kind", "label"))
            previous_totals = _get_latest_totals(
                self._totals.read()
                .drop("digest")
                .join(batch_keys, ["kind", "label"], "left_semi")
            )
            grouped = totals.unionByName(previous_totals).groupBy("kind", "label")
            totals = materialize(grouped.agg(F.sum("item_count").alias("item_count")))
        self._shown.merge(
            select_report_counts(totals),
            lambda counts: select_report_counts(_get_latest_totals(counts)),
        )
        save_report(self._shown.read(), self.output, self._topic, keep_copy=False)
        self._totals.append(
            totals.withColumn("digest", xxhash64("label")), {"batch": batch_name}
        )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest total for each item. Totals never decrease, so the maximum is the latest."""
    return totals.groupBy(*totals.drop("item_count").columns).agg(
        F.max("item_count").alias("item_count")
    )


def stream_five_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics and return article counts per channel and five-minute window of fetch time."""
    return WindowedVolume.replay(spark, data_dir)


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics and return the top 15 words per six-hour window, sliding by one hour."""
    return TrendingWords.replay(spark, data_dir)


def stream_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics directly into the trend report and return its final entries."""
    return RunningReport.replay(spark, data_dir)
