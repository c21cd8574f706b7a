"""Run the producers as streaming jobs that convert polls to messages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from broadsheet.jobs.ingest import ApiProducer, Producer, RssProducer
from broadsheet.operators.rows import union_all
from broadsheet.sources.messages import with_article_columns
from broadsheet.sources.tables import read_table, stream_table
from broadsheet.storage.scratch import scratch_folder
from broadsheet.streaming.job import StreamJob, drain_all


class PollStream(StreamJob):
    """Runs a ``producer`` on each micro-batch of new polls, which should arrive in chronological order.

    Retrying a batch publishes no duplicates, because the producer tracks the URLs it has already sent.
    """

    _cache_batches = False

    def __init__(self, polls: DataFrame, producer: Producer):
        super().__init__(polls, producer.output, producer.state)
        self._producer = producer

    def results(self) -> DataFrame:
        messages = with_article_columns(
            self._producer.published(), col("msg_value"), ["url"]
        )
        return messages.select("topic", "url", "msg_key", "msg_value")

    def _rows(self) -> DataFrame:
        return self.source

    def _flush(self, batch_df: DataFrame, batch_id: int) -> None:
        self._producer.run(batch_df)


def stream_poll_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API and RSS polls through their producers and return the messages from both topics."""
    scratch_dir = scratch_folder(spark, "poll-streams")
    api_producer = ApiProducer(
        spark, f"{scratch_dir}/topics", f"{scratch_dir}/state/api"
    )
    rss_producer = RssProducer(
        spark,
        f"{scratch_dir}/topics",
        f"{scratch_dir}/state/rss",
        read_table(spark, data_dir, "feeds"),
    )
    streams = [
        PollStream(stream_table(spark, data_dir, "api_responses"), api_producer),
        PollStream(stream_table(spark, data_dir, "feed_fetches"), rss_producer),
    ]
    drain_all(*streams)
    return union_all(stream.results() for stream in streams)
