"""Detect late-arriving messages that were delayed between being fetched and reaching the broker."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from broadsheet.functions.times import to_micros, micros_between
from broadsheet.operators.ordered import highest, with_running_aggregates
from broadsheet.operators.rows import union_all
from broadsheet.sources.articles import with_fetch_day
from broadsheet.sources.messages import MESSAGE_ID, extract_message_articles
from broadsheet.streaming.remembering import BatchResult, StatefulJob

_PARTITION_KEYS = ["channel", "msg_partition"]


class LateArrivals(StatefulJob):
    """Appends messages whose fetch time lags that of an earlier offset in their partition by more than ``tolerance``.

    Each partition should arrive in offset order. The state is one row per partition, holding the last offset and
    the latest fetch time (``high_mark``). A message at or below that offset is treated as a redelivery.
    """

    _output_schema = (
        "channel string, msg_partition int, msg_offset bigint, url string, "
        "fetched_ts timestamp, high_mark timestamp"
    )
    _memory_schema = "channel string, msg_partition int, last_offset bigint, high_mark timestamp, as_of bigint"
    _memory_key = "as_of"

    def __init__(
        self,
        source: DataFrame,
        output: str,
        state: str,
        tolerance: timedelta = timedelta(minutes=5),
    ):
        super().__init__(source, output, state)
        self._tolerance = tolerance

    def _rows(self) -> DataFrame:
        return with_fetch_day(
            extract_message_articles(self.source, ["url", "fetch_timestamp"])
        ).select(*MESSAGE_ID, "url", "fetched_ts")

    def _advance(self, batch_df: DataFrame, batch_id: int) -> BatchResult:
        # Each state row acts as a synthetic message that summarizes all earlier messages in its partition.
        state_df = self.memory().withColumn("msg_offset", col("last_offset"))
        state_df = state_df.withColumnRenamed("high_mark", "fetched_ts")
        with_high_marks_df = with_running_aggregates(
            union_all([batch_df.distinct(), state_df]),
            _PARTITION_KEYS,
            ["msg_offset", "last_offset"],
            before={"high_mark": highest(col("fetched_ts"))},
            overall={"read_through": highest(col("last_offset"))},
        )
        is_new = coalesce(col("msg_offset") > col("read_through"), lit(True))
        late_df = with_high_marks_df.filter(
            is_new
            & (micros_between("fetched_ts", "high_mark") > to_micros(self._tolerance))
        )
        new_state_df = (
            union_all([batch_df, state_df])
            .groupBy(*_PARTITION_KEYS)
            .agg(
                F.max("msg_offset").alias("last_offset"),
                F.max("fetched_ts").alias("high_mark"),
            )
            .withColumn("as_of", lit(batch_id).cast("long"))
        )
        return BatchResult(
            late_df, new_state_df, (batch_id, batch_id), forget_below=batch_id
        )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics and return messages more than five minutes behind their partition's high-water mark."""
    return LateArrivals.replay(spark, data_dir)
