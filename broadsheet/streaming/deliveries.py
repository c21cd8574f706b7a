"""Exactly-once message processing, regardless of how often or how late the broker redelivers."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from broadsheet.sources.messages import MESSAGE_ID
from broadsheet.storage.ledger import Ledger
from broadsheet.streaming.job import StreamJob

_PARTITION_KEYS = ["channel", "msg_partition"]


class DeduplicatingJob(StreamJob):
    """Deduplicates messages across batches, recording their IDs only after ``_take`` has processed them.

    Recorded IDs never expire. They are looked up only for broker partitions where the batch has offsets at or below
    the high-water mark, and only for the batch's offset range, so a stream in offset order never reads them.
    """

    def __init__(self, source: DataFrame, output: str, state: str):
        super().__init__(source, output, state)
        schema = "channel string, msg_partition int, msg_offset bigint"
        self._taken = Ledger(self.spark, f"{state}/taken", schema, "msg_offset")

    @abstractmethod
    def _take(self, messages: DataFrame, batch_name: str) -> None:
        """Write new messages. Must be idempotent, since a failed batch is retried under the same name."""

    def _flush(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = self._batch_name(batch_id)
        if self._taken.notes.get("batch") == batch_name:
            return
        offset_ranges = (
            batch_df.groupBy(*_PARTITION_KEYS)
            .agg(F.min("msg_offset"), F.max("msg_offset"))
            .collect()
        )
        if not offset_ranges:
            return
        high_water_marks = dict(self._taken.notes.get("highest", {}))
        overlap_filters = []
        for channel, partition, min_offset, max_offset in offset_ranges:
            previous_max = high_water_marks.get(
                f"{channel}/{partition}", min_offset - 1
            )
            high_water_marks[f"{channel}/{partition}"] = max(previous_max, max_offset)
            if min_offset <= previous_max:
                in_partition = (col("channel") == channel) & (
                    col("msg_partition") == partition
                )
                overlap_filters.append(
                    in_partition & col("msg_offset").between(min_offset, max_offset)
                )
        batch_range = min(row[2] for row in offset_ranges), max(
            row[3] for row in offset_ranges
        )

        messages = batch_df.dropDuplicates(list(MESSAGE_ID))
        if overlap_filters:
            messages = messages.join(
                self._taken.read(batch_range).filter(_any_of(overlap_filters)),
                list(MESSAGE_ID),
                "left_anti",
            )
        self._take(messages, batch_name)
        self._taken.append(
            messages, {"batch": batch_name, "highest": high_water_marks}, batch_range
        )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, which stays shallow even with thousands of broker partitions."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
