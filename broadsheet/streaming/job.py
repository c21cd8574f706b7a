"""Shared lifecycle for streaming jobs: drain the available data, or run continuously and stop gracefully."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from broadsheet.operators.rows import cached, empty_frame
from broadsheet.sources.tables import stream_table
from broadsheet.storage import files
from broadsheet.storage.scratch import scratch_folder

FLUSH_SECONDS = 300


class StreamJob(ABC):
    """Reads the ``source`` stream, writes under ``output`` and checkpoints its progress under ``state``.

    A job recreated with the same three arguments resumes from its checkpoint. The job writes each micro-batch
    itself, and those writes must be idempotent because a batch is retried after a failure.
    """

    # Disable when ``_flush`` scans the full batch exactly once, or when rereading it is as cheap as caching.
    _cache_batches: ClassVar[bool] = True

    def __init__(self, source: DataFrame, output: str, state: str):
        self.spark = source.sparkSession
        self.source = source
        self.output = output
        self.checkpoint = f"{state}/checkpoint"
        self._running: StreamingQuery | None = None

    @abstractmethod
    def _rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``_flush``."""

    @abstractmethod
    def _flush(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the output written so far."""

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str, **options) -> DataFrame:
        """Drain ``topic_messages`` from ``data_dir`` into a new scratch directory and return the results."""
        scratch_dir = scratch_folder(spark, cls.__name__)
        source = stream_table(spark, data_dir, "topic_messages")
        return (
            cls(source, f"{scratch_dir}/output", f"{scratch_dir}/state", **options)
            .drain()
            .results()
        )

    def drain(self) -> Self:
        """Process all currently available data, blocking until it is written."""
        drain_all(self)
        return self

    def start(self, flush_seconds: int = FLUSH_SECONDS) -> StreamingQuery:
        """Start a background query that triggers a micro-batch every ``flush_seconds``."""
        self._running = self._launch(processingTime=f"{flush_seconds} seconds")
        return self._running

    def stop(self) -> None:
        """Stop the background query and flush any data that has arrived since the last batch."""
        if self._running is not None:
            self._running.stop()
            self._running = None
        self.drain()

    def _launch(self, **trigger_options) -> StreamingQuery:
        writer = self._rows().writeStream.foreachBatch(self._receive)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .start()
        )

    def _batch_name(self, batch_id: int) -> str:
        """Return a batch directory name that is stable across retries and unique to this job's checkpoint."""
        return f"batch-{batch_id:010d}-{self._query_id}"

    @cached_property
    def _query_id(self) -> str:
        return json.loads(files.read_text(self.spark, f"{self.checkpoint}/metadata"))[
            "id"
        ]

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in its own session with AQE disabled; the union rebinds the batch to our session.
        batch_df = empty_frame(self.spark, batch_df.schema).union(batch_df)
        if not self._cache_batches:
            self._flush(batch_df, batch_id)
            return
        with cached(batch_df):
            if batch_df.count():
                self._flush(batch_df, batch_id)


def drain_all(*jobs: StreamJob) -> None:
    """Drain independent jobs concurrently. All queries are stopped if one fails."""
    queries = []
    try:
        queries.extend(job._launch(availableNow=True) for job in jobs)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
