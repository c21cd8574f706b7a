"""Proportionate-fair (Pfair) interleaving of sources (Baruah et al., 1996), computed in independent segments.

For a source with weight ``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Slots are assigned to released blocks earliest deadline first, with ties broken by source
order. No block misses its deadline, so after any ``t`` slots each source is less than one block from ``w * t``.

The algorithm is sequential, but the only state a segment needs from earlier slots is the set of pending blocks.
The queue length at each slot depends only on the weights. A block is still pending if, at every slot since its
release, the queue was long enough to hold it along with the lower-priority blocks. The first pass therefore computes
these minimum queue lengths, and the second simulates each segment, exactly matching a sequential run.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, least, lit, xxhash64

SEGMENT_SLOTS = 100_000


class PfairSchedule:
    """Release times and deadlines, computed exactly, for weights proportional to integer ``shares``."""

    def __init__(self, shares: Sequence[int]):
        self._shares = list(shares)
        self._total = sum(shares)

    def release(self, source: int, block: int) -> int:
        return block * self._total // self._shares[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self._total // self._shares[source])

    def released_before(self, slot: int) -> list[int]:
        """Return the number of blocks released before ``slot`` for each source."""
        return [-(-slot * share // self._total) for share in self._shares]

    def arrivals(self, start: int, end: int) -> dict[int, list[tuple[int, int, int]]]:
        """Return (deadline, source, block) for the blocks released in ``[start, end)``, grouped by release slot."""
        arrivals = defaultdict(list)
        for source, blocks in enumerate(
            map(range, self.released_before(start), self.released_before(end))
        ):
            for block in blocks:
                arrivals[self.release(source, block)].append(
                    (self.deadline(source, block), source, block)
                )
        return arrivals


def pfair_slots(
    spark: SparkSession,
    shares: Sequence[int],
    num_slots: int,
    segment_slots: int = SEGMENT_SLOTS,
) -> DataFrame:
    """Return ``source_number``, ``block``, ``release`` and ``deadline`` for each ``slot`` below ``num_slots``."""
    schedule = PfairSchedule(shares)
    segments = spark.range(0, num_slots, segment_slots).select(
        col("id").alias("start"),
        least(col("id") + segment_slots, lit(num_slots)).alias("end"),
    )
    queue_lengths = segments.mapInArrow(
        partial(_min_queue_lengths, schedule),
        "start long, source long, block long, room long",
    )
    since_release = Window.partitionBy("source", "block").orderBy("start")
    queue_lengths = queue_lengths.withColumn("room", F.min("room").over(since_release))
    open_blocks = queue_lengths.groupBy("start").agg(
        collect_list(array("room", "source", "block")).alias("open")
    )
    segment_inputs = segments.join(open_blocks, "start", "left")
    # Each segment is a tiny row that is expensive to process, so size-based partitioning would give too few tasks.
    num_partitions = min(
        num_slots // segment_slots + 1, 4 * spark.sparkContext.defaultParallelism
    )
    schema = "slot long, source_number long, block long, release long, deadline long"
    assignments = segment_inputs.repartition(
        num_partitions, xxhash64("start")
    ).mapInArrow(partial(_simulate_schedule, schedule), schema)
    # The tiny input also makes Spark underestimate the output size, so hint a sort-merge join to avoid a broadcast.
    return assignments.hint("merge")


def _min_queue_lengths(
    timetable: PfairSchedule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block not yet due at a segment's end, yield the segment's minimum queue length since its release."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        start, end = row["start"], row["end"]
        arrivals = timetable.arrivals(start, end)
        deltas = [len(arrivals.get(slot, ())) - 1 for slot in range(start, end)]
        queue_lengths = (
            sum(timetable.released_before(start)) - start + np.cumsum(deltas)
        )
        suffix_min = np.minimum.accumulate(queue_lengths[::-1])[::-1]
        min_lengths = [
            (
                end,
                source,
                released - 1,
                suffix_min[max(timetable.release(source, released - 1) - start, 0)],
            )
            for source, released in enumerate(timetable.released_before(end))
            if timetable.deadline(source, released - 1) > end
        ]
        yield _to_record_batch(min_lengths, ["start", "source", "block", "room"])


def _simulate_schedule(
    timetable: PfairSchedule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        pending, assignments = [], []
        for min_queue_length, source, block in sorted(row["open"] or ()):
            heapq.heappush(pending, (timetable.deadline(source, block), source, block))
            if len(pending) > min_queue_length:
                heapq.heappop(pending)
        arrivals = timetable.arrivals(row["start"], row["end"])
        for slot in range(row["start"], row["end"]):
            for arrival in arrivals.get(slot, ()):
                heapq.heappush(pending, arrival)
            deadline, source, block = heapq.heappop(pending)
            assignments.append(
                (slot, source, block, timetable.release(source, block), deadline)
            )
        yield _to_record_batch(
            assignments, ["slot", "source_number", "block", "release", "deadline"]
        )


def _to_record_batch(rows: list[tuple[int, ...]], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(rows, np.int64).reshape(-1, len(names)).T), names
    )
