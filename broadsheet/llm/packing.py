"""Bin packing of document pieces into fixed-length sequences, aiming to minimize the sequence count."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from broadsheet.llm.frames import with_row_number, stored
from broadsheet.llm.patterns import PATTERN_DEPTH, Pattern, plan_patterns
from broadsheet.llm.tokenizing import SEQUENCE_TOKENS

_SLOT_COLUMNS = [
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, depth: int = PATTERN_DEPTH
) -> DataFrame:
    """Assign each ``tokenize_documents`` row a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Only the ``length`` histogram is collected to the driver, where ``plan_patterns`` decides how many sequences
    use each pattern of lengths. Pieces then fill the slots for their length in pseudo-random ``doc_id`` order.
    Full-length pieces skip the shuffle. Sequence ids are not consecutive.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; other columns are preserved. Duplicate rows
    each get their own slot. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    rows = pieces.select("doc_id", col("length").cast("long"), struct("*").alias("row"))
    rows = stored(rows.withColumn("serial", monotonically_increasing_id()))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        histogram[length] = count if length < capacity else 0
    plan = plan_patterns(histogram, depth)

    short_pieces = with_row_number(
        rows.filter(col("length") < capacity), "length", [xxhash64("doc_id")]
    )
    # Safe to broadcast: the plan has only a few patterns per length, regardless of corpus size.
    slots = broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(plan)))
    assigned = short_pieces.join(slots, "length").filter(
        "number >= first_number and number < end_number"
    )
    packed = assigned.selectExpr(
        "row",
        "first_sequence + (number - first_number) div per_sequence as sequence_id",
        "first_offset + (number - first_number) % per_sequence * length as offset",
    )
    n_planned = sum(count for _, count in plan)
    full_pieces = rows.filter(col("length") == capacity).select(
        "row", col("serial") + n_planned, lit(0)
    )
    output_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return packed.union(full_pieces).select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group ``pack_pieces`` output by ``sequence_id``, concatenating ``ids`` and listing ``doc_ids`` and ``lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_table(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of piece numbers to their sequences and offsets."""
    slots, assigned, n_sequences = [], Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, repeats in Counter(pattern).items():
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * repeats,
                    repeats,
                    n_sequences,
                    offset,
                )
            )
            assigned[length] += count * repeats
            offset += length * repeats
        n_sequences += count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
