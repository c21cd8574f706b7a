"""Weighted source mixing that maintains the target weights in every prefix of the training order."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct, xxhash64

from broadsheet.llm.frames import with_row_number, stored
from broadsheet.llm.pfair import pfair_slots

Weights = Mapping[str | None, float]
WeightRule = Callable[[Mapping[str | None, int]], Weights]

BLOCK_DOCUMENTS = 1

# Source weights are broadcast to every task, so a source column with higher cardinality is rejected.
MAX_SOURCES = 100_000


def flattened_weights(
    sizes: Mapping[str | None, int], exponent: float = 0.5
) -> Weights:
    """Return target weights proportional to ``size ** exponent``, capped at each source's size.

    Dominant sources are downsampled, and small sources are used in full without repetition.
    """
    scale = sum(sizes.values()) / sum(size**exponent for size in sizes.values())
    return {
        source: min(size, max(round(scale * size**exponent), 1))
        for source, size in sizes.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights | WeightRule = flattened_weights,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Assign each distinct (``doc_id``, ``source``) pair a position in a mix with the target ``weights``.

    Each source is shuffled by ``seed`` and split into blocks of ``block_documents``; only its last block can be
    partial. ``weights`` gives relative shares of the blocks, or is a function that derives them from the block
    count per source. ``pfair_slots`` interleaves blocks as long as every weighted source can meet its share
    without repetition. Every prefix of the mix deviates from each target by less than one block.

    Adds the source's ``target_weight``, the document's ``block``, that block's ``release``, ``deadline`` and
    ``slot``, and the document's ``position``. The last four are null for excluded documents.

    Null sources and null ids are treated as regular values. Sources without a weight are excluded, and weights
    for missing sources are ignored. Rows with the same id and source count as one document.
    """
    if block_documents < 1:
        raise ValueError("a block needs at least one document")
    doc_keys = stored(
        docs.select(_document_source_key().alias("identity"))
        .distinct()
        .select("identity.*")
    )
    sizes = (
        doc_keys.groupBy("source")
        .count()
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; put them into groups first"
        )
    block_counts = {source: -(-count // block_documents) for source, count in sizes}
    shares = _integer_shares(block_counts, weights)
    total = sum(shares.values())
    n_slots = min(
        (block_counts[source] * total // share for source, share in shares.items()),
        default=0,
    )

    source_names = [
        *shares,
        *(source for source in block_counts if source not in shares),
    ]
    sources = {
        "name": pa.array(source_names, pa.string()),
        "source_number": pa.array(range(len(source_names)), pa.int64()),
        "target_weight": pa.array(
            [shares.get(source, 0) / max(total, 1) for source in source_names],
            pa.float64(),
        ),
    }
    source_lookup = broadcast(docs.sparkSession.createDataFrame(pa.table(sources)))
    weighted = doc_keys.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )
    shuffled = with_row_number(
        weighted, "source_number", [xxhash64("doc_id", lit(seed)), "doc_id"]
    )
    with_blocks = shuffled.withColumn("block", expr(f"number div {block_documents}"))
    scheduled = with_blocks.join(
        pfair_slots(docs.sparkSession, [*shares.values()], n_slots),
        ["source_number", "block"],
        "left",
    )
    position = (col("slot") * block_documents + col("number") % block_documents).alias(
        "position"
    )
    return scheduled.select(
        "doc_id",
        "source",
        "target_weight",
        "block",
        "release",
        "deadline",
        "slot",
        position,
    )


def mixed_documents(
    docs: DataFrame,
    weights: Weights | WeightRule = flattened_weights,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return the original rows selected by ``mix_sources``, ordered by their position in the mix."""
    mix = mix_sources(docs, weights, block_documents, seed).filter(
        col("position").isNotNull()
    )
    positions = stored(mix.select(_document_source_key().alias("identity"), "position"))
    rows = docs.select(
        _document_source_key().alias("identity"), struct("*").alias("row")
    )
    return rows.join(positions, "identity").orderBy("position").select("row.*")


def _document_source_key() -> Column:
    return struct("doc_id", col("source").cast("string").alias("source"))


def _integer_shares(
    block_counts: Mapping[str | None, int], weights: Weights | WeightRule
) -> dict[str | None, int]:
    """Scale the positive weights of sources that have blocks to integers, preserving their ratios."""
    if not block_counts:
        return {}
    targets = weights(block_counts) if callable(weights) else weights
    if not all(0 <= weight < math.inf for weight in targets.values()):
        raise ValueError("weights must be finite and not negative")
    fractions = {
        source: Fraction(str(targets[source]))
        for source in block_counts
        if targets.get(source)
    }
    denominator = math.lcm(*(fraction.denominator for fraction in fractions.values()))
    return {
        source: int(fraction * denominator) for source, fraction in fractions.items()
    }
