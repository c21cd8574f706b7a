"""Heavy key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from broadsheet.operators.rows import cached
from broadsheet.session import shuffle_partitions
from broadsheet.storage.scratch import materialize

# A group with more rows than this is split over several tasks.
HEAVY_ROWS_SETTING = "spark.broadsheet.heavyGroupRows"
DEFAULT_HEAVY_ROWS = 500_000

# A DataFrame is broadcast only if its estimated size is at most this many bytes.
BROADCAST_BYTES_SETTING = "spark.broadsheet.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Any key outside the 10,000 most frequent holds under 0.01% of the rows, a reasonable load for one task.
_MAX_HEAVY_KEYS = 10_000


def build_heavy_key_predicate(
    rows: DataFrame, keys: Sequence[str], size: str | None = None
) -> Column | None:
    """Return a predicate matching the rows of heavy keys, or None if there are no heavy keys.

    Only 64-bit hashes of the keys are counted and shuffled. A hash collision just treats an ordinary
    key as heavy, which gives the same result. If ``rows`` is already aggregated, ``size``
    names its count column.
    """
    max_rows = int(
        rows.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS))
    )
    key_hash = xxhash64(lit(0), *keys)
    key_counts = (
        rows.groupBy(key_hash).count() if size is None else rows.select(key_hash, size)
    ).toDF("digest", "count")
    heavy_keys = (
        key_counts.filter(col("count") > max_rows)
        .orderBy(desc("count"))
        .limit(_MAX_HEAVY_KEYS)
        .collect()
    )
    return key_hash.isin([row.digest for row in heavy_keys]) if heavy_keys else None


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
        size_bytes = octet_length(col(field.name).cast("string")).cast("long")
        if isinstance(field.dataType, ArrayType):
            size_bytes += array_size(field.name) * 16
        return coalesce(size_bytes, lit(0)) + 16
    return lit(8)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits the broadcast limit. This scans the DataFrame, so it should be cheap to re-read."""
    max_bytes = int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    size_bytes = rows.agg(F.sum(sum(map(_field_bytes, rows.schema.fields)))).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the limit; otherwise return it unchanged for a shuffle join."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def salt_heavy_keys(
    rows: DataFrame, is_heavy: Column | None
) -> tuple[DataFrame, Column]:
    """Return ``rows`` with a ``_salt`` column that spreads heavy keys, and an expression exploding a key's salts."""
    num_salts = (
        lit(1)
        if is_heavy is None
        else when(is_heavy, shuffle_partitions(rows.sparkSession)).otherwise(1)
    )
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
    return salted, explode(sequence(lit(0), num_salts - 1))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Run a shuffle join with salting, spreading each heavy key's distinct ``rows`` over all partitions.

    The ``lookup`` rows of a heavy key are replicated for each salt; those of other keys are not replicated.
    """
    salted, salts = salt_heavy_keys(
        rows, build_heavy_key_predicate(rows if size is None else lookup, keys, size)
    )
    return salted.join(lookup.withColumn("_salt", salts), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    Broadcasts the lookup if it fits the limit and falls back to ``salted_join`` otherwise. ``how`` is one of
    inner, left, left_semi and left_anti. ``size`` can name a lookup column with the approximate row count of
    each key, which avoids counting ``rows``.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, size)


def join_with_unmatched(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the inner join on an integer ``key``, and the unmatched ``rows``. Both inputs are read twice.

    The lookup's keys are broadcast as a bitmap, so unmatched rows are not shuffled. This suits keys in long
    consecutive runs, such as row numbers. If the bitmap is too large to broadcast, all rows are shuffled once.
    """
    block = shiftright(col(key).cast("long"), 6)
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(key, 64).cast("int"))
    masks = materialize(
        lookup.groupBy(block.alias("_block")).agg(bit_or(bit).alias("_mask"))
    )
    if not fits_broadcast(masks):
        joined = materialize(
            rows.join(lookup.withColumn("_matched", lit(True)), key, "left")
        )
        return joined.filter("_matched").drop("_matched"), joined.filter(
            "_matched IS NULL"
        ).select(*rows.columns)
    with_masks = rows.withColumn("_block", block).join(
        broadcast(masks), "_block", "left"
    )
    has_match = coalesce(col("_mask").bitwiseAND(bit) != 0, lit(False))
    return with_masks.filter(has_match).select(*rows.columns).join(
        lookup, key
    ), with_masks.filter(~has_match).select(*rows.columns)


@contextmanager
def repeated_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    largest: DataFrame,
    size: str,
    grouped_by: Sequence[str],
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to lookups no larger than ``largest``, replacing ``lookup_join`` in loops.

    ``rows`` are shuffled and cached once, however often the function is called. They must be unique on
    ``keys`` and ``grouped_by`` combined. With a small lookup this bounds the group sizes, so rows are partitioned by
    ``grouped_by`` and aggregating the join needs no shuffle. ``size`` is as in ``lookup_join``.
    """
    can_broadcast = fits_broadcast(largest)
    rows, salts = (
        (rows, None)
        if can_broadcast
        else salt_heavy_keys(rows, build_heavy_key_predicate(largest, keys, size))
    )
    join_keys = list(keys) if can_broadcast else [*keys, "_salt"]

    def prepare_lookup(lookup: DataFrame) -> DataFrame:
        return (
            broadcast(lookup)
            if can_broadcast
            else lookup.withColumn("_salt", salts).hint("shuffle_hash")
        )

    with cached(
        rows.repartition(
            shuffle_partitions(rows.sparkSession),
            *(grouped_by if can_broadcast else join_keys),
        )
    ) as cached_rows:
        # Populate the cache first; the planner only sees its partitioning once it is loaded.
        cached_rows.count()
        yield lambda lookup: cached_rows.join(prepare_lookup(lookup), join_keys).drop(
            "_salt"
        )
