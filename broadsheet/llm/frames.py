"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from broadsheet.operators.skew import broadcast_if_small
from broadsheet.session import session_settings, shuffle_partitions
from broadsheet.storage.scratch import materialize_as_table


def to_valid_utf8(column: Column | str = "text") -> Column:
    """Convert a string column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key() -> Column:
    """Return a key that sorts by ``doc_id`` (nulls first) and distinguishes documents with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder, clean up its upstream shuffle files and read it back."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_as_table(df)


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``number``, a zero-based row number within each non-null ``key``, sorted ascending by ``order_by``.

    Rows are range-partitioned evenly, so a skewed key is spread across tasks even if its rows are all identical.
    Each partition's numbering is offset by the key's row count in earlier partitions. ``df`` is read twice.
    """
    sort_cols = [key, *order_by, "_origin"]
    partitioned = stored(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(shuffle_partitions(df.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(key, "_range").agg(
        count("*").alias("_size"), F.min("_row").alias("_first")
    )
    rows_before = F.sum("_size").over(Window.partitionBy(key).orderBy("_range")) - col(
        "_size"
    )
    offsets = stored(
        partition_stats.select(
            key, "_range", (rows_before - col("_first")).alias("_shift")
        )
    )
    with_offsets = partitioned.join(broadcast_if_small(offsets), [key, "_range"])
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias("number")
    )
