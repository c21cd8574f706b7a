"""Compact small flush files into a few compressed files per channel and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from broadsheet.functions.file_names import file_day
from broadsheet.functions.numbers import ceil_div
from broadsheet.operators.skew import lookup_join
from broadsheet.session import shuffle_partitions
from broadsheet.sources.articles import ARTICLES_SCHEMA, read_articles, teaser
from broadsheet.storage.scratch import materialize, scratch_folder
from broadsheet.storage.versioned import VersionedTable

# About 250 MB of compressed articles.
RECORDS_PER_FILE = 2_000_000

_PARTITION_COLUMNS = ["channel", "file_day"]


class RecordCountMismatchError(RuntimeError):
    """Raised when the compacted record count does not match the input."""


def compacted_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the compacted archive at ``path``: Zstandard Parquet partitioned by ``channel`` and ``file_day``."""
    return VersionedTable(
        spark,
        path,
        f"{ARTICLES_SCHEMA}, file_day string",
        _PARTITION_COLUMNS,
        rebalance=False,
    )


def compact(
    articles: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> VersionedTable:
    """Rewrite ``articles`` as the compacted archive at ``path``, never increasing the file count.

    Record counts are validated per partition before committing. On a mismatch, the previous version stays current.
    """
    spark = articles.sparkSession
    dated_articles = articles.withColumn("file_day", file_day("file_name"))
    partition_stats = materialize(
        dated_articles.groupBy(*_PARTITION_COLUMNS).agg(
            count("*").alias("records"), count_distinct("file_name").alias("files")
        )
    )
    target_file_counts = partition_stats.withColumn(
        "files", least("files", ceil_div(col("records"), records_per_file))
    )
    file_bucket = pmod(xxhash64("seq"), col("files"))
    with_file_counts = lookup_join(
        dated_articles, target_file_counts, _PARTITION_COLUMNS, size="records"
    )
    repartitioned = with_file_counts.repartition(
        shuffle_partitions(spark), *_PARTITION_COLUMNS, file_bucket
    )

    def validate_counts(written: DataFrame) -> None:
        signed_counts = written.select(
            *_PARTITION_COLUMNS, lit(-1).alias("records")
        ).unionByName(partition_stats.drop("files"))
        mismatch = (
            signed_counts.groupBy(*_PARTITION_COLUMNS)
            .agg(F.sum("records").alias("missing"))
            .filter(col("missing") != 0)
            .first()
        )
        if mismatch is not None:
            raise RecordCountMismatchError(
                f"{mismatch.channel}/{mismatch.file_day} is off by {mismatch.missing} records"
            )

    table = compacted_table(spark, path)
    table.replace(repartitioned, check=validate_counts)
    return table


def describe_compacted(table: VersionedTable) -> DataFrame:
    """Return each partition's record count, ``seq`` range, text bytes and file counts before and after compaction."""

    def byte_length(text: Column | str) -> Column:
        return coalesce(octet_length(text).cast("long"), lit(0))

    return (
        table.read()
        .withColumn("stored_in", input_file_name())
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count("*").alias("record_count"),
            count_distinct("file_name").alias("files_before"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.sum(
                byte_length("title") + byte_length("url") + byte_length(teaser())
            ).alias("text_bytes"),
            count_distinct("stored_in").alias("files_after"),
        )
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive and return statistics per channel and day."""
    return describe_compacted(
        compact(read_articles(spark, data_dir), scratch_folder(spark, "compacted"))
    )
