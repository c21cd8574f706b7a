"""Batch and streaming readers that apply the declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.types import StructType

from broadsheet.operators.skew import lookup_join
from broadsheet.schemas import TABLES
from broadsheet.storage import files


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path ``<data_dir>/<table_name>.parquet``, which may be a file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_location(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data at ``path`` with the schema of ``table_name``, dropping undeclared partition columns."""
    return (
        spark.read.schema(TABLES[table_name])
        .parquet(path)
        .select(*StructType.fromDDL(TABLES[table_name]).names)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_location(spark, table_path(data_dir, table_name), table_name)


def read_deduplicated(
    spark: SparkSession, data_dir: str, table_name: str, key: str
) -> DataFrame:
    """Read a table and deduplicate it on ``key``, assuming rows with the same key are identical.

    Duplicates are distinguished by file path and row index, so finding them scans only the key column. The
    other columns are shuffled only if there are too many duplicate keys to broadcast.
    """
    table = read_table(spark, data_dir, table_name)
    with_position = table.withColumn(
        "_place", struct("_metadata.file_path", "_metadata.row_index")
    )
    key_stats = with_position.groupBy(key).agg(
        F.min("_place").alias("_first"), count("*").alias("_copies")
    )
    joined = lookup_join(
        with_position, key_stats.filter("_copies > 1"), [key], "left", size="_copies"
    )
    return joined.filter(
        col("_first").isNull() | (col("_first") == col("_place"))
    ).select(*table.columns)


def stream_location(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` (a file, folder or glob) with the schema of ``table_name``.

    Files are discovered recursively and processed oldest first.
    """
    reader = spark.readStream.schema(TABLES[table_name])
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts folders and globs, so express a single file as a glob.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder or '.'}/{{{file_name}}}"
    return reader.parquet(path, recursiveFileLookup=True)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table in ``data_dir`` from the beginning."""
    return stream_location(spark, table_path(data_dir, table_name), table_name)
