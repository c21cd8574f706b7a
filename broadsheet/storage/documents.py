"""Read and write the dashboard's single-file JSON documents: reports, snapshots and the dashboard dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators.rows import empty_frame
from broadsheet.storage import files


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole file into one row with a ``content`` column. Return no rows if the file is missing."""
    if not files.is_file(spark, path):
        return empty_frame(spark, "content string")
    return spark.read.text(path, wholetext=True).toDF("content")


def write_document(document: DataFrame, path: str) -> None:
    """Atomically overwrite the file at ``path`` with the text of a single-row, single-column DataFrame."""
    with files.StagingFolder(
        document.sparkSession, path.rpartition("/")[0] or "."
    ) as staging:
        document.coalesce(1).write.text(staging.path)
        staging.replace_file(path)
