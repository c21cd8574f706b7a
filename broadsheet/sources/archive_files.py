"""Read, import and export the file archive, stored as UTF-8 JSON Lines with one folder per channel."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    to_json,
)

from broadsheet.functions.file_names import file_day
from broadsheet.operators.rows import empty_frame, union_all
from broadsheet.schemas import ARTICLE_COLUMNS, CHANNELS, json_name
from broadsheet.sources.tables import table_path
from broadsheet.storage import files
from broadsheet.storage.scratch import materialize

_IMPORT_MANIFEST = "_receipt.json"
_LINE_SCHEMA = "msg_partition int, msg_offset bigint, msg_time string, " + ", ".join(
    f"`{json_name(name)}` string" for name in ARTICLE_COLUMNS
)


def channel_folder(archive_dir: str, channel: str) -> str:
    """Return the archive folder path for a channel."""
    return f"{archive_dir}/{channel}"


def flush_folder(archive_dir: str, flush_name: str) -> str:
    """Return the output folder for a flush, derived from the channel and day in its name."""
    _, channel, day, _ = flush_name.split("_")
    return f"{channel_folder(archive_dir, channel)}/file_day={day}/{flush_name}"


def read_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read one article per line from both channel folders. A missing folder is treated as empty.

    ``file_name`` identifies the flush that wrote the line, either a single file or a folder of part files.
    """

    def read_channel(channel: str) -> DataFrame:
        folder = channel_folder(archive_dir, channel)
        return _read_lines(
            spark, [folder] if files.exists(spark, folder) else []
        ).withColumn("channel", lit(channel))

    return union_all(map(read_channel, CHANNELS))


def import_archive_files(spark: SparkSession, archive_dir: str, data_dir: str) -> int:
    """Incrementally load new files into both archive tables in ``data_dir`` and return the number of files imported.

    Each import is published atomically as a table subfolder with a manifest of its source files, so reruns
    are idempotent and read only new files. ``seq`` is ordered by import, then by flush, and
    then by message send order, falling back to line order.
    """
    table_dirs = {
        channel_folder(archive_dir, channel): table_path(data_dir, f"{channel}_archive")
        for channel in CHANNELS
    }
    return sum(
        _import_new_files(spark, source_dir, table_dir)
        for source_dir, table_dir in table_dirs.items()
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    if paths:
        records = spark.read.schema(_LINE_SCHEMA).json(paths, recursiveFileLookup=True)
        lines = records.select("*", "_metadata.file_path", "_metadata.file_block_start")
    else:
        lines = empty_frame(
            spark, f"{_LINE_SCHEMA}, file_path string, file_block_start bigint"
        )
    flush_name = regexp_extract("file_path", r"/(news_[^/]*\.json(?=/)|[^/]*\z)", 1)
    return lines.withColumnRenamed("timestamp", "fetch_timestamp").withColumn(
        "file_name", flush_name
    )


def _import_new_files(spark: SparkSession, source_dir: str, table_dir: str) -> int:
    files.make_folder(spark, table_dir)
    imports = files.list_visible_names(spark, table_dir)
    if not all(name.startswith("import=") for name in imports):
        raise FileExistsError(
            f"{table_dir} holds rows that were not imported from an archive"
        )
    manifests = [
        json.loads(files.read_text(spark, f"{table_dir}/{name}/{_IMPORT_MANIFEST}"))
        for name in imports
    ]
    new_files = sorted(
        set(files.list_data_files(spark, source_dir)).difference(
            *(manifest["files"] for manifest in manifests)
        )
    )
    if not new_files:
        return 0

    first_seq = manifests[-1]["next_seq"] if manifests else 0
    lines = _read_lines(
        spark, [f"{source_dir}/{files.escape_glob(name)}" for name in new_files]
    )
    sort_keys = [
        "file_name",
        "msg_time",
        "msg_partition",
        "msg_offset",
        "file_path",
        "file_block_start",
        "line",
    ]
    ordered = materialize(
        lines.withColumn("line", monotonically_increasing_id())
    ).orderBy(*sort_keys)
    rows = ordered.select(
        (first_seq + monotonically_increasing_id()).alias("seq"),
        "file_name",
        *ARTICLE_COLUMNS,
    )
    with files.StagingFolder(spark, table_dir) as staging:
        rows.write.parquet(staging.path)
        next_seq = (
            spark.read.parquet(staging.path)
            .agg(coalesce(F.max("seq") + 1, lit(first_seq)))
            .first()[0]
        )
        files.write_text(
            spark,
            f"{staging.path}/{_IMPORT_MANIFEST}",
            json.dumps({"files": new_files, "next_seq": next_seq}),
        )
        staging.publish(f"{table_dir}/import={len(imports):010d}")
    return len(new_files)


def export_archive_files(
    articles: DataFrame, archive_dir: str, by_day: bool = False
) -> None:
    """Export articles to a new file archive, optionally partitioned by ``file_day``."""
    spark = articles.sparkSession
    line = to_json(
        struct(*(col(name).alias(json_name(name)) for name in ARTICLE_COLUMNS))
    )
    if by_day:
        lines = articles.select(
            "channel", file_day("file_name").alias("file_day"), line.alias("line")
        )
        # Rebalance so that small day partitions are written as one file each and large ones are split.
        writer = lines.hint("rebalance", "channel", "file_day").write.partitionBy(
            "channel", "file_day"
        )
    else:
        writer = articles.select("channel", line.alias("line")).write.partitionBy(
            "channel"
        )
    with files.StagingFolder(spark, archive_dir) as staging:
        writer.text(staging.path)
        for partition_dir in files.list_visible_names(spark, staging.path):
            staging.publish(
                channel_folder(archive_dir, partition_dir.removeprefix("channel=")),
                partition_dir,
            )
