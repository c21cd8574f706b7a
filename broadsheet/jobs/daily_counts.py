"""Daily word, source and hour counts, updated incrementally from new archive files."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from broadsheet.functions.file_names import file_date
from broadsheet.operators.skew import lookup_join
from broadsheet.plans.report import (
    extract_report_items,
    select_report_counts,
    count_report_items,
)
from broadsheet.sources.articles import with_fetch_day, read_articles
from broadsheet.storage.scratch import materialize, scratch_folder
from broadsheet.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

_LOADED_FILE_MARKER = "loaded file"


class DailyCounts:
    """Trend report counts pre-aggregated by UTC fetch day, so reports do not need to scan the archive.

    The table also stores a marker row for each loaded file. Counts and markers are committed atomically,
    so no file is counted twice even if a run fails. A run rewrites only the affected day partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark,
            path,
            "day date, kind string, label string, item_count bigint",
            ["day"],
        )

    def load(self, articles: DataFrame) -> int:
        """Add the counts from files that have not been loaded yet, and return the number of new files."""
        loaded_files = self._table.read().filter(col("kind") == _LOADED_FILE_MARKER)
        input_files = articles.select("channel", "file_name").distinct()
        labelled_files = input_files.withColumn(
            "label", concat_ws("/", "channel", "file_name")
        )
        new_files = materialize(labelled_files.join(loaded_files, "label", "left_anti"))
        channel_stats = (
            new_files.groupBy("channel").agg(F.min("file_name"), F.count("*")).collect()
        )
        file_count = sum(count for _, _, count in channel_stats)
        log.info("loading %d new files", file_count)
        if not file_count:
            return 0

        # File names sort by flush time, so these predicates let the scan skip blocks that hold older files.
        predicates = [
            (col("channel") == channel) & (col("file_name") >= min_name)
            for channel, min_name, _ in channel_stats
        ]
        projected = articles.select(
            "channel", "file_name", "seq", "title", "source", "fetch_timestamp"
        )
        new_articles = lookup_join(
            projected.filter(reduce(or_, predicates)),
            new_files,
            ["channel", "file_name"],
            "left_semi",
        )
        file_markers = new_files.select(
            file_date("file_name").alias("day"),
            lit(_LOADED_FILE_MARKER).alias("kind"),
            "label",
            lit(1).alias("item_count"),
        )
        self._table.merge(
            materialize(
                count_report_items(
                    extract_report_items(with_fetch_day(new_articles), ["day"])
                ).unionByName(file_markers)
            ),
            _sum_counts,
        )
        return file_count

    def read(self) -> DataFrame:
        """Return the ``item_count`` for each ``day``, ``kind`` and ``label``."""
        return self._table.read().filter(col("kind") != _LOADED_FILE_MARKER)

    def report_counts(self) -> DataFrame:
        """Return the counts summed over all days, in the format that ``save_report`` expects."""
        return select_report_counts(_sum_counts(self.read().drop("day")))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("item_count").columns).agg(
        F.sum("item_count").alias("item_count")
    )


def incremental_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's completed days, incrementally load the remaining files, and return the stored counts."""
    articles = read_articles(spark, data_dir)
    counts = DailyCounts(spark, scratch_folder(spark, "daily-counts"))
    latest_day = articles.agg(F.max(file_date("file_name"))).first()[0]
    counts.load(articles.filter(file_date("file_name") < lit(latest_day)))
    counts.load(articles)
    return counts.read()
