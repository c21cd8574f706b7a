"""Approximate distinct article counts per source over any date range, using stored HyperLogLog sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from broadsheet.sources.articles import with_fetch_day, read_articles
from broadsheet.storage.scratch import scratch_folder
from broadsheet.storage.versioned import VersionedTable

# 2**13 buckets give a standard error of about 1.1% in at most 8 KB; small counts are nearly exact.
_HLL_LG_CONFIG_K = 13
_SCHEMA = "source string, day date, article_count bigint, sketch binary"


class UrlSketches:
    """A table of HyperLogLog URL sketches, one per source and UTC fetch day."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, ["day"])

    def store(self, articles: DataFrame) -> None:
        """Build sketches from complete days of ``articles`` and overwrite those day partitions."""
        valid_articles = with_fetch_day(
            articles.filter(col("source").isNotNull() & (col("url") != ""))
        )
        self._table.replace_partitions(
            valid_articles.groupBy("source", "day").agg(
                count("*").alias("article_count"),
                hll_sketch_agg("url", _HLL_LG_CONFIG_K).alias("sketch"),
            )
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Estimate the distinct ``urls`` per source from ``start_date`` to ``end_date``, inclusive."""
        daily_sketches = self._table.read().filter(
            col("day").between(start_date, end_date)
        )
        return daily_sketches.groupBy("source").agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("urls")
        )

    def rolling_weeks(self) -> DataFrame:
        """Return the article count and the daily and trailing 7-day distinct URL estimates per source and day."""
        week_window = (
            Window.partitionBy("source").orderBy(unix_date("day")).rangeBetween(-6, 0)
        )
        return self._table.read().select(
            "source",
            "day",
            "article_count",
            hll_sketch_estimate("sketch").alias("day_urls"),
            hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
                "week_urls"
            ),
        )


def approx_rolling_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily URL sketches and use them to estimate each source's distinct articles per day and rolling week."""
    sketches = UrlSketches(spark, scratch_folder(spark, "url-sketches"))
    sketches.store(read_articles(spark, data_dir))
    return sketches.rolling_weeks()
