"""Canonical table of typed, categorised articles from both channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from broadsheet.functions.categories import TITLE_RULES, CategoryRules, categorise
from broadsheet.functions.times import local_date, parse_iso
from broadsheet.sources.articles import read_articles
from broadsheet.storage.scratch import scratch_folder
from broadsheet.storage.versioned import VersionedTable

_SCHEMA = """
    channel string, seq bigint, provider string, url string, title string, description string,
    summary string, image string, source string, published_at string, published_ts timestamp,
    fetched_ts timestamp, consumer_ts timestamp, category string, fetch_day date
"""


def canonical_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the canonical table at ``path``, partitioned by ``channel`` and the nullable UTC ``fetch_day``."""
    return VersionedTable(spark, path, _SCHEMA, ["channel", "fetch_day"])


def write_canonical(
    articles: DataFrame, path: str, rules: CategoryRules = TITLE_RULES
) -> VersionedTable:
    """Overwrite the canonical table at ``path`` with ``articles``. Invalid timestamps become null."""
    typed_articles = articles.withColumns(
        {
            "provider": coalesce("api_source", "rss_source"),
            "published_ts": parse_iso(col("published_at")),
            "fetched_ts": parse_iso(col("fetch_timestamp")),
            "consumer_ts": parse_iso(col("consumer_timestamp")),
            "category": categorise("title", rules),
        }
    )
    table = canonical_table(articles.sparkSession, path)
    table.replace(typed_articles.withColumn("fetch_day", local_date("fetched_ts")))
    return table


def canonical_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both archives to one table with a unified schema and return its rows."""
    table = write_canonical(
        read_articles(spark, data_dir), scratch_folder(spark, "canonical")
    )
    return table.read().drop("fetch_day")
