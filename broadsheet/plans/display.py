"""Queries for the dashboard's news panel: the latest articles, formatted as cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, desc, lit, substring

from broadsheet.functions.text import first_non_empty
from broadsheet.functions.times import format_time_of_day, parse_iso
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import union_all
from broadsheet.schemas import CHANNELS
from broadsheet.sources.articles import read_articles
from broadsheet.sources.snapshots import SNAPSHOT_SIZE, explode_snapshots
from broadsheet.sources.tables import read_table

TRENDING_WORDS = 15
RECENT_ARTICLES = 20
TEASER_LENGTH = 200

# Default display values for missing card fields.
FALLBACKS = {"title": "No title", "source": "Unknown", "url": "#"}
NO_TEASER = "No summary"
NOT_AVAILABLE = "N/A"


def get_latest_arrivals(articles: DataFrame, size: int = SNAPSHOT_SIZE) -> DataFrame:
    """Return the last ``size`` articles ingested per channel, matching the contents of a live snapshot."""
    return union_all(
        articles.filter(col("channel") == channel).orderBy(desc("seq")).limit(size)
        for channel in CHANNELS
    )


def get_most_recent_articles(
    articles: DataFrame, arrival: str, k: int = RECENT_ARTICLES
) -> DataFrame:
    """Return the top ``k`` articles by descending ``fetch_timestamp``, with their rank in ``pos``.

    Timestamps are compared as strings, nulls last. Ties are broken by channel (API first), then the ``arrival`` column.
    """
    return top_k(
        articles,
        [],
        [coalesce("fetch_timestamp", lit("")).desc(), "channel", arrival],
        k,
        "pos",
    )


def format_cards(articles: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Format articles with defaults for missing fields, a truncated teaser and the time of day in ``time_zone``."""
    teaser = first_non_empty(col("summary"), col("description"), default=NO_TEASER)
    cards = articles.select(
        "channel",
        "seq",
        *(
            first_non_empty(col(name), default=fallback).alias(name)
            for name, fallback in FALLBACKS.items()
        ),
        concat(substring(teaser, 1, TEASER_LENGTH), lit("...")).alias("teaser"),
        first_non_empty(col("published_at"), col("fetch_timestamp"), default="").alias(
            "time_text"
        ),
    ).withColumn("instant", parse_iso(col("time_text")))
    display_time = coalesce(
        format_time_of_day("instant", ".", time_zone),
        first_non_empty(col("time_text"), default=NOT_AVAILABLE),
    )
    return cards.withColumn("clock", display_time).drop("instant")


def recent_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's 20 most recent articles from the archive instead of the snapshots."""
    columns = [
        "channel",
        "seq",
        "title",
        "url",
        "source",
        "published_at",
        "fetch_timestamp",
    ]
    latest_arrivals = get_latest_arrivals(
        read_articles(spark, data_dir).select(*columns)
    )
    return get_most_recent_articles(latest_arrivals, arrival="seq").select(
        "pos", *columns
    )


def news_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every archived article for display."""
    return format_cards(read_articles(spark, data_dir))


def snapshot_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles in all saved snapshot files, supporting both JSON schemas."""
    columns = "title description summary url source published_at fetch_timestamp consumer_timestamp".split()
    articles = explode_snapshots(read_table(spark, data_dir, "snapshot_files"), columns)
    return articles.select("snapshot_id", "pos", "channel", "written_at", *columns)
