"""Deduplication, headline history and URL variant detection for articles, which are keyed by URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit

from broadsheet.functions.aggregates import first_by
from broadsheet.functions.urls import base_url, is_web_url
from broadsheet.operators.ordered import OrderedGroups, latest, total
from broadsheet.operators.ranking import first_per_key
from broadsheet.schemas import API, CHANNELS
from broadsheet.sources.articles import with_fetch_day, read_articles


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Keep the article with the lowest ``seq`` per channel and URL, with the original row count in ``copies``.

    As at ingestion, a missing URL is treated as '' in the API channel, and RSS articles without a URL are dropped.
    """
    url = coalesce("url", lit("")).alias("url")
    normalized = articles.select(
        "channel", url, "seq", "title", "source", "published_at", "fetch_timestamp"
    )
    valid_articles = normalized.filter((col("channel") == API) | (col("url") != ""))
    return first_per_key(
        valid_articles, ["channel", "url"], ["seq"], count("*").alias("copies")
    )


def build_headline_history(articles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of headline versions and their validity intervals per channel and URL.

    Reverting to an earlier headline creates a new version. The current version has a null ``valid_to``.
    """
    keys = ["channel", "url"]
    valid_articles = articles.filter((col("url") != "") & (col("title") != ""))
    url_groups = OrderedGroups(valid_articles, keys)
    row_count = total(lit(1))

    observations = url_groups.scan(
        with_fetch_day(valid_articles).select(*keys, "seq", "title", "fetched_ts"),
        ["fetched_ts", "seq"],
        before={"old_title": latest(col("title")), "place": row_count},
        overall={"sighting_count": row_count},
    )
    changes = observations.filter(~col("title").eqNullSafe(col("old_title")))
    versions = url_groups.scan(
        changes,
        [-col("place")],
        before={
            "valid_to": latest(col("fetched_ts")),
            "next_place": latest(col("place")),
            "later": row_count,
        },
        overall={"version_count": row_count},
    )
    return versions.select(
        *keys,
        (col("version_count") - col("later")).cast("int").alias("version_no"),
        "title",
        col("fetched_ts").alias("valid_from"),
        "valid_to",
        (coalesce("next_place", "sighting_count") - col("place")).alias("sightings"),
    )


def group_url_variants(articles: DataFrame) -> DataFrame:
    """Return the base URLs that have two or more variants, along with the shortest variant of each."""
    variants = (
        articles.filter(is_web_url(col("url")))
        .groupBy("url")
        .agg(
            *(
                count_if(col("channel") == channel).alias(channel)
                for channel in CHANNELS
            )
        )
    )
    groups = variants.groupBy(base_url(col("url")).alias("base_url")).agg(
        count("*").alias("variant_count"),
        sum(F.sum(channel) for channel in CHANNELS).alias("article_count"),
        sum((F.sum(channel) > 0).cast("int") for channel in CHANNELS).alias(
            "channel_count"
        ),
        first_by("url", length("url")).alias("shortest_url"),
    )
    return groups.filter(col("variant_count") > 1)


def first_arrival_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping the first occurrence of each article."""
    return deduplicate_articles(read_articles(spark, data_dir))


def headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edit history of every archived headline."""
    return build_headline_history(read_articles(spark, data_dir))


def url_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that URL deduplication misses because they use different variants of the same URL."""
    return group_url_variants(read_articles(spark, data_dir))
