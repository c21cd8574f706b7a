"""Parse raw responses from the news API providers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, when

from broadsheet.functions.json_text import (
    parse_json_object,
    nullify_object_like_strings,
)
from broadsheet.functions.text import first_non_empty
from broadsheet.operators.rows import with_column_evaluated_once

# Image URL field for each supported provider. This is the only difference between their schemas.
IMAGE_FIELDS = {"gnews": "image", "newsapi": "urlToImage"}
UNKNOWN_SOURCE = "Unknown"
ARTICLE_LIST_SCHEMA = "struct<articles: array<string>>"

_ARTICLE_SCHEMA = (
    "struct<title: string, description: string, url: string, link: string, image: string, "
    "urlToImage: string, publishedAt: string, source: struct<name: string>>"
)


def poll_failed() -> Column:
    """Return whether a poll timed out or received an HTTP error status."""
    return coalesce(col("http_status") >= 400, lit(True))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``problem`` error code (null if valid) and its ``articles`` as JSON strings."""
    is_known_provider = col("provider").isin(*IMAGE_FIELDS)
    body = when(is_known_provider & ~poll_failed(), col("body"))
    decoded = with_column_evaluated_once(
        responses, "_answer", parse_json_object(body, ARTICLE_LIST_SCHEMA)
    )
    error_code = (
        when(poll_failed(), "fetch_failed")
        .when(~is_known_provider, "unknown_provider")
        .when(col("_answer").isNull(), "malformed")
    )
    articles = nullify_object_like_strings(
        col("_answer.articles"),
        body,
        lambda text: parse_json_object(text, ARTICLE_LIST_SCHEMA)["articles"],
    )
    return decoded.withColumns({"problem": error_code, "articles": articles}).drop(
        "_answer"
    )


def explode_articles(decoded: DataFrame) -> DataFrame:
    """Explode ``decode_responses`` output into one normalised row per article, with its 1-based position ``pos``.

    Missing text defaults to '' and a missing source name to ``Unknown``. An empty ``url`` falls back to ``link``.
    """
    exploded = decoded.select(
        "response_id", "provider", "fetched_at", posexplode("articles")
    )
    parsed = with_column_evaluated_once(
        exploded, "article", parse_json_object(col("col"), _ARTICLE_SCHEMA)
    )
    article = col("article")
    image = coalesce(
        *(
            when(col("provider") == provider, article[field])
            for provider, field in IMAGE_FIELDS.items()
        )
    )
    return parsed.filter(article.isNotNull()).select(
        "response_id",
        (col("pos") + 1).alias("pos"),
        first_non_empty(article["url"], article["link"], default="").alias("url"),
        coalesce(article["title"], lit("")).alias("title"),
        coalesce(article["description"], lit("")).alias("description"),
        coalesce(image, lit("")).alias("image"),
        coalesce(article["source"]["name"], lit(UNKNOWN_SOURCE)).alias("source"),
        coalesce(article["publishedAt"], lit("")).alias("published_at"),
        "fetched_at",
        col("provider").alias("api_source"),
    )
