"""Reader for the archived articles of both channels, and transformations shared by most analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, coalesce, col, explode, lit

from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter, pieces
from broadsheet.functions.times import local_date, parse_iso
from broadsheet.functions.urls import outlet_of
from broadsheet.operators.rows import union_all, with_column_evaluated_once
from broadsheet.schemas import ARTICLE_COLUMNS, CHANNELS
from broadsheet.sources.tables import read_table

ARTICLES_SCHEMA = "channel string, seq bigint, file_name string, " + ", ".join(
    f"{name} string" for name in ARTICLE_COLUMNS
)


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both archive tables, adding ``channel``. Columns specific to the other channel are null."""
    return union_all(
        read_table(spark, data_dir, f"{channel}_archive").withColumn(
            "channel", lit(channel)
        )
        for channel in CHANNELS
    )


def teaser() -> Column:
    """Return the article's ``summary`` (RSS), falling back to its ``description`` (API)."""
    return coalesce("summary", "description")


def with_fetch_day(articles: DataFrame) -> DataFrame:
    """Add ``fetched_ts`` and its UTC ``day``, dropping articles without a valid fetch timestamp."""
    parsed = with_column_evaluated_once(
        articles, "fetched_ts", parse_iso(col("fetch_timestamp"))
    )
    return parsed.filter(col("fetched_ts").isNotNull()).withColumn(
        "day", local_date("fetched_ts")
    )


def with_outlet(articles: DataFrame) -> DataFrame:
    """Add the ``outlet`` derived from the URL host, dropping articles whose URL has no host."""
    return with_column_evaluated_once(articles, "outlet", outlet_of("url")).filter(
        col("outlet") != ""
    )


def explode_words(
    articles: DataFrame,
    word_filter: WordFilter = TREND_WORD_FILTER,
    text_col: str = "title",
) -> DataFrame:
    """Explode ``text_col`` into one row per ``word`` occurrence accepted by ``word_filter``."""
    return articles.withColumn("word", explode(pieces(text_col))).filter(
        word_filter.accepts(col("word"))
    )


def explode_distinct_words(
    articles: DataFrame,
    word_filter: WordFilter = TREND_WORD_FILTER,
    text_col: str = "title",
) -> DataFrame:
    """Explode ``text_col`` into one row per article and distinct ``word`` accepted by ``word_filter``."""
    distinct_tokens = explode(array_distinct(pieces(text_col)))
    return articles.withColumn("word", distinct_tokens).filter(
        word_filter.accepts(col("word"))
    )
