"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results need a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    inline,
    percentile_approx,
    spark_partition_id,
)

from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter
from broadsheet.functions.times import MICROS_PER_SECOND, micros_between, parse_iso
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.sources.articles import read_articles, teaser, explode_words

_MERGE_FAN_IN = 256


def estimate_frequent_words(
    articles: DataFrame,
    min_share: float = 0.001,
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Find each channel's heavy hitters: words making up at least ``min_share`` of its headline and teaser words.

    Every such word is reported, and none below ``min_share / 2``. The count error is under ``min_share / 4`` of
    the total. Each task keeps one frequent-items sketch per channel, and sketches are merged in two levels.
    """
    # A sketch that tracks m items has an error of less than 3.5 / m of the total count.
    max_items_tracked = math.ceil(3.5 / (min_share / 4))
    max_candidates = math.ceil(2 / min_share)
    texts = articles.select(
        "channel",
        (spark_partition_id() / _MERGE_FAN_IN).cast("int").alias("task_group"),
        concat_ws(" ", "title", teaser()).alias("text"),
    )
    sketches = (
        explode_words(texts, word_filter, "text")
        .groupBy("channel", "task_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
            count("*").alias("words"),
        )
        .groupBy("channel")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("words").alias("total_words"),
        )
    )
    estimates = sketches.select(
        "channel",
        inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
        "total_words",
    )
    frequent_words = estimates.filter(
        col("count") >= 0.75 * min_share * col("total_words")
    )
    return frequent_words.toDF("channel", "word", "estimated_count", "total_words")


def estimate_pickup_delay(articles: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of publication-to-fetch delay per channel and source, within ``rank_error``."""
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    delay = micros_between(
        parse_iso(col("published_at")), parse_iso(col("fetch_timestamp"))
    )
    delays = with_column_evaluated_once(
        articles.filter(col("source").isNotNull()), "delay", delay / MICROS_PER_SECOND
    )
    estimates = percentile_approx(
        "delay", list(percentiles.values()), math.ceil(1 / rank_error)
    )
    return (
        delays.filter(col("delay").isNotNull())
        .groupBy("channel", "source")
        .agg(
            count("*").alias("article_count"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's frequent words in headlines and teasers without keeping a count for every word."""
    return estimate_frequent_words(read_articles(spark, data_dir))


def approx_pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay from publication to fetch for each source."""
    return estimate_pickup_delay(read_articles(spark, data_dir))
