"""Data quality checks for the archive: missing fields, ingestion latency and volume anomalies."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    when,
)

from broadsheet.functions.numbers import ceil_div
from broadsheet.functions.text import is_non_empty
from broadsheet.functions.times import (
    MICROS_PER_SECOND,
    epoch_hour,
    hour_start,
    to_micros,
    micros_between,
    parse_iso,
)
from broadsheet.operators.ordered import order_statistics
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.sources.articles import with_fetch_day, read_articles, teaser

# An article should reach the archiver within five minutes of being fetched.
LATENCY_TARGET = timedelta(minutes=5)


def count_missing_fields(articles: DataFrame) -> DataFrame:
    """Count articles with a missing title, URL or teaser, or invalid timestamps, per channel and source."""
    parsed = articles.withColumns(
        {
            "published_ts": parse_iso(col("published_at")),
            "fetched_ts": parse_iso(col("fetch_timestamp")),
        }
    )
    checks = {
        "no_title": ~is_non_empty("title"),
        "no_url": ~is_non_empty("url"),
        "no_teaser": ~is_non_empty(teaser()),
        "bad_published": col("published_ts").isNull(),
        "bad_fetched": col("fetched_ts").isNull(),
        "published_after_fetch": col("published_ts") > col("fetched_ts"),
    }
    return parsed.groupBy("channel", coalesce("source", lit("")).alias("source")).agg(
        F.count("*").alias("article_count"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )


def measure_latency(
    articles: DataFrame, target: timedelta = LATENCY_TARGET
) -> DataFrame:
    """Compute exact percentiles of fetch-to-archiver latency per channel and UTC fetch day.

    ``over_target`` counts articles with a latency greater than or equal to ``target``.
    """
    delay = micros_between("fetched_ts", parse_iso(col("consumer_timestamp")))
    delays = with_column_evaluated_once(
        with_fetch_day(articles), "delay", delay
    ).filter(col("delay").isNotNull())
    percentiles = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    positions = {
        name: lambda row_count, p=p: ceil_div(row_count * p, 100)
        for name, p in percentiles.items()
    }
    count_conditions = {"over_target": col("delay") >= to_micros(target)}
    return order_statistics(
        delays, ["channel", "day"], "delay", positions, count_conditions
    ).select(
        "channel",
        "day",
        col("row_count").alias("article_count"),
        *((col(name) / MICROS_PER_SECOND).alias(name) for name in percentiles),
        "over_target",
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)) / 2


def flag_volume_anomalies(
    articles: DataFrame, history_days: int = 14, threshold: float = 4.0
) -> DataFrame:
    """Score each channel's hourly count against the same hour on the previous ``history_days`` days.

    ``usual_count`` is the historical median and ``spread`` the median absolute deviation, so earlier spikes do
    not mask later ones. Hours without articles count as 0, which lets an outage be flagged as a ``drop``.
    """
    hour = col("hour")
    hourly_counts = (
        with_fetch_day(articles)
        .groupBy("channel", epoch_hour("fetched_ts").alias("busy_hour"))
        .count()
    )
    next_active_hour = lead("busy_hour").over(
        Window.partitionBy("channel").orderBy("busy_hour")
    )
    # Fill gaps in chunks so that an outlier timestamp centuries away does not create a huge array.
    chunk_size = 10_000
    filled_counts = (
        hourly_counts.withColumn("until", coalesce(next_active_hour - 1, "busy_hour"))
        .withColumn("hour", explode(sequence("busy_hour", "until", lit(chunk_size))))
        .withColumn(
            "hour", explode(sequence(hour, least("until", hour + chunk_size - 1)))
        )
        .withColumn(
            "article_count", when(hour == col("busy_hour"), col("count")).otherwise(0)
        )
    )
    history_window = (
        Window.partitionBy("channel", pmod(hour, lit(24)))
        .orderBy(hour)
        .rowsBetween(-history_days, -1)
    )
    deviations = transform("history", lambda count: F.abs(count - col("usual_count")))
    score = col("score")
    return (
        filled_counts.withColumn(
            "history", collect_list("article_count").over(history_window)
        )
        .filter(F.size("history") == history_days)
        .withColumn("usual_count", _median(col("history"), history_days))
        .withColumn("spread", _median(deviations, history_days))
        .withColumn(
            "score",
            (col("article_count") - col("usual_count")) / greatest("spread", lit(1.0)),
        )
        .withColumn(
            "flag",
            when(score >= threshold, "spike")
            .when(score <= -threshold, "drop")
            .otherwise("normal"),
        )
        .withColumn("hour_start", hour_start(hour))
        .select(
            "channel",
            "hour_start",
            "article_count",
            "usual_count",
            "spread",
            "score",
            "flag",
        )
    )


def source_field_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources deliver incomplete articles."""
    return count_missing_fields(read_articles(spark, data_dir))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check fetch-to-archiver latency against the five-minute target."""
    return measure_latency(read_articles(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a channel's article volume is unusually high or low."""
    return flag_volume_anomalies(read_articles(spark, data_dir))
