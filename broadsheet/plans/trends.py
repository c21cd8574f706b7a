"""Trend metrics for headline words: reach, growth, peak hours, bigrams and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    transform,
    unix_date,
    when,
)

from broadsheet.functions.aggregates import peak_hour
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter, pieces
from broadsheet.functions.times import NEWSROOM_ZONE, hour_of_day, parse_iso
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.plans.report import TOP_WORDS
from broadsheet.sources.articles import (
    with_fetch_day,
    read_articles,
    with_outlet,
    explode_distinct_words,
    explode_words,
)


def rank_by_reach(
    articles: DataFrame, k: int = TOP_WORDS, word_filter: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Return the top ``k`` words per UTC day, ranked by outlet count and then by distinct URL count."""
    mentions = explode_distinct_words(
        with_outlet(with_fetch_day(articles)), word_filter
    )
    # Each URL belongs to one outlet, so the per-outlet distinct counts sum to the overall distinct count.
    per_outlet = mentions.groupBy("day", "word", "outlet").agg(
        count_distinct("url").alias("urls")
    )
    reach = per_outlet.groupBy("day", "word").agg(
        count("*").alias("outlet_count"), F.sum("urls").alias("url_count")
    )
    top_words = top_k(
        reach,
        ["day"],
        [desc("outlet_count"), desc("url_count"), "word"],
        k,
        "word_rank",
    )
    return top_words.select("day", "word_rank", "word", "outlet_count", "url_count")


def rank_by_growth(
    articles: DataFrame,
    k: int = TOP_WORDS,
    lookback_days: int = 7,
    min_articles: int = 3,
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Return the top ``k`` words per UTC day by growth over their daily mean in the previous ``lookback_days``.

    ``growth`` uses add-one smoothing on daily counts so that it is finite for words with no history. Days whose
    lookback window starts before the first article's day are excluded.
    """
    dated_articles = with_fetch_day(articles)
    daily_counts = (
        explode_distinct_words(dated_articles, word_filter)
        .groupBy("day", "word")
        .agg(count("*").alias("article_count"))
    )
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    first_report_day = dated_articles.agg(
        date_add(F.min("day"), lookback_days)
    ).scalar()
    candidates = (
        daily_counts.withColumn(
            "prior_count",
            coalesce(F.sum("article_count").over(lookback_window), lit(0)),
        )
        .filter(
            (col("article_count") >= min_articles) & (col("day") >= first_report_day)
        )
        .withColumn(
            "growth",
            lookback_days
            * (col("article_count") + 1)
            / (col("prior_count") + lookback_days),
        )
    )
    top_words = top_k(candidates, ["day"], [desc("growth"), "word"], k, "word_rank")
    return top_words.select(
        "day", "word_rank", "word", "article_count", "prior_count", "growth"
    )


def find_peak_hours(
    articles: DataFrame,
    k: int = TOP_WORDS,
    time_zone: str = NEWSROOM_ZONE,
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Return the top ``k`` words by article count, each with its peak publication hour in ``time_zone``."""
    with_hour = with_column_evaluated_once(
        articles, "hour", hour_of_day(parse_iso(col("published_at")), time_zone)
    )
    hourly_counts = (
        explode_distinct_words(with_hour.filter(col("hour").isNotNull()), word_filter)
        .groupBy("word", "hour")
        .count()
    )
    word_stats = hourly_counts.groupBy("word").agg(
        F.sum("count").alias("article_count"),
        peak_hour("hour", "count").alias("peak_hour"),
        F.max("count").alias("peak_count"),
    )
    top_words = word_stats.orderBy(desc("article_count"), "word").limit(k)
    return top_words.withColumn("peak_share", col("peak_count") / col("article_count"))


def rank_phrases(
    articles: DataFrame, k: int = TOP_WORDS, word_filter: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Return the ``k`` most frequent headline bigrams (pairs of directly adjacent words) per UTC day."""
    masked_tokens = transform(
        pieces("title"), lambda token: when(word_filter.accepts(token), token)
    )
    exploded = with_column_evaluated_once(
        with_fetch_day(articles), "slots", masked_tokens
    ).select("day", "slots", posexplode("slots"))
    phrase = concat("col", lit(" "), get("slots", col("pos") + 1))
    counts = (
        with_column_evaluated_once(exploded, "phrase", phrase)
        .filter(col("phrase").isNotNull())
        .groupBy("day", "phrase")
        .agg(count("*").alias("phrase_count"))
    )
    top_phrases = top_k(
        counts, ["day"], [desc("phrase_count"), "phrase"], k, "phrase_rank"
    )
    return top_phrases.select("day", "phrase_rank", "phrase", "phrase_count")


def find_streaks(
    articles: DataFrame, k: int = TOP_WORDS, word_filter: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Return each word's streaks of consecutive UTC days in the daily top ``k`` by frequency."""
    daily_counts = (
        explode_words(with_fetch_day(articles), word_filter)
        .groupBy("day", "word")
        .count()
    )
    top_words = top_k(daily_counts, ["day"], [desc("count"), "word"], k, "rank")
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("word").orderBy("day")
    )
    return (
        top_words.withColumn("streak", streak_id)
        .groupBy("word", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.min("rank").alias("best_rank"),
            F.sum("count").alias("word_count"),
        )
        .drop("streak")
    )


def daily_hot_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words covered by the most outlets each day."""
    return rank_by_reach(read_articles(spark, data_dir))


def rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's fastest-growing words relative to the previous week."""
    return rank_by_growth(read_articles(spark, data_dir))


def hot_word_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak local publication hour for each of the most frequent words."""
    return find_peak_hours(read_articles(spark, data_dir))


def top_title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most frequent bigrams, which are often names of people and events."""
    return rank_phrases(read_articles(spark, data_dir))


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long words stay in the daily top 20."""
    return find_streaks(read_articles(spark, data_dir))
