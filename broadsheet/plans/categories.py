"""News category assignment, trends over time and rule evaluation."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
    weekday,
)

from broadsheet.functions.categories import (
    GENERAL,
    TITLE_RULES,
    URL_RULES,
    CategoryRules,
    categorise,
)
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter
from broadsheet.functions.times import NEWSROOM_ZONE, local_date, hour_of_day, parse_iso
from broadsheet.operators.ranking import first_per_key, top_k
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.sources.articles import (
    with_fetch_day,
    read_articles,
    explode_distinct_words,
)


def compare_rules(
    articles: DataFrame,
    title_rules: CategoryRules = TITLE_RULES,
    url_rules: CategoryRules = URL_RULES,
) -> DataFrame:
    """Count articles per headline and URL category pair, with each pair's ``share`` of its headline category."""
    counts = articles.groupBy(
        categorise("title", title_rules).alias("title_category"),
        categorise("url", url_rules).alias("url_category"),
    ).agg(F.count("*").alias("article_count"))
    share = col("article_count") / F.sum("article_count").over(
        Window.partitionBy("title_category")
    )
    return counts.withColumns(
        {"share": share, "agree": col("title_category") == col("url_category")}
    )


def suggest_keywords(
    articles: DataFrame,
    k: int = 20,
    min_articles: int = 3,
    min_purity: Fraction = Fraction(4, 5),
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Return the top ``k`` candidate keywords per category from articles categorised by URL but not by headline.

    ``purity`` is the fraction of those articles containing the word that belong to the category.
    """
    is_general = col("category") == GENERAL
    unmatched_by_title = with_column_evaluated_once(
        articles, "category", categorise("title", TITLE_RULES)
    ).filter(is_general)
    matched_by_url = with_column_evaluated_once(
        unmatched_by_title, "category", categorise("url", URL_RULES)
    ).filter(~is_general)
    count = col("article_count")
    total_count = col("anywhere")
    candidates = (
        explode_distinct_words(matched_by_url, word_filter)
        .groupBy("category", "word")
        .agg(F.count("*").alias("article_count"))
        .withColumn("anywhere", F.sum(count).over(Window.partitionBy("word")))
        .filter(
            (count >= min_articles)
            & (count * min_purity.denominator >= total_count * min_purity.numerator)
        )
    )
    top_words = top_k(candidates, ["category"], [count.desc(), "word"], k, "word_rank")
    return top_words.select(
        "category", "word_rank", "word", count, (count / total_count).alias("purity")
    )


def category_mix(articles: DataFrame, rules: CategoryRules = TITLE_RULES) -> DataFrame:
    """Count first-seen URLs per UTC day and category, with their daily share and day-over-day change."""
    fetches = with_fetch_day(articles.filter(col("url") != "")).select(
        "url",
        "fetched_ts",
        "channel",
        "seq",
        "day",
        categorise("title", rules).alias("category"),
    )
    first_fetches = first_per_key(fetches, ["url"], ["fetched_ts", "channel", "seq"])
    counts = first_fetches.groupBy("day", "category").agg(
        F.count("*").alias("url_count")
    )
    count = col("url_count")
    previous_day_window = (
        Window.partitionBy("category").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    return counts.select(
        "*",
        (count / F.sum(count).over(Window.partitionBy("day"))).alias("share"),
        (count - coalesce(F.sum(count).over(previous_day_window), lit(0))).alias(
            "count_change"
        ),
    )


def build_weekly_heatmap(
    articles: DataFrame, zone: str = NEWSROOM_ZONE, rules: CategoryRules = TITLE_RULES
) -> DataFrame:
    """Count articles per category for each of the 168 hours of the week in ``zone``. Monday is weekday 1.

    Falls back to the fetch time if the publication time cannot be parsed.
    """
    event_time = coalesce(
        parse_iso(col("published_at")), parse_iso(col("fetch_timestamp"))
    )
    timestamped = with_column_evaluated_once(articles, "moment", event_time).filter(
        col("moment").isNotNull()
    )
    hour_of_week = weekday(local_date("moment", zone)) * 24 + hour_of_day(
        "moment", zone
    )
    histograms = (
        timestamped.groupBy(
            categorise("title", rules).alias("category"), hour_of_week.alias("cell")
        )
        .count()
        .groupBy("category")
        .agg(
            map_from_entries(collect_list(struct("cell", "count"))).alias("cells"),
            F.sum("count").alias("all"),
        )
    )
    count = coalesce(try_element_at("cells", "cell"), lit(0))
    return histograms.withColumn(
        "cell", explode(sequence(lit(0), lit(7 * 24 - 1)))
    ).select(
        "category",
        (col("cell") / 24 + 1).cast("int").alias("weekday"),
        (col("cell") % 24).alias("hour"),
        count.alias("article_count"),
        (count / col("all")).alias("share"),
    )


def title_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each archived article by the keywords in its headline."""
    category = categorise("title", TITLE_RULES).alias("category")
    return read_articles(spark, data_dir).select("channel", "seq", category)


def url_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each archived article by the site section in its URL."""
    category = categorise("url", URL_RULES).alias("category")
    return read_articles(spark, data_dir).select("channel", "seq", category)


def category_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the headline rules and the URL rules disagree."""
    return compare_rules(read_articles(spark, data_dir))


def category_keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keywords missing from the headline rules."""
    return suggest_keywords(read_articles(spark, data_dir))


def daily_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's daily share of new articles."""
    return category_mix(read_articles(spark, data_dir))


def publication_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of each category's publication times by local weekday and hour."""
    return build_weekly_heatmap(read_articles(spark, data_dir))
