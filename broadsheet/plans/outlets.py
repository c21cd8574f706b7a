"""Publisher metrics: article volume, topics and channel coverage.

A *source* is the name reported by an API provider or feed; an *outlet* is the host of the article's URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    least,
    lit,
    sqrt,
    struct,
    trim,
    unix_date,
    weekday,
    when,
)

from broadsheet.functions.aggregates import first_by
from broadsheet.functions.numbers import fraction_sort_key
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter
from broadsheet.functions.times import MICROS_PER_SECOND, micros_between
from broadsheet.operators.cooccurrence import profile_dot_products
from broadsheet.operators.ranking import top_k
from broadsheet.schemas import API, CHANNELS, RSS
from broadsheet.sources.articles import (
    with_fetch_day,
    read_articles,
    with_outlet,
    explode_words,
)
from broadsheet.sources.responses import UNKNOWN_SOURCE
from broadsheet.storage.scratch import materialize


def rank_sources_weekly(articles: DataFrame) -> DataFrame:
    """Compute article count, share, rank (equal for ties) and previous week's rank per UTC week and source."""
    week_start = date_sub("day", weekday("day")).alias("week_start")
    articles_with_source = with_fetch_day(articles.filter(col("source").isNotNull()))
    counts = materialize(
        articles_with_source.groupBy(week_start, "source").agg(
            F.count("*").alias("article_count")
        )
    )

    # Sources with equal counts share a rank, so only the distinct counts of a week need sorting.
    week_window = Window.partitionBy("week_start")
    higher_counts_window = week_window.orderBy(desc("article_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    distinct_counts = counts.groupBy("week_start", "article_count").agg(
        F.count("*").alias("sources")
    )
    distinct_counts = distinct_counts.select(
        "week_start",
        "article_count",
        (
            col("article_count")
            / F.sum(col("article_count") * col("sources")).over(week_window)
        ).alias("share"),
        (coalesce(F.sum("sources").over(higher_counts_window), lit(0)) + 1)
        .cast("int")
        .alias("source_rank"),
    )
    prev_week_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return counts.join(distinct_counts, ["week_start", "article_count"]).select(
        *counts.columns,
        "share",
        "source_rank",
        F.max("source_rank").over(prev_week_window).alias("previous_rank"),
    )


def resolve_sources(articles: DataFrame) -> DataFrame:
    """Map each source name to its most frequent outlet and that outlet's canonical source name.

    ``purity`` is the outlet's share of the source's articles. ``canonical_source`` is null for blank names,
    ``Unknown`` and sources with a purity of 0.5 or less, such as aggregators.
    The canonical name is the outlet's most frequent one, preferring names from API providers because,
    unlike feed names, they do not include a section.
    """
    source_outlet_counts = (
        with_outlet(articles.filter(col("source").isNotNull()))
        .groupBy("source", "outlet")
        .agg(
            F.count("*").alias("articles"),
            count_if(col("channel") == API).alias("from_services"),
        )
    )
    sources = source_outlet_counts.groupBy("source").agg(
        first_by("outlet", -col("articles")).alias("outlet"),
        F.sum("articles").alias("article_count"),
        (F.max("articles") / F.sum("articles")).alias("purity"),
        F.sum("from_services").alias("from_services"),
    )
    is_outlet_alias = (col("purity") > 0.5) & ~trim("source").isin("", UNKNOWN_SOURCE)
    sort_key = when(
        is_outlet_alias, struct(-col("from_services"), -col("article_count"), "source")
    )
    canonical = when(
        is_outlet_alias, F.min(sort_key).over(Window.partitionBy("outlet"))["source"]
    )
    return sources.withColumn("canonical_source", canonical).drop("from_services")


def count_words_by_outlet(
    articles: DataFrame, word_filter: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Compute ``word_count`` per outlet and headline word, materialized for reuse."""
    words = explode_words(with_outlet(articles), word_filter)
    return materialize(
        words.groupBy("outlet", "word").agg(F.count("*").alias("word_count"))
    )


def find_signature_words(
    word_counts: DataFrame, k: int = 10, min_count: int = 3
) -> DataFrame:
    """Return each outlet's top ``k`` words by ``lift``: the word's share in the outlet divided by its global share."""
    count = col("word_count")
    global_count = col("everywhere")
    candidates = word_counts.withColumn(
        "everywhere", F.sum(count).over(Window.partitionBy("word"))
    )
    # Within one outlet, lift is proportional to the outlet's share of the word's occurrences.
    order_by = [fraction_sort_key(count, global_count).desc(), count.desc(), "word"]
    top_words = top_k(
        candidates.filter(count >= min_count), ["outlet"], order_by, k, "word_rank"
    )
    outlet_totals = word_counts.groupBy("outlet").agg(
        F.sum(count).alias("outlet_words")
    )
    lift = (count / col("outlet_words")) / (
        global_count / word_counts.agg(F.sum(count)).scalar()
    )
    return top_words.join(outlet_totals, "outlet").select(
        "outlet", "word_rank", "word", count, lift.alias("lift")
    )


def compute_outlet_similarity(word_counts: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` of the full word count vectors for each pair of outlets sharing a word."""
    pairs = profile_dot_products(word_counts.toDF("owner", "feature", "weight"))
    norms = word_counts.groupBy("outlet").agg(sqrt(F.sum(F.pow("word_count", 2))))
    for side in ("a", "b"):
        outlet_col = f"outlet_{side}"
        pairs = pairs.withColumnRenamed(f"owner_{side}", outlet_col).join(
            norms.toDF(outlet_col, f"length_{side}"), outlet_col
        )
    cosine = least(col("dot") / (col("length_a") * col("length_b")), lit(1.0))
    return pairs.select(
        "outlet_a",
        "outlet_b",
        col("shared").alias("shared_words"),
        cosine.alias("similarity"),
    )


def compare_channels(articles: DataFrame) -> DataFrame:
    """Count each outlet's URLs by delivery channel and measure the lead time of RSS over the API."""
    first_fetch_times = (
        with_fetch_day(articles)
        .groupBy("url")
        .agg(
            *(
                F.min(when(col("channel") == channel, col("fetched_ts"))).alias(channel)
                for channel in CHANNELS
            )
        )
    )
    rss_lead_micros = micros_between(RSS, API)
    return (
        with_outlet(first_fetch_times)
        .groupBy("outlet")
        .agg(
            count_if(col(RSS).isNull()).alias("api_only"),
            count_if(col(API).isNull()).alias("rss_only"),
            F.count(rss_lead_micros).alias("in_both"),
            count_if(rss_lead_micros > 0).alias("rss_first"),
            (avg(rss_lead_micros) / MICROS_PER_SECOND).alias("mean_lead_seconds"),
        )
    )


def weekly_source_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by weekly article count, alongside their rank in the previous week."""
    return rank_sources_weekly(read_articles(spark, data_dir))


def source_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve source aliases so that an outlet's share is not split across name variants and feeds."""
    return resolve_sources(read_articles(spark, data_dir))


def outlet_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words most overrepresented in each outlet's headlines relative to all outlets."""
    return find_signature_words(count_words_by_outlet(read_articles(spark, data_dir)))


def outlet_agenda_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic similarity between outlets based on their headline words."""
    return compute_outlet_similarity(
        count_words_by_outlet(read_articles(spark, data_dir))
    )


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the two channels overlap and which is faster for each outlet."""
    return compare_channels(read_articles(spark, data_dir))
