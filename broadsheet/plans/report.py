"""The trend report: top headline words, share by source and volume by hour."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from broadsheet.functions.numbers import percent
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter, pieces
from broadsheet.functions.times import hour_label, hour_of_day, parse_iso
from broadsheet.operators.ordered import with_running_aggregates, total
from broadsheet.operators.ranking import top_k
from broadsheet.schemas import CHANNELS
from broadsheet.sources.articles import with_fetch_day, read_articles, explode_words
from broadsheet.storage.scratch import materialize

TOP_WORDS = 20
ALL_CHANNELS = "all"
WORD, SOURCE, HOUR = "word", "source", "hour"


def count_records(articles: DataFrame) -> DataFrame:
    """Count total articles and those with a title, a source or a valid timestamp, per channel and for ``all``."""
    conditions = {
        "record_count": lit(True),
        "with_title": col("title").isNotNull(),
        "with_source": col("source").isNotNull(),
        "with_any_time": coalesce("fetch_timestamp", "published_at").isNotNull(),
        "with_valid_time": parse_iso(col("fetch_timestamp")).isNotNull(),
    }
    counts = articles.groupBy("channel").agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    with_total = counts.withColumn(
        "channel", explode(array("channel", lit(ALL_CHANNELS)))
    )
    expected_channels = articles.sparkSession.tvf.explode(
        lit([*CHANNELS, ALL_CHANNELS])
    ).toDF("channel")
    return (
        with_total.unionByName(expected_channels, allowMissingColumns=True)
        .groupBy("channel")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in conditions))
    )


def tokenize_titles(
    articles: DataFrame, word_filter: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Return one row per headline word; ``pos`` is the 1-based token position before filtering."""
    tokens = articles.select(
        "channel", "seq", posexplode(pieces("title")).alias("pos", "word")
    )
    return tokens.filter(word_filter.accepts(col("word"))).withColumn(
        "pos", col("pos") + 1
    )


def rank_words(
    articles: DataFrame, k: int = TOP_WORDS, word_filter: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Return the ``k`` most frequent headline words, with each count also as a percentage of the highest."""
    counts = (
        explode_words(articles, word_filter)
        .groupBy("word")
        .agg(F.count("*").alias("word_count"))
    )
    max_count = F.max("word_count").over(Window.partitionBy())
    return top_k(counts, [], [desc("word_count"), "word"], k, "word_rank").select(
        "word",
        "word_rank",
        "word_count",
        (100 * col("word_count") / max_count).alias("relative_pct"),
    )


def compute_source_shares(articles: DataFrame) -> DataFrame:
    """Compute each source's rank, article count and percentage of all articles with a non-null source."""
    articles_with_source = articles.filter(col("source").isNotNull())
    counts = materialize(
        articles_with_source.groupBy("source").agg(F.count("*").alias("article_count"))
    )
    count = col("article_count")
    ranked = with_running_aggregates(
        counts,
        [],
        [-count, "source"],
        {"ahead": total(lit(1))},
        {"everything": total(count)},
    )
    return ranked.select(
        "source",
        (col("ahead") + 1).cast("int").alias("source_rank"),
        "article_count",
        percent(count, col("everything")).alias("pct"),
    )


def count_by_hour(
    articles: DataFrame, time_column: str = "fetch_timestamp", time_zone: str = "UTC"
) -> DataFrame:
    """Count articles by hour of day of ``time_column`` in ``time_zone``, across all days. Empty hours are omitted."""
    timestamps = with_fetch_day(
        articles.select(col(time_column).alias("fetch_timestamp"))
    )
    counts = timestamps.groupBy(hour_of_day("fetched_ts", time_zone).alias("hour")).agg(
        F.count("*").alias("article_count")
    )
    labelled = counts.select(
        "hour", hour_label(col("hour")).alias("hour_label"), "article_count"
    )
    return labelled.coalesce(1).sortWithinPartitions("hour")


def extract_report_items(
    articles: DataFrame,
    passthrough_cols: Sequence[str] = (),
    more_kinds: Mapping[str, Column] | None = None,
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Unpivot articles into ``kind`` and ``label`` rows so that the report needs only one scan and one shuffle.

    Each article yields rows for its source, its UTC fetch hour, each word of its title and any ``more_kinds``.
    """
    hour = hour_of_day(parse_iso(col("fetch_timestamp"))).cast("string")
    scalar_kinds = {SOURCE: col("source"), HOUR: hour, **(more_kinds or {})}
    labels = concat(array(*scalar_kinds.values()), pieces(coalesce("title", lit(""))))
    items = articles.select(*passthrough_cols, posexplode(labels).alias("pos", "label"))
    label = col("label")
    is_valid = when(col("pos") < len(scalar_kinds), label.isNotNull()).otherwise(
        word_filter.accepts(label)
    )
    kind = coalesce(get(lit(list(scalar_kinds)), "pos"), lit(WORD))
    return items.filter(is_valid).select(*passthrough_cols, kind.alias("kind"), "label")


def count_report_items(items: DataFrame) -> DataFrame:
    """Compute ``item_count`` for each distinct row returned by ``extract_report_items``."""
    return items.groupBy(*items.columns).agg(F.count("*").alias("item_count"))


def select_report_counts(counts: DataFrame, top_words: int = TOP_WORDS) -> DataFrame:
    """Filter the output of ``count_report_items`` to the most frequent words and all rows of the other kinds."""
    # Words are ranked in one group and every other row gets its own group, so one top-k pass handles all kinds.
    grouped = counts.withColumn("rivals", when(col("kind") != WORD, col("label")))
    ranked = top_k(
        grouped, ["kind", "rivals"], [desc("item_count"), "label"], top_words, "place"
    )
    return ranked.select("kind", "label", "item_count")


def archive_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived records per channel and combined, and how many of them each analysis can use."""
    return count_records(read_articles(spark, data_dir))


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words of every archived headline with their positions."""
    return tokenize_titles(read_articles(spark, data_dir))


def top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most frequent headline words in the archive."""
    return rank_words(read_articles(spark, data_dir))


def source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by their share of archived articles."""
    return compute_source_shares(read_articles(spark, data_dir))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by the UTC hour of day in which they were fetched."""
    return count_by_hour(read_articles(spark, data_dir))
