"""Backfill the report's top words as of the end of each historical day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, explode, lead, lit

from broadsheet.functions.file_names import file_date
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.plans.report import TOP_WORDS
from broadsheet.sources.articles import read_articles, explode_words
from broadsheet.storage.scratch import scratch_folder
from broadsheet.storage.versioned import VersionedTable

_SCHEMA = "report_day date, word_rank int, word string, word_count bigint"


def cumulative_top_words(
    articles: DataFrame, k: int = TOP_WORDS, word_filter: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Return the top ``k`` words by cumulative count for each day on which files were flushed.

    Cumulative counts never decrease, so a word in any day's top ``k`` was also in the top ``k`` of the words seen
    on the day it last occurred. Only those ``k`` candidates per day are carried forward, not the whole vocabulary.
    """
    dated_articles = with_column_evaluated_once(
        articles, "day", file_date("file_name")
    ).filter(col("day").isNotNull())
    word_window = Window.partitionBy("word").orderBy("day")
    running_totals = (
        explode_words(dated_articles, word_filter)
        .groupBy("word", "day")
        .count()
        .withColumns(
            {
                "word_count": F.sum("count").over(word_window),
                "next_day": lead("day").over(word_window),
            }
        )
    )
    order_by = [desc("word_count"), "word"]
    candidates = top_k(running_totals, ["day"], order_by, k, "place").withColumn(
        "days", dated_articles.agg(collect_set("day")).scalar()
    )
    effective_days = F.filter(
        "days",
        lambda day: (day >= col("day")) & coalesce(day < col("next_day"), lit(True)),
    )
    forward_filled = candidates.select(
        explode(effective_days).alias("report_day"), "word", "word_count"
    )
    return top_k(forward_filled, ["report_day"], order_by, k, "word_rank")


def backfill_history(articles: DataFrame, path: str) -> VersionedTable:
    """Write ``cumulative_top_words`` partitioned by day, overwriting matching partitions and keeping the rest."""
    table = VersionedTable(articles.sparkSession, path, _SCHEMA, ["report_day"])
    table.replace_partitions(cumulative_top_words(articles))
    return table


def report_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the top words as of each archived day."""
    return backfill_history(
        read_articles(spark, data_dir), scratch_folder(spark, "report-history")
    ).read()
