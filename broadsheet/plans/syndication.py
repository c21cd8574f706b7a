"""Detect headlines syndicated across outlets and compute leader/follower metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from broadsheet.functions.aggregates import first_by
from broadsheet.functions.numbers import floor_div
from broadsheet.functions.text import fold_case, normalise_whitespace
from broadsheet.functions.times import MICROS_PER_SECOND, micros_between
from broadsheet.operators.ordered import order_statistics
from broadsheet.operators.pagerank import pagerank
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.sources.articles import with_fetch_day, read_articles, with_outlet
from broadsheet.storage.scratch import materialize


def get_first_seen_by_outlet(articles: DataFrame) -> DataFrame:
    """Return the earliest fetch time and distinct URL count per headline and outlet, normalising case and whitespace."""
    normalised = with_column_evaluated_once(
        with_outlet(with_fetch_day(articles)),
        "headline",
        normalise_whitespace(fold_case("title")),
    )
    return (
        normalised.filter(col("headline") != "")
        .groupBy("headline", "outlet")
        .agg(F.min("fetched_ts").alias("start"), count_distinct("url").alias("urls"))
    )


def find_syndicated(articles: DataFrame) -> DataFrame:
    """Return headlines shared by multiple outlets, with the first outlet and the earliest and latest first-seen times."""
    headline_stats = (
        get_first_seen_by_outlet(articles)
        .groupBy("headline")
        .agg(
            count("*").alias("outlet_count"),
            F.sum("urls").alias("url_count"),
            first_by("outlet", "start").alias("first_outlet"),
            F.min("start").alias("first_seen"),
            F.max("start").alias("last_joined"),
        )
    )
    return headline_stats.filter(col("outlet_count") > 1)


def compute_syndication_lags(articles: DataFrame) -> DataFrame:
    """Return one row per syndicated headline and ``outlet``, with the ``leader`` and the ``lag`` in microseconds.

    Each window partition holds one row per outlet, regardless of how often the headline is repeated.
    """
    headline_window = Window.partitionBy("headline")
    first_seen = get_first_seen_by_outlet(articles).withColumns(
        {
            "first": F.min(struct("start", "outlet")).over(headline_window),
            "outlets": count("*").over(headline_window),
        }
    )
    return first_seen.filter(col("outlets") > 1).select(
        "outlet",
        col("first.outlet").alias("leader"),
        micros_between("first.start", "start").alias("lag"),
    )


def score_scoops(articles: DataFrame) -> DataFrame:
    """Count the syndicated headlines each outlet led and followed, and compute its exact median lag as a follower."""
    lags = materialize(compute_syndication_lags(articles))
    is_follower = col("outlet") != col("leader")
    counts = lags.groupBy("outlet").agg(
        count_if(~is_follower).alias("lead_count"),
        count_if(is_follower).alias("follow_count"),
    )
    median_ranks = {
        "low": lambda size: floor_div(size + 1, 2),
        "high": lambda size: floor_div(size, 2) + 1,
    }
    median_bounds = order_statistics(
        lags.filter(is_follower), ["outlet"], "lag", median_ranks
    )
    median = (col("low") + col("high")) / (2 * MICROS_PER_SECOND)
    return counts.join(median_bounds, "outlet", "left").select(
        *counts.columns, median.alias("median_lag_seconds")
    )


def score_influence(articles: DataFrame) -> DataFrame:
    """Compute outlet PageRank over follower-to-leader edges weighted by syndicated headline count."""
    followers = compute_syndication_lags(articles).filter(
        col("outlet") != col("leader")
    )
    edges = (
        followers.groupBy("outlet", "leader").count().toDF("node", "other", "weight")
    )
    ranked = pagerank(edges).select("node", "out_weight", "in_weight", "score")
    return ranked.toDF("outlet", "votes_given", "votes_received", "score")


def syndicated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines that multiple outlets published verbatim and measure how fast they spread."""
    return find_syndicated(read_articles(spark, data_dir))


def scoop_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score outlets by how often they lead or follow on syndicated headlines, and by their median lag."""
    return score_scoops(read_articles(spark, data_dir))


def outlet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score outlet influence using PageRank on the syndication graph."""
    return score_influence(read_articles(spark, data_dir))
