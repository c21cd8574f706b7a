"""Story clustering and ranking. A story is a group of headlines about one event, linked by word overlap."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    first,
    lit,
    monotonically_increasing_id,
    size,
    unix_micros,
    xxhash64,
)

from broadsheet.functions.aggregates import peak_hour, first_by
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter, fold_case
from broadsheet.functions.times import hour_of_day, to_micros
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.operators.similarity import JaccardIndex
from broadsheet.operators.skew import (
    fits_broadcast,
    build_heavy_key_predicate,
    lookup_join,
    join_with_unmatched,
    salted_join,
)
from broadsheet.sources.articles import with_fetch_day, read_articles, with_outlet
from broadsheet.storage.scratch import materialize, materialize_as_table

MIN_HEADLINE_WORDS = 4
STORY_SIMILARITY = Fraction(3, 5)
STORY_GAP = timedelta(hours=24)


def prepare_headline_sets(
    headlines: DataFrame, word_filter: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Add each headline's word set as ``items`` and a materialized ``id``, dropping headlines too short to compare."""
    tokenized = with_column_evaluated_once(
        headlines, "items", word_filter.word_set("headline")
    )
    eligible = tokenized.filter(size("items") >= MIN_HEADLINE_WORDS)
    return materialize(eligible.withColumn("id", monotonically_increasing_id()))


def find_related_headlines(
    articles: DataFrame,
    k: int = 5,
    min_similarity: Fraction = Fraction(1, 2),
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each distinct lowercased headline by Jaccard similarity of their words."""
    # Assign IDs in headline order so that breaking ties by ID is equivalent to breaking them by text.
    headlines = prepare_headline_sets(
        articles.select(fold_case("title").alias("headline"))
        .distinct()
        .orderBy("headline"),
        word_filter,
    )
    headline_lookup = headlines.select("id", "headline")
    return (
        JaccardIndex(headlines, min_similarity)
        .nearest(k)
        .join(headline_lookup, "id")
        .join(headline_lookup.toDF("other", "related_headline"), "other")
        .select(
            "headline",
            "related_headline",
            col("rank").alias("related_rank"),
            "similarity",
        )
    )


def cluster_stories(
    articles: DataFrame,
    min_similarity: Fraction = STORY_SIMILARITY,
    max_gap: timedelta = STORY_GAP,
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Assign each distinct lowercased headline to a story, named after the story's earliest headline.

    Two headlines are linked if they first appear within ``max_gap`` of each other and their word sets have a Jaccard
    similarity of at least ``min_similarity``. A story is a connected component of the resulting graph.
    """
    first_seen = (
        with_fetch_day(articles)
        .groupBy(fold_case("title").alias("headline"))
        .agg(F.min("fetched_ts").alias("first_seen"))
    )
    headlines = prepare_headline_sets(
        first_seen.withColumn("at", unix_micros("first_seen")), word_filter
    )
    clusters = materialize_as_table(
        JaccardIndex(headlines, min_similarity, to_micros(max_gap)).clusters()
    )
    clustered, singletons = join_with_unmatched(
        headlines.select("id", "headline", "first_seen"), clusters, "id"
    )
    labelled = _with_story_names(
        clustered.drop("id"), build_heavy_key_predicate(clusters, ["cluster"])
    )
    singletons = singletons.drop("id").withColumns(
        {"story_headline": col("headline"), "story_size": lit(1).cast("long")}
    )
    return singletons.unionByName(materialize(labelled.drop("cluster")))


def _with_story_names(clustered: DataFrame, is_heavy_key: Column | None) -> DataFrame:
    """Add ``story_headline`` and ``story_size`` per ``cluster``, aggregating heavy keys separately to avoid skew."""
    if is_heavy_key is None:
        story_window = Window.partitionBy("cluster").orderBy("first_seen", "headline")
        story_window = story_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return clustered.withColumns(
            {
                "story_headline": first("headline").over(story_window),
                "story_size": count("*").over(story_window),
            }
        )
    clustered = materialize(clustered)
    skewed_rows = clustered.filter(is_heavy_key)
    story_names = skewed_rows.groupBy("cluster").agg(
        first_by("headline", "first_seen").alias("story_headline"),
        count("*").alias("story_size"),
    )
    non_skewed_rows = _with_story_names(clustered.filter(~is_heavy_key), None)
    return non_skewed_rows.unionByName(
        lookup_join(skewed_rows, story_names, ["cluster"], size="story_size")
    )


def rank_stories(articles: DataFrame, stories: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` stories per UTC day by outlet count, then URL count, with each story's peak hour.

    Both inputs are scanned more than once: URLs and hours are counted only for stories with enough outlets to rank.
    """
    observations = with_outlet(with_fetch_day(articles)).withColumn(
        "headline", fold_case("title")
    )
    observations = observations.select(
        "headline",
        "day",
        "fetched_ts",
        "outlet",
        "url",
        _digest("headline").alias("wording"),
    )
    stories = stories.select(
        "headline", "story_headline", _digest("story_headline").alias("story")
    )
    upper_bounds = _outlet_count_upper_bounds(observations, stories)

    def rank_candidates(cutoffs: DataFrame) -> DataFrame:
        eligible = lookup_join(upper_bounds, cutoffs, ["day"], "left").filter(
            col("outlet_count") >= coalesce("cut", lit(0))
        )
        candidates = lookup_join(
            stories, eligible.select("story").distinct(), ["story"]
        ).drop("story")
        return materialize(
            _rank_labelled_stories(
                _join_story_articles(observations, materialize(candidates)), k
            )
        )

    estimated_cutoffs = materialize(_daily_top_k_cutoffs(upper_bounds, k))
    ranking = rank_candidates(estimated_cutoffs)
    # Only hash collisions can make an estimated cutoff too high. A cutoff confirmed by exact counts is safe.
    verified_cutoffs = _daily_top_k_cutoffs(ranking, k)
    return (
        ranking
        if estimated_cutoffs.exceptAll(verified_cutoffs).isEmpty()
        else rank_candidates(verified_cutoffs)
    )


def _digest(column_name: str) -> Column:
    return xxhash64(column_name)


def _outlet_count_upper_bounds(articles: DataFrame, stories: DataFrame) -> DataFrame:
    """Compute an upper bound on ``outlet_count`` per ``day`` and ``story``. Headlines are shuffled only as hashes."""
    headline_outlets = materialize(
        articles.select("wording", "day", "outlet").distinct()
    )
    story_outlets = salted_join(
        headline_outlets,
        stories.select(_digest("headline").alias("wording"), "story"),
        ["wording"],
    )
    return materialize(
        story_outlets.groupBy("day", "story").agg(
            count_distinct("outlet").alias("outlet_count")
        )
    )


def _daily_top_k_cutoffs(outlet_counts: DataFrame, k: int) -> DataFrame:
    """Return the k-th highest outlet count as ``cut`` for each ``day`` with at least ``k`` stories."""
    top_counts = top_k(
        outlet_counts.select("day", "outlet_count"),
        ["day"],
        [desc("outlet_count")],
        k,
        "place",
    )
    return top_counts.filter(col("place") == k).select(
        "day", col("outlet_count").alias("cut")
    )


def _join_story_articles(articles: DataFrame, stories: DataFrame) -> DataFrame:
    """Join articles to ``stories``, reducing the shuffle with a broadcast semi join if the headline hashes fit."""
    headline_hashes = stories.select(_digest("headline").alias("wording"))
    if fits_broadcast(headline_hashes):
        articles = articles.join(broadcast(headline_hashes), "wording", "left_semi")
    return lookup_join(articles, stories, ["headline"])


def _rank_labelled_stories(labelled_articles: DataFrame, k: int) -> DataFrame:
    """Compute the ``rank_stories`` result for articles already labelled with ``story_headline``."""
    article_counts = materialize(
        labelled_articles.groupBy(
            "day",
            "story_headline",
            hour_of_day("fetched_ts").alias("hour"),
            "outlet",
            "url",
        ).count()
    )
    story_keys = ["day", "story_headline"]
    coverage = (
        article_counts.groupBy(*story_keys, "outlet")
        .agg(count_distinct("url").alias("urls"))
        .groupBy(*story_keys)
        .agg(count("*").alias("outlet_count"), F.sum("urls").alias("url_count"))
    )
    top_stories = top_k(
        coverage,
        ["day"],
        [desc("outlet_count"), desc("url_count"), "story_headline"],
        k,
        "story_rank",
    )
    peak_hours = (
        article_counts.groupBy(*story_keys, "hour")
        .agg(F.sum("count").alias("count"))
        .groupBy(*story_keys)
        .agg(peak_hour("hour", "count").alias("peak_hour"))
    )
    return top_stories.join(peak_hours, story_keys).select(
        "day", "story_rank", "story_headline", "outlet_count", "url_count", "peak_hour"
    )


def related_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five related headlines for each headline, to suggest other coverage of the same story."""
    return find_related_headlines(read_articles(spark, data_dir))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate headlines from all outlets into stories."""
    return cluster_stories(read_articles(spark, data_dir))


def daily_top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most widely covered stories and their peak hours."""
    articles = read_articles(spark, data_dir)
    return rank_stories(articles, cluster_stories(articles))
