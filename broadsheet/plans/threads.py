"""Link daily story clusters into multi-day threads, tracking splits and merges."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    struct,
    unix_date,
    when,
)

from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter, fold_case
from broadsheet.operators.components import connected_components
from broadsheet.operators.rows import union_all
from broadsheet.operators.similarity import JaccardIndex
from broadsheet.operators.skew import lookup_join
from broadsheet.plans.stories import STORY_SIMILARITY, prepare_headline_sets
from broadsheet.sources.articles import with_fetch_day, read_articles
from broadsheet.storage.scratch import materialize

# Each headline is clustered three times: with the previous day, within its own day and with the next day.
_SPANS = ("back", "own", "ahead")


def thread_stories(
    articles: DataFrame,
    min_similarity: Fraction = STORY_SIMILARITY,
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Return one row per UTC day and story, with its thread and its role in that thread.

    A story is a connected component of similar headlines within one day. Stories on consecutive days are
    linked if they belong to the same two-day cluster, and a thread is a connected component of linked stories.
    Stories and threads are labelled with their earliest headline. ``origin`` is ``start`` with no predecessor,
    ``merge`` with several, ``split`` if the only predecessor has several successors, and otherwise
    ``continuation``. ``fades`` is true if the story has no successor, and null (unknown) on the last day.
    """
    day = col("day")
    stories = materialize(_daily_stories(articles, min_similarity, word_filter))
    linked = materialize(_with_link_counts(stories))

    intermediate_stories = linked.filter(
        (col("predecessors") > 0) & (col("successors") > 0)
    )
    components = connected_components(
        intermediate_stories.select(col("back").alias("a"), col("ahead").alias("b"))
    )
    with_node = linked.withColumn(
        "node", when(col("predecessors") > 0, col("back")).otherwise(col("ahead"))
    )
    is_singleton = (col("predecessors") == 0) & (col("successors") == 0)
    with_component = lookup_join(
        with_node.filter(~is_singleton), components, ["node"], "left"
    )
    with_thread = materialize(
        with_component.withColumn("thread", coalesce("component", "node"))
    )
    threads = with_thread.groupBy("thread").agg(
        F.min("opening")["headline"].alias("thread_headline"),
        F.min("day").alias("thread_first_day"),
        F.max("day").alias("thread_last_day"),
        count("*").alias("stories"),
    )
    # Most stories last one day and form singleton threads, which can be labelled without a shuffle.
    singletons = linked.filter(is_singleton).withColumns(
        {
            "thread_headline": col("opening.headline"),
            "thread_first_day": day,
            "thread_last_day": day,
        }
    )

    origin = (
        when(col("predecessors") == 0, "start")
        .when(col("predecessors") > 1, "merge")
        .when(col("branches") > 1, "split")
        .otherwise("continuation")
    )
    has_no_successor = when(
        day < stories.agg(F.max("day")).scalar(), col("successors") == 0
    )
    return union_all(
        [singletons, lookup_join(with_thread, threads, ["thread"], size="stories")]
    ).select(
        "day",
        col("opening.headline").alias("story_headline"),
        "headline_count",
        "article_count",
        "thread_headline",
        "thread_first_day",
        "thread_last_day",
        "predecessors",
        "successors",
        origin.alias("origin"),
        has_no_successor.alias("fades"),
    )


def _daily_stories(
    articles: DataFrame, min_similarity: Fraction, word_filter: WordFilter
) -> DataFrame:
    """Return each day's stories with their cluster IDs spanning the previous day (``back``) and the next (``ahead``)."""
    by_day_and_headline = with_fetch_day(articles).groupBy(
        "day", fold_case("title").alias("headline")
    )
    headlines = prepare_headline_sets(
        by_day_and_headline.agg(
            F.min("fetched_ts").alias("first_seen"), count("*").alias("articles")
        ),
        word_filter,
    )
    # A day's `ahead` span and the next day's `back` span share the same ID.
    span_ids = [2 * col("at") + index for index in range(len(_SPANS))]
    similarity_index = JaccardIndex(
        headlines.withColumn("at", unix_date("day")), min_similarity, max_gap=1
    )
    cluster_aggs = (
        F.max(when(col("span") == index, col("cluster"))).alias(span)
        for index, span in enumerate(_SPANS)
    )
    filled_cluster_ids = {
        span: coalesce(span, -1 - index - col("id") * len(_SPANS))
        for index, span in enumerate(_SPANS)
    }
    return (
        headlines.join(
            similarity_index.clusters_per_span(span_ids)
            .groupBy("id")
            .agg(*cluster_aggs),
            "id",
            "left",
        )
        .withColumns(filled_cluster_ids)
        .groupBy("day", *_SPANS)
        .agg(
            F.min(struct("first_seen", "headline")).alias("opening"),
            count("*").alias("headline_count"),
            F.sum("articles").alias("article_count"),
        )
    )


def _with_link_counts(stories: DataFrame) -> DataFrame:
    """Add each story's predecessor and successor counts, plus ``branches``, the successor count of its predecessors."""
    memberships = stories.select(
        posexplode(array("ahead", "back")).alias("is_later", "cluster")
    )
    cross_day_clusters = (
        memberships.groupBy("cluster")
        .agg(
            count_if(col("is_later") == 0).alias("earlier"),
            F.sum("is_later").alias("later"),
        )
        .filter((col("earlier") > 0) & (col("later") > 0))
    )
    linked = lookup_join(
        stories,
        cross_day_clusters.toDF("back", "predecessors", "branches"),
        ["back"],
        "left",
    )
    linked = lookup_join(
        linked,
        cross_day_clusters.select("cluster", "later").toDF("ahead", "successors"),
        ["ahead"],
        "left",
    )
    return linked.fillna(0, ["predecessors", "branches", "successors"])


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link daily stories into threads that show where a topic starts, splits, merges and ends."""
    return thread_stories(read_articles(spark, data_dir))
