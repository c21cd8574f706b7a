"""Word co-occurrence graph analyses over deduplicated headlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    size,
    sqrt,
    when,
)

from broadsheet.functions.aggregates import first_by
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter, fold_case
from broadsheet.operators.components import symmetrise_edges, propagate_labels
from broadsheet.operators.cooccurrence import frequent_pairs, item_pairs
from broadsheet.operators.pagerank import pagerank
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.operators.skew import lookup_join
from broadsheet.sources.articles import with_fetch_day, read_articles
from broadsheet.storage.scratch import materialize


def _extract_word_sets(
    articles: DataFrame, word_filter: WordFilter, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the sorted word set of each distinct lower-cased title as ``items``, dropping empty sets."""
    headlines = articles.select(*keys, fold_case("title").alias("headline")).distinct()
    return (
        with_column_evaluated_once(headlines, "items", word_filter.word_set("headline"))
        .filter(size("items") > 0)
        .drop("headline")
    )


def _assign_ids(word_sets: DataFrame) -> DataFrame:
    return materialize(word_sets.withColumn("id", monotonically_increasing_id()))


def associate_words(
    articles: DataFrame,
    min_headlines: int = 5,
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Return word pairs that co-occur in at least ``min_headlines`` headlines, with their ``lift``."""
    word_sets = _assign_ids(_extract_word_sets(articles, word_filter))
    pairs = frequent_pairs(word_sets, [], min_headlines).withColumnsRenamed(
        {"item_a": "word_a", "item_b": "word_b"}
    )
    count_product = col("count_a").cast("double") * col("count_b")
    lift = (
        col("pair_count").cast("double")
        * word_sets.agg(count("*")).scalar()
        / count_product
    )
    return pairs.select(
        "word_a", "word_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )


def score_centrality(
    articles: DataFrame, word_filter: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Compute word PageRank with edges weighted by headline co-occurrence count."""
    pairs = (
        item_pairs(_extract_word_sets(articles, word_filter))
        .groupBy("item_a", "item_b")
        .count()
    )
    ranked = pagerank(symmetrise_edges(pairs.toDF("a", "b", "weight")))
    return ranked.select("node", "out_degree", "score").toDF(
        "word", "neighbour_count", "score"
    )


def find_communities(
    articles: DataFrame,
    min_headlines: int = 2,
    min_similarity: float = 0.3,
    word_filter: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Cluster each UTC day's words into topics, returning one row per day and word assigned to a topic.

    Two words share an edge if they co-occur in at least ``min_headlines`` of the day's headlines and their
    cosine similarity is at least ``min_similarity``, which prevents common words from connecting
    all topics. A ``topic`` is a community in that graph, labelled with its highest-strength word.
    ``strength`` sums a word's edge weights within its topic, and ``topic_size`` counts the topic's words.
    """
    pairs = frequent_pairs(
        _assign_ids(_extract_word_sets(with_fetch_day(articles), word_filter, ["day"])),
        ["day"],
        min_headlines,
    )
    cosine_similarity = col("pair_count") / sqrt(
        col("count_a").cast("double") * col("count_b")
    )
    edges = pairs.withColumn("weight", cosine_similarity).filter(
        col("weight") >= min_similarity
    )
    edges = materialize(edges.withColumnsRenamed({"item_a": "a", "item_b": "b"}))
    labels = propagate_labels(edges, ["day"])

    headline_count = when(col("node") < col("other"), col("count_a")).otherwise(
        col("count_b")
    )
    intra_community_weight = when(
        col("community") == col("other_community"), col("weight")
    )
    with_neighbour_labels = lookup_join(
        symmetrise_edges(edges),
        labels.toDF("day", "other", "other_community"),
        ["day", "other"],
    )
    words = materialize(
        lookup_join(with_neighbour_labels, labels, ["day", "node"])
        .groupBy("day", col("node").alias("word"), "community")
        .agg(
            F.max(headline_count).alias("headline_count"),
            F.round(F.sum(intra_community_weight), 6).alias("strength"),
        )
        .filter(col("strength").isNotNull())
    )
    topics = words.groupBy("day", "community").agg(
        first_by("word", -col("strength")).alias("topic"),
        count("*").alias("topic_size"),
    )
    word_topics = lookup_join(words, topics, ["day", "community"], size="topic_size")
    return word_topics.select(
        "day", "word", "topic", "topic_size", "headline_count", "strength"
    )


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often words co-occur in headlines relative to chance, to give context for trending words."""
    return associate_words(read_articles(spark, data_dir))


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by their centrality in the headline co-occurrence graph."""
    return score_centrality(read_articles(spark, data_dir))


def word_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in each day's co-occurrence graph to group related words into topics."""
    return find_communities(read_articles(spark, data_dir))
