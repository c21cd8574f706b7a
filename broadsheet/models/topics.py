"""Unsupervised topic modelling of headlines, using spherical k-means on TF-IDF vectors.

A headline is too short to model as a mixture of topics, so each is assigned exactly one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, count, desc, explode, lit, size

from broadsheet.functions.aggregates import collect_list_by
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter, fold_case
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.session import shuffle_partitions
from broadsheet.sources.articles import read_articles
from broadsheet.storage.models import save_model
from broadsheet.storage.scratch import materialize, scratch_folder

TOPIC_COUNT = 20
TOPIC_WORDS = 10

_HASHED_FEATURES = 2**15


def distinct_headlines(
    articles: DataFrame, rule: WordFilter = TREND_WORD_FILTER
) -> DataFrame:
    """Return each distinct lowercased ``headline`` with its ``article_count`` and ``words``, if it has any words."""
    counts = articles.groupBy(fold_case("title").alias("headline")).agg(
        count("*").alias("article_count")
    )
    return with_column_evaluated_once(
        counts, "words", rule.word_set("headline")
    ).filter(size("words") > 0)


def fit_topics(
    headlines: DataFrame, topics: int = TOPIC_COUNT, max_iter: int = 15, seed: int = 0
) -> PipelineModel:
    """Fit up to ``topics`` clusters to non-empty ``distinct_headlines`` output, which is scanned several times."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_HASHED_FEATURES, binary=True
    )
    # Adding an empty document keeps every IDF positive, so no headline gets a zero vector.
    empty_doc = headlines.sparkSession.range(1).select(
        array().cast("array<string>").alias("words")
    )
    idf = IDF(inputCol="counts", outputCol="features").fit(
        hashing_tf.transform(headlines.select("words").union(empty_doc))
    )
    kmeans = KMeans(
        k=topics,
        maxIter=max_iter,
        seed=seed,
        distanceMeasure="cosine",
        predictionCol="topic_id",
    )
    return PipelineModel(
        [hashing_tf, idf, kmeans.fit(idf.transform(hashing_tf.transform(headlines)))]
    )


def assign_topics(headlines: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the nearest ``topic_id`` to ``distinct_headlines`` output, including headlines unseen in training."""
    return model.transform(headlines).select(*headlines.columns, "topic_id")


def describe_topics(assignments: DataFrame, k: int = TOPIC_WORDS) -> DataFrame:
    """Return the top ``k`` ``topic_words`` for each ``topic_id``, ordered by descending headline count."""
    counts = (
        assignments.select("topic_id", explode("words").alias("word"))
        .groupBy("topic_id", "word")
        .count()
    )
    top_words = top_k(counts, ["topic_id"], [desc("count"), "word"], k, "rank")
    return top_words.groupBy("topic_id").agg(
        collect_list_by("word", "rank").alias("topic_words")
    )


def discover_topics(
    articles: DataFrame, model_folder: str, topics: int = TOPIC_COUNT
) -> DataFrame:
    """Fit and save a topic model, and return every distinct headline with its topic and that topic's words."""
    # Deterministic partitioning and row order make the seeded fit reproducible across runs.
    repartitioned = distinct_headlines(articles).repartition(
        shuffle_partitions(articles.sparkSession), "headline"
    )
    headlines = materialize(repartitioned.sortWithinPartitions("headline"))
    if headlines.isEmpty():
        assignments = headlines.withColumn("topic_id", lit(0))
    else:
        model = fit_topics(headlines, topics)
        save_model(articles.sparkSession, model, model_folder)
        assignments = materialize(assign_topics(headlines, model))
    # The descriptions are safe to broadcast: one small row per topic.
    joined = assignments.join(broadcast(describe_topics(assignments)), "topic_id")
    return joined.select("headline", "article_count", "topic_id", "topic_words")


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover 20 topics in the archived headlines and describe each by its most frequent words."""
    return discover_topics(
        read_articles(spark, data_dir), scratch_folder(spark, "topic-model")
    )
