"""Find related words from their co-occurrence patterns in headlines and teasers.

This is a distributional thesaurus (Lin, 1998; Bullinaria and Levy, 2007). A word's profile is a weighted vector
of all the context words it co-occurs with more often than expected by chance, and profiles are compared by cosine
similarity. The model is stored as a distributed table, so it scales with the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sqrt,
    xxhash64,
)

from broadsheet.functions.aggregates import collect_list_by
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter, fold_case
from broadsheet.operators.components import canonicalise_edges
from broadsheet.operators.cooccurrence import cooccurrence_counts
from broadsheet.operators.neighbours import nearest_by_cosine
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.operators.skew import fits_broadcast, lookup_join
from broadsheet.sources.articles import read_articles, teaser
from broadsheet.storage.scratch import materialize, materialize_as_table, scratch_folder
from broadsheet.storage.versioned import VersionedTable

_SLOTS = 1024
_DISPLAY_CONTEXTS = 10


def profile_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the model table: each ``word`` with its count, full profile vector and top ``contexts`` for display."""
    vector_schema = "slots array<int>, weights array<float>"
    return VersionedTable(
        spark,
        path,
        f"id bigint, word string, word_count bigint, contexts array<string>, {vector_schema}",
    )


def learn_profiles(
    articles: DataFrame,
    radius: int = 4,
    min_count: int = 10,
    rule: WordFilter = TREND_WORD_FILTER,
) -> DataFrame:
    """Build ``profile_table`` rows for words that occur at least ``min_count`` times in the deduplicated texts.

    A word's contexts are the words within ``radius`` positions of it. Each is weighted by the square root of its
    local mutual information, ``observed * log(observed / expected)`` over co-occurrence counts. Contexts are
    summed into a fixed number of buckets by signed feature hashing (Weinberger et al., 2009).
    """
    texts = articles.select(explode(array("title", teaser())).alias("text")).select(
        fold_case("text").alias("text")
    )
    sequences = materialize_as_table(
        with_column_evaluated_once(texts.distinct(), "words", rule.words("text")).drop(
            "text"
        )
    )
    total_words = sequences.agg(F.sum(size("words"))).first()[0] or 0
    tokens = sequences.select("words", posexplode("words").alias("pos", "word"))
    frequent_words = (
        tokens.groupBy("word")
        .agg(count("*").alias("word_count"))
        .filter(col("word_count") >= min_count)
    )
    # Assign ids by descending frequency, so similarity ties go to the more frequent word.
    vocabulary = materialize(
        frequent_words.orderBy(desc("word_count"), "word").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    word_pairs = tokens.select(
        "word", explode(F.slice("words", col("pos") + 2, radius))
    ).toDF("a", "b")
    pairs = cooccurrence_counts(
        _count_word_id_pairs(word_pairs, vocabulary), radius * total_words
    )
    pairs = lookup_join(pairs, vocabulary, ["node"], size="word_count")
    pairs = lookup_join(
        pairs,
        vocabulary.toDF("context", "context_count", "other"),
        ["other"],
        size="context_count",
    )
    expected = 2.0 * radius * col("word_count") * col("context_count") / total_words
    observed = col("together")
    contexts = pairs.filter(observed > expected).withColumn(
        "weight", observed * log(observed / expected)
    )

    sign = 1 - 2 * pmod(F.hash("context"), 2)
    profiles = (
        contexts.groupBy(
            "node", pmod(xxhash64("context"), _SLOTS).cast("int").alias("slot")
        )
        .agg(F.sum(sign * sqrt("weight")).cast("float").alias("weight"))
        .groupBy("node")
        .agg(
            collect_list_by("slot").alias("slots"),
            collect_list_by("weight", "slot").alias("weights"),
        )
    )
    top_contexts = (
        top_k(
            contexts, ["node"], [desc("weight"), "context"], _DISPLAY_CONTEXTS, "rank"
        )
        .groupBy("node", "word", "word_count")
        .agg(collect_list_by("context", "rank").alias("contexts"))
    )
    joined = profiles.join(top_contexts, "node")
    return joined.select(
        "word", "slots", "weights", "word_count", "contexts", col("node").alias("id")
    )


def _count_word_id_pairs(word_pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map pairs of different in-vocabulary words ``a``, ``b`` to ids, with a partial count in ``together``."""
    if fits_broadcast(vocabulary):
        pairs = word_pairs.filter(col("a") != col("b")).withColumn("together", lit(1))
    else:
        # These joins require a shuffle, so pre-aggregate to one row per pair.
        pairs = (
            canonicalise_edges(word_pairs)
            .groupBy("a", "b")
            .agg(count("*").alias("together"))
        )
    for join_key in ("a", "b"):
        matched = lookup_join(
            pairs,
            vocabulary.withColumnRenamed("word", join_key),
            [join_key],
            size="word_count",
        )
        pairs = matched.withColumn(join_key, col("node")).select("a", "b", "together")
    return pairs


def find_related_words(
    profiles: DataFrame, k: int = 5, min_similarity: float = 0.25
) -> DataFrame:
    """Return each word's ``k`` nearest neighbours by cosine ``similarity``, with each pair's top ``shared_contexts``."""
    # Materialize because a join too large to broadcast reads its input twice and would repeat the similarity search.
    nearest = materialize(nearest_by_cosine(profiles, _SLOTS, k, min_similarity))
    related = profiles.select("id", "word", "contexts").toDF(
        "other", "related_word", "related_contexts"
    )
    return lookup_join(nearest.join(profiles, "id"), related, ["other"]).select(
        "word",
        "word_count",
        col("rank").alias("related_rank"),
        "related_word",
        "similarity",
        array_intersect("contexts", "related_contexts").alias("shared_contexts"),
    )


def build_thesaurus(articles: DataFrame, model_folder: str) -> DataFrame:
    """Build and save the word profiles, and return the related words computed from them."""
    table = profile_table(articles.sparkSession, model_folder)
    table.replace(learn_profiles(articles))
    return find_related_words(table.read())


def related_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words with the most similar contexts, as candidates for merging trend words and extending keyword rules."""
    return build_thesaurus(
        read_articles(spark, data_dir), scratch_folder(spark, "word-profiles")
    )
