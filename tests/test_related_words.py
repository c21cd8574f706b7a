"""Test that the related-words steps are exact under any chunking and shuffle little data. All text is synthetic."""

import random
from collections import Counter
from itertools import combinations

from broadsheet.models.related_words import learn_profiles, find_related_words
from broadsheet.operators import cooccurrence
from broadsheet.operators.neighbours import nearest_by_cosine
from tests.support import (
    make_articles_df,
    article,
    assert_same_rows,
    make_df,
    collect_dicts,
    measure_shuffle_bytes,
)


def test_vectors_are_shuffled_once_regardless_of_block_count(spark):
    rng = random.Random(0)
    vectors = [[rng.uniform(-1, 1) for _ in range(256)] for _ in range(100)]
    rows = [(key, list(range(256)), vectors[key // 2]) for key in range(200)]
    df = make_df(spark, "id long, slots array<int>, weights array<float>", rows)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: nearest_by_cosine(df, 256, 3, 0.9, block_vectors=32)
    )
    assert_same_rows(
        actual,
        [
            {"id": key, "other": key ^ 1, "similarity": 1.0, "rank": 1}
            for key in range(200)
        ],
    )
    assert shuffle_bytes < 2 * 200 * 256 * 8


def test_cooccurrence_counts_are_summed_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "_CHUNK_PAIRS", 5000)
    rng = random.Random(1)
    pairs = [
        (*rng.sample([-1, 2**40, *range(30)], 2), rng.randint(1, 3))
        for _ in range(25_000)
    ]
    expected = Counter()
    for a, b, pair_count in pairs:
        expected.update({(a, b): pair_count, (b, a): pair_count})
    counts_df = cooccurrence.cooccurrence_counts(
        make_df(spark, "a long, b long, together int", pairs).coalesce(1), len(pairs)
    )
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_profiles_are_unchanged_when_vocabulary_cannot_be_broadcast(
    spark, tmp_path, request
):
    rng = random.Random(2)
    titles = [
        " ".join(f"kata{int(rng.expovariate(0.1))}" for _ in range(12))
        for _ in range(150)
    ]
    articles_df = make_articles_df(spark, tmp_path, map(article, titles))
    expected = collect_dicts(learn_profiles(articles_df).orderBy("id").drop("id"))
    assert expected and expected == sorted(
        expected, key=lambda row: (-row["word_count"], row["word"])
    )
    request.getfixturevalue("as_if_huge")
    assert (
        collect_dicts(learn_profiles(articles_df).orderBy("id").drop("id")) == expected
    )


def test_cooccurrence_counts_shuffle_under_three_bytes_per_pair(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-(2**16), 2**16), 400)
    pairs = [
        (a, b, rng.randint(1, 3))
        for a, b in combinations(nodes, 2)
        if rng.random() < 0.7
    ]
    pairs_df = make_df(spark, "a long, b long, together int", pairs).coalesce(1)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: cooccurrence.cooccurrence_counts(pairs_df, len(pairs))
    )
    assert sorted(tuple(row.values()) for row in actual) == sorted(
        pairs + [(b, a, count) for a, b, count in pairs]
    )
    assert shuffle_bytes < 3 * len(actual)


def test_words_are_compared_once_when_vocabulary_cannot_be_broadcast(
    spark, monkeypatch, without_broadcasts
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    def nearest_by_cosine_spy(*args):
        nearest_df = nearest_by_cosine(*args)
        return nearest_df.mapInArrow(count_rows, nearest_df.schema)

    monkeypatch.setattr(
        "broadsheet.models.related_words.nearest_by_cosine", nearest_by_cosine_spy
    )
    schema = "id long, word string, word_count long, contexts array<string>, slots array<int>, weights array<float>"
    profiles_df = make_df(
        spark,
        schema,
        [(key, f"kata{key}", 10, ["sama"], [0], [1.0]) for key in range(2)],
    )
    assert len(find_related_words(profiles_df).collect()) == row_counter.value == 2
