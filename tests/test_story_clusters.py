"""Test clustering of headlines into stories. All headlines are synthetic."""

import random
from collections import Counter

from broadsheet.operators.skew import join_with_unmatched
from broadsheet.plans.stories import cluster_stories
from broadsheet.session import session_settings
from tests.support import make_articles_df, article, at, make_df, measure_shuffle_bytes


def test_clustering_stays_within_shuffle_budget_without_broadcasts(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(0)
    rows, expected = [], {}
    for i in range(1000):
        words = [f"kata{word}" for word in rng.sample(range(2000), 17)]
        original = " ".join(words[:16])
        reworded = " ".join(words[1:])
        outside_window = i % 2
        rows += [
            article(original, at(hours=i)),
            article(reworded, at(hours=i + 24, seconds=outside_window)),
        ]
        expected |= {
            original: original,
            reworded: reworded if outside_window else original,
        }
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: cluster_stories(make_articles_df(spark, tmp_path, rows))
    )

    assert sorted((row["headline"], row["story_headline"]) for row in actual) == sorted(
        expected.items()
    )
    assert shuffle_bytes < 2000 * len(rows)


def test_story_labelling_does_not_shuffle_singleton_headlines(spark, tmp_path):
    """The articles are in one partition, so deduplicating the headlines needs no shuffle either."""
    rng = random.Random(1)
    singletons = [
        f"satu{key} duaa{key} tiga{key} empat{key} #{rng.randbytes(1000).hex()}"
        for key in range(300)
    ]
    original = "gempa guncang kota pesisir"
    reworded = "gempa guncang kota pesisir selatan"
    articles_df = make_articles_df(
        spark, tmp_path, map(article, [*singletons, original, reworded])
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: cluster_stories(articles_df)
        )

    expected = [
        (original, original, 2),
        (reworded, original, 2),
        *((title, title, 1) for title in singletons),
    ]
    assert sorted(
        (row["headline"], row["story_headline"], row["story_size"]) for row in actual
    ) == sorted(expected)
    assert shuffle_bytes < 0.5 * sum(map(len, singletons))


def test_skewed_and_regular_stories_are_labelled_consistently(
    spark, tmp_path, as_if_huge, without_coalescing
):
    story_sizes = {"gempa guncang kota pesisir": 6, "harga beras naik lagi": 3}
    variants = [
        (title, key) for title, size in story_sizes.items() for key in range(size)
    ]
    rows = [
        article(f"{title} kata{key}", at(hours=int(key == 0)))
        for title, key in variants
    ]
    actual = (
        cluster_stories(make_articles_df(spark, tmp_path, rows))
        .drop("first_seen")
        .collect()
    )

    expected = [
        (f"{title} kata{key}", f"{title} kata1", story_sizes[title])
        for title, key in variants
    ]
    assert sorted(map(tuple, actual)) == expected


def test_join_with_unmatched_separates_matched_and_unmatched_rows(spark, either_scale):
    keys = [*range(-70, 140), 2**33, 2**33 + 1, 63, None]
    matches = [(key, -key) for key in keys if key is not None and key % 3 == 0]
    df = make_df(spark, "id long", [(key,) for key in keys])
    matched_df, unmatched_df = join_with_unmatched(
        df, make_df(spark, "id long, value long", {*matches, (999, 0), (None, 0)}), "id"
    )

    assert sorted(map(tuple, matched_df.collect())) == sorted(matches)
    assert Counter(map(tuple, unmatched_df.collect())) == Counter(
        (key,) for key in keys if key is None or key % 3
    )
