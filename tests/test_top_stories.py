"""Test daily story rankings. All headlines and URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import length

from broadsheet.plans.stories import rank_stories
from tests.support import make_articles_df, article, at, make_df, measure_shuffle_bytes


@pytest.mark.parametrize("joins_shuffle", [False, True])
def test_urls_are_counted_only_for_top_k_candidates(
    spark, tmp_path, request, joins_shuffle
):
    """Non-candidate URLs are not shuffled, except into the join that drops them when broadcasts are disabled."""
    if joins_shuffle:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(0)
    urls = [f"https://minor.example/{rng.randbytes(1000).hex()}" for _ in range(300)]
    rows = [article(f"minor {i}", url=url) for i, url in enumerate(urls)]
    for title, outlets in {
        "lead": "abc",
        "tied, fewer urls": "ab",
        "tied, more urls": "abbb",
    }.items():
        rows += [
            article(title, at(hours=7), f"https://{outlet}.example/{n}")
            for n, outlet in enumerate(outlets)
        ]
    rows.append(article("minor 0", at(days=1)))
    stories_df = make_df(
        spark,
        "headline string, story_headline string",
        {(row["title"],) * 2 for row in rows},
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rank_stories(make_articles_df(spark, tmp_path, rows), stories_df, k=2),
    )

    assert sorted(tuple(row.values()) for row in actual) == [
        (at().date(), 1, "lead", 3, 3, 7),
        (at().date(), 2, "tied, more urls", 2, 4, 7),
        (at(days=1).date(), 1, "minor 0", 1, 1, 0),
    ]
    assert shuffle_bytes < (joins_shuffle + 0.25) * sum(map(len, urls))


def test_headlines_are_shuffled_only_for_top_k_candidates(spark, tmp_path):
    rng = random.Random(1)
    minor_titles = [rng.randbytes(1000).hex() for _ in range(300)]
    rows = [
        *map(article, minor_titles),
        *(
            article("lead", at(hours=7), f"https://{outlet}.example/")
            for outlet in "ab"
        ),
    ]
    stories_df = make_df(
        spark,
        "headline string, story_headline string",
        {(row["title"],) * 2 for row in rows},
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rank_stories(make_articles_df(spark, tmp_path, rows), stories_df, k=1),
    )

    assert [tuple(row.values()) for row in actual] == [
        (at().date(), 1, "lead", 2, 2, 7)
    ]
    assert shuffle_bytes < 0.25 * sum(map(len, minor_titles))


@pytest.mark.parametrize("k", [1, 2, 3])
def test_hash_collisions_do_not_change_ranking(spark, tmp_path, monkeypatch, k):
    """Hashing by length makes minor stories and an unclustered headline appear to have more outlets than the lead."""
    monkeypatch.setattr("broadsheet.plans.stories._digest", length)
    coverage = {
        "lead": "abc",
        "second": "ab",
        "x": "de",
        "y": "f",
        "z": "g",
        "orphan": "hijklm",
    }
    rows = [
        article(title, url=f"https://{outlet}.example/")
        for title in coverage
        for outlet in coverage[title]
    ]
    stories_df = make_df(
        spark,
        "headline string, story_headline string",
        [(title, title) for title in list(coverage)[:-1]],
    )
    actual = (
        rank_stories(make_articles_df(spark, tmp_path, rows), stories_df, k)
        .drop("day", "peak_hour")
        .collect()
    )

    assert (
        sorted(map(tuple, actual))
        == [(1, "lead", 3, 3), (2, "second", 2, 2), (3, "x", 2, 2)][:k]
    )
