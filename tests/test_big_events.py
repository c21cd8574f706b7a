"""Data skew tests: many headlines share one big event's words and differ in the rest. All headlines are synthetic."""

import random
from fractions import Fraction
from math import comb

import pytest

from broadsheet.plans.stories import (
    STORY_SIMILARITY,
    cluster_stories,
    rank_stories,
    find_related_headlines,
)
from broadsheet.plans.threads import thread_stories
from tests import plain_python
from tests.support import (
    make_articles_df,
    article,
    assert_same_rows,
    measure_shuffle_bytes,
)

REPORT_COUNT = 800
PAIR_COUNT = comb(REPORT_COUNT, 2)

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def make_big_event(
    spark, data_dir, extra_word_count=6, vocab_size=60, size=REPORT_COUNT
):
    """Return the articles and each report's word set. Unrelated digests make the event words a report's rarest."""
    rng = random.Random(0)
    vocab = [f"kata{i}" for i in range(vocab_size)]
    reports = [
        f"gempa guncang kota pesisir {' '.join(rng.sample(vocab, extra_word_count))}"
        for _ in range(size)
    ]
    digests = [
        " ".join([*vocab, f"edisi{i}", *(f"{word}x{i}" for word in vocab)])
        for i in range(size)
    ]
    rows = [
        article(title, url=f"https://outlet{i}.example/")
        for i, title in enumerate(reports + digests)
    ]
    return make_articles_df(spark, data_dir, rows), {
        title: set(title.split()) for title in reports
    }


def story_sizes(reports):
    """Return the size of each multi-headline story, keyed by its representative headline."""
    stories = plain_python.components(
        list(plain_python.similar_pairs(reports, STORY_SIMILARITY))
    )
    return {min(story): len(story) for story in stories}


@pytest.mark.parametrize("words", [(6, 60), (3, 30)], ids=["few links", "many links"])
def test_related_headlines_do_not_shuffle_every_pair(spark, tmp_path, words):
    articles, reports = make_big_event(spark, tmp_path, *words, size=3000)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_related_headlines(articles)
    )

    neighbours = plain_python.neighbour_lists(
        plain_python.similar_pairs(reports, Fraction(1, 2))
    )
    expected = [
        {
            "headline": headline,
            "related_headline": related_headline,
            "related_rank": rank,
            "similarity": similarity,
        }
        for headline, matches in neighbours.items()
        for rank, (related_headline, similarity) in enumerate(matches[:5], 1)
    ]
    assert_same_rows(actual, expected)
    assert shuffle_bytes < 12 * comb(3000, 2)


def test_threads_do_not_shuffle_every_pair(spark, tmp_path):
    articles, reports = make_big_event(spark, tmp_path)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: thread_stories(articles)
    )

    sizes = {row["story_headline"]: row["headline_count"] for row in actual}
    assert {
        headline: size for headline, size in sizes.items() if size > 1
    } == story_sizes(reports)
    assert sum(sizes.values()) == len(reports) + REPORT_COUNT
    assert shuffle_bytes < 12 * PAIR_COUNT


def test_top_stories_do_not_shuffle_every_pair(spark, tmp_path):
    articles, reports = make_big_event(spark, tmp_path)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rank_stories(articles, cluster_stories(articles))
    )

    largest_stories = sorted(
        story_sizes(reports).items(), key=lambda story: (-story[1], story[0])
    )[:10]
    stories_by_rank = {
        row["story_rank"]: (row["story_headline"], row["outlet_count"])
        for row in actual
    }
    assert stories_by_rank == dict(enumerate(largest_stories, 1))
    assert shuffle_bytes < 12 * PAIR_COUNT


def test_stories_do_not_shuffle_every_pair(spark, tmp_path):
    articles, reports = make_big_event(spark, tmp_path)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: cluster_stories(articles)
    )

    assert {
        row["story_headline"]: row["story_size"]
        for row in actual
        if row["story_size"] > 1
    } == story_sizes(reports)
    assert len(actual) == len(reports) + REPORT_COUNT
    assert shuffle_bytes < 12 * PAIR_COUNT
