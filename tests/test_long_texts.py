"""Tests that very long texts are processed in full, in time proportional to their length. All texts are synthetic."""

from broadsheet.plans.sketches import estimate_frequent_words
from broadsheet.plans.stories import cluster_stories
from broadsheet.plans.trends import rank_phrases
from broadsheet.plans.word_network import associate_words
from tests.support import make_articles_df, article, column


def test_long_headline_is_not_truncated(spark, tmp_path):
    long_title = " ".join(f"kata{i}" for i in range(20_000)) + " banjir kota"
    titles = [
        long_title,
        f"kilat {long_title}",
        *(f"banjir kota nomor{i}" for i in range(3)),
    ]
    articles = make_articles_df(spark, tmp_path, map(article, titles))

    assert rank_phrases(articles, k=1).select("phrase", "phrase_count").first() == (
        "banjir kota",
        5,
    )
    assert [row[:3] for row in associate_words(articles).collect()] == [
        ("banjir", "kota", 5)
    ]
    assert column(cluster_stories(articles), "story_size") == [2, 2]


def test_long_summary_is_not_truncated(spark, tmp_path):
    articles = make_articles_df(
        spark, tmp_path, [article(None, summary="awal " * 50_000 + "akhir " * 100)]
    )
    assert {
        row.word: row.estimated_count
        for row in estimate_frequent_words(articles).collect()
    }["akhir"] == 100
