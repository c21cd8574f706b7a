"""Test scores, neighbours, communities and threads against reference solutions and synthetic data."""

import random
from collections import Counter

import pytest
from broadsheet.plans.threads import thread_stories
from broadsheet.plans.word_network import find_communities
from tests import plain_python
from tests.support import (
    make_articles_df,
    article,
    at,
    collect_dicts,
    run_expected_sql,
    measure_shuffle_bytes,
)


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def small_dir(request):
    return request.getfixturevalue(request.param)


def headline_words(data_dir):
    return {
        row["title"].lower(): set(row["words"])
        for row in run_expected_sql(data_dir, "articles")
        if row["words"]
    }


def test_communities_separate_topics_sharing_a_common_word(
    spark, tmp_path, either_scale
):
    flood = [
        "banjir sungai warga",
        "banjir sungai tanggul",
        "banjir warga tanggul",
        "banjir sungai warga tanggul",
    ]
    market = ["saham bursa naik", "saham bursa turun", "saham bursa"]
    filler = [f"kabar{i} lain{i}" for i in range(60)]
    titles = [f"{title} terkini" for title in [*flood, *market, *filler]] + [
        None,
        "",
        "banjir",
    ]
    next_day = [article(f"banjir bursa nomor{i}", at(days=1)) for i in range(2)]
    actual = collect_dicts(
        find_communities(
            make_articles_df(spark, tmp_path, [*map(article, titles * 2), *next_day])
        )
    )

    first_day = [row for row in actual if row["day"] == at().date()]
    expected_topics = {
        frozenset(["banjir", "sungai", "warga", "tanggul"]),
        frozenset(["saham", "bursa"]),
    }
    assert plain_python.group_by_label(first_day, "word", "topic") == expected_topics
    assert {(row["topic"], row["topic_size"]) for row in first_day} == {
        ("banjir", 4),
        ("bursa", 2),
    }
    assert {
        row["word"]: row["headline_count"] for row in actual if row not in first_day
    } == {"banjir": 2, "bursa": 2}


def test_thread_starts_splits_merges_and_fades(spark, tmp_path, either_scale):
    quake = "gempa guncang kota pesisir"
    rescue = "gempa guncang kota evakuasi"
    damage = "gempa kota pesisir kerugian"
    unrelated = "harga beras naik lagi"
    days = [
        [quake, f"{quake} pagi", unrelated, "too short"],
        [rescue, damage, None],
        [quake, unrelated],
        [quake, quake],
    ]
    rows = [
        article(title, at(days=day))
        for day, titles in enumerate(days)
        for title in titles
    ]
    stories = (
        thread_stories(make_articles_df(spark, tmp_path, rows))
        .orderBy("day", "story_headline")
        .collect()
    )

    assert [
        (row.day.day, row.story_headline, row.thread_headline, row.origin, row.fades)
        for row in stories
    ] == [
        (2, quake, quake, "start", False),
        (2, unrelated, unrelated, "start", True),
        (3, rescue, quake, "split", False),
        (3, damage, quake, "split", False),
        (4, quake, quake, "merge", False),
        (4, unrelated, unrelated, "start", True),
        (5, quake, quake, "continuation", None),
    ]
    spans = {
        (row.thread_headline, row.thread_first_day.day, row.thread_last_day.day)
        for row in stories
    }
    assert spans == {(quake, 2, 5), (unrelated, 2, 2), (unrelated, 4, 4)}
    assert [
        (row.headline_count, row.article_count) for row in (stories[0], stories[-1])
    ] == [(2, 2), (1, 2)]


def test_thread_labelling_does_not_shuffle_single_day_stories(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(0)
    # Synthetic, unrelated headlines with a random suffix that is incompressible and not tokenised as a word.
    titles = [
        f"satu{key} duaa{key} tiga{key} lima{key} #{rng.randbytes(1000).hex()}"
        for key in range(300)
    ]
    recurring_title = "gempa guncang kota pesisir"
    rows = [
        *map(article, titles),
        *(article(recurring_title, at(days=day)) for day in range(3)),
    ]
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: thread_stories(make_articles_df(spark, tmp_path, rows))
    )

    spans = Counter(
        (
            row["thread_headline"],
            row["thread_first_day"].day,
            row["thread_last_day"].day,
        )
        for row in actual
    )
    assert spans == {(title, 2, 2): 1 for title in titles} | {
        (recurring_title, 2, 4): 3
    }
    assert shuffle_bytes < 6 * sum(map(len, titles))
