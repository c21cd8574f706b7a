"""Tests that evaluate models on held-out data and check that saved models give the same results."""

import hashlib
import random
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from broadsheet.models import categories, pickup, related_words, topics, volume
from broadsheet.sources.articles import read_articles
from broadsheet.storage.models import load_model
from tests.support import (
    make_articles_df,
    article,
    assert_same_rows,
    column,
    make_df,
    collect_dicts,
)


def test_classifier_handles_zero_or_one_label(spark, tmp_path):
    unlabelled = [article("Kata baru"), article("🔥"), article(None)]
    no_label_df = categories.train_and_classify(
        make_articles_df(spark, tmp_path / "none", unlabelled), f"{tmp_path}/model"
    )
    assert [row.predicted for row in no_label_df.collect()] == [None, None]
    rows = [
        *unlabelled,
        *(
            article(title, url="https://kabar.example/politik")
            for title in ["?", "!", " "]
        ),
    ]
    one_label_df = categories.train_and_classify(
        make_articles_df(spark, tmp_path / "one", rows), f"{tmp_path}/model"
    )
    assert column(one_label_df, "predicted") == ["politics"] * 5


def test_single_headline_is_assigned_a_topic(spark, tmp_path):
    articles = make_articles_df(
        spark, tmp_path, [article("Banjir kota"), article("BANJIR kota"), article("di")]
    )
    expected = {
        "headline": "banjir kota",
        "article_count": 2,
        "topic_id": 0,
        "topic_words": ["banjir", "kota"],
    }
    assert_same_rows(topics.discover_topics(articles, f"{tmp_path}/model"), [expected])


def test_forecast_has_no_leakage_from_test_week(spark, data_dir, tmp_path):
    series = volume.hourly_series(read_articles(spark, data_dir))
    perturbed = series.withColumn(
        "actual_count", when(col("is_test"), 999).otherwise(col("actual_count"))
    )
    forecasts = [
        collect_dicts(volume.forecast_series(df).drop("actual_count"))
        for df in (series, perturbed)
    ]
    assert_same_rows(*forecasts)
    untrained = volume.forecast_series(
        volume.hourly_series(make_articles_df(spark, tmp_path, [article("Banjir")]))
    )
    assert column(untrained, "forecast") == [0.0] * 168


def test_pickup_auc_beats_random_baseline_on_test_week(spark, large_dir, tmp_path):
    articles = read_articles(spark, large_dir)
    scored = pickup.train_and_score(articles, str(tmp_path))
    test_scores = sorted(
        (row.score, row.picked_up) for row in scored.filter("split = 'test'").collect()
    )
    positive_ranks = [
        rank for rank, (_, picked_up) in enumerate(test_scores) if picked_up
    ]
    auc = (
        sum(rank - i for i, rank in enumerate(positive_ranks))
        / len(positive_ranks)
        / (len(test_scores) - len(positive_ranks))
    )
    assert auc > 0.58 and 0 <= test_scores[0][0] and test_scores[-1][0] <= 1

    loaded_model = load_model(spark, str(tmp_path))
    rescored = pickup.score_pickup(
        pickup.with_split(pickup.first_appearances(articles)), loaded_model
    )
    assert pickup.evaluate_auc(rescored) == pytest.approx(auc, abs=0.005)


def test_synonyms_are_nearest_neighbours(spark, tmp_path):
    rng = random.Random(6)
    synonyms = {"naik": "melonjak", "banjir": "genangan", "menang": "unggul"}
    rows = [article(None), article("")]
    for word, synonym in synonyms.items():
        context_words = [f"{word}{i}x" for i in range(8)]
        for _ in range(60):
            texts = [
                " ".join([*rng.sample(context_words, 3), target])
                for target in (word, synonym)
            ]
            rows.append(article(texts[0], summary=texts[1]))
    thesaurus = collect_dicts(
        related_words.build_thesaurus(
            make_articles_df(spark, tmp_path, rows), f"{tmp_path}/model"
        )
    )

    nearest = {
        row["word"]: row["related_word"]
        for row in thesaurus
        if row["related_rank"] == 1
    }
    assert all(
        nearest[word] == synonym and nearest[synonym] == word
        for word, synonym in synonyms.items()
    )
    stored_profiles = related_words.profile_table(spark, f"{tmp_path}/model").read()
    assert_same_rows(related_words.find_related_words(stored_profiles), thesaurus)


def test_word_similarity_is_not_limited_to_top_contexts(spark, tmp_path):
    rows = [article(" ".join(f"lain{i}x{j}" for j in range(50))) for i in range(1000)]
    for word in ("naik", "melonjak"):
        context_counts = {f"{word}{i}x": 12 for i in range(10)} | {
            f"umum{i}": 6 for i in range(60)
        }
        rows += [
            article(f"{word} {context} {i}")
            for context, count in context_counts.items()
            for i in range(count)
        ]
    thesaurus = related_words.build_thesaurus(
        make_articles_df(spark, tmp_path, rows), f"{tmp_path}/model"
    )
    nearest = thesaurus.filter("word = 'naik' AND related_rank = 1").first()
    assert (nearest.related_word, nearest.shared_contexts) == ("melonjak", [])


def test_pickup_learns_rare_features_in_large_vocabulary(spark):
    common_df = spark.range(2100).selectExpr(
        "transform(sequence(0, 99), n -> 'common' || (id % 700 * 100 + n))",
        "id % 2 = 0",
    )
    rare_df = make_df(
        spark,
        "traits array<string>, picked_up boolean",
        [(["lucky"], True), (["unlucky"], False)],
    )
    positive, negative = pickup.score_pickup(
        rare_df, pickup.fit_pickup(rare_df.union(common_df))
    ).collect()
    assert positive.score > negative.score + 0.001
