"""Test language identification against a reference backoff implementation and on held-out documents."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from statistics import mean

import pytest

from broadsheet.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language,
)
from broadsheet.llm.queries import document_languages
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import table_rows

BACKOFF = ["word", 5, 4, 3, 2, 1]


def extract_words(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def features(word, level):
    if level == "word":
        return [word]
    padded = f" {word} " if level > 1 else word
    return [padded[start : start + level] for start in range(len(padded) - level + 1)]


def build_reference_identifier(labelled):
    counts = defaultdict(lambda: defaultdict(Counter))
    for _, text, language in labelled:
        for level in BACKOFF:
            counts[level][language].update(
                gram for word in extract_words(text) for gram in features(word, level)
            )
    total_counts = {
        (level, language): freqs.total()
        for level in BACKOFF
        for language, freqs in counts[level].items()
    }

    def score_word(word):
        for level in BACKOFF:
            if known := [
                gram
                for gram in features(word, level)
                if any(gram in freqs for freqs in counts[level].values())
            ]:
                return {
                    language: sum(
                        math.log(freqs[gram] / total_counts[level, language] or 1e-8)
                        for gram in known
                    )
                    / len(known)
                    for language, freqs in counts[level].items()
                }
        return None

    def identify(text):
        words = extract_words(text)
        if not words:
            return "und", 0
        scores = list(filter(None, map(score_word, words)))
        totals = {
            language: sum(score[language] for score in scores)
            for language in sorted(counts["word"])
        }
        best = max(totals, key=totals.get)
        normalizer = sum(
            math.exp((total - totals[best]) / math.sqrt(len(words)))
            for total in totals.values()
        )
        return best, len(scores) / len(words) / normalizer

    return identify


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, 20, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 10)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    ignored_rows = [
        (90, None, "xx"),
        (91, "", "yy"),
        (92, "unlabelled words", None),
        *labelled[:1] * 50,
    ]
    return fit_languages(documents(spark, labelled + ignored_rows, ", lang string"))


def test_predictions_match_reference_backoff(spark, labelled, model):
    rng = random.Random(1)
    texts = [
        generate_text(rng, length, language)
        for language in SYLLABLES
        for length in (1, 2, 9)
    ]
    texts += [
        labelled[1][1].upper(),
        "ж",
        "qqüqq",
        "漢字",
        f"{texts[2]} {texts[5]} 漢字",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(100)]
    identify = build_reference_identifier(labelled)
    actual = sorted(
        (repr(row[0]), *row[1:])
        for row in identify_languages(documents(spark, rows), model).collect()
    )
    assert model.languages == ["de", "en", "ru"]
    assert actual == [
        pytest.approx(row, abs=1e-4)
        for row in sorted((repr(doc_id), *identify(text)) for doc_id, text in rows)
    ]


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    rng = random.Random(2)
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    generate_text(rng, 5, "ru"),
                    generate_text(rng, 5),
                    "漢字 かな",
                    "1 2 3",
                    None,
                ]
            )
        ),
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1]


@pytest.mark.parametrize("bound", [{"texts_per_language": 1}, {"max_chars": 1}])
def test_training_sample_is_bounded_and_covers_every_language(spark, labelled, bound):
    small_model = fit_languages(documents(spark, labelled, ", lang string"), **bound)
    assert (
        small_model.languages == ["de", "en", "ru"]
        and len(small_model.tables[0].features) <= 3 * 20
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in table_rows(data_dir, "documents")}
    actual = document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in actual if row.held_out)
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in actual)


def test_empty_training_set(spark):
    empty_df = documents(spark, [], ", lang string")
    untrained_model = fit_languages(empty_df)
    assert identify_languages(empty_df, untrained_model).isEmpty()
    assert identify_languages(
        documents(spark, [(1, "text")]), untrained_model
    ).collect() == [(1, "und", 0.0)]
