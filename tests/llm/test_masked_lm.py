"""Test the masked language model's gradient, scoring and training."""

import math
import random
import re
from collections import Counter
from statistics import median

import numpy as np
import pyarrow as pa
import pytest

from broadsheet.llm.masked_lm import fit_masked_model, score_documents
from broadsheet.llm.queries import pseudo_likelihood_scores
from broadsheet.llm.window_network import NetworkConfig, WindowNetwork
from broadsheet.llm.words import iter_chunks, split_words
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import table_rows

SMALL_LAYOUT = NetworkConfig(inputs=64, radius=2, embedding=4, hidden=16, classes=24)


def tokens(text):
    return re.findall(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+", text or "")


def make_sequential_text(start, length=200):
    """Generate synthetic text in which each word is predictable from its neighbours."""
    number_words = "one two three four five six seven eight nine ten".split()
    return " ".join(number_words[(start + step) % 10] for step in range(length))


@pytest.fixture(scope="module")
def corpus():
    return [
        (doc_id, make_sequential_text(doc_id, 400 + doc_id)) for doc_id in range(600)
    ] + make_edge_case_rows(1000)


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_masked_model(
        documents(spark, corpus), SMALL_LAYOUT, learning_rate=0.03, common_tokens=100
    )


def test_batch_tokenization_matches_per_text_tokenization():
    texts = ["", "Don't  stop—né 3.14x ж🙂!", " ", "ab", "cd", "_"]
    actual = []
    for chunk in iter_chunks([pa.record_batch({"text": texts})], size=4):
        vocabulary, indices, offsets = split_words(chunk["text"])
        actual += [
            vocabulary.take(indices[start:end]).to_pylist()
            for start, end in zip(offsets, offsets[1:])
        ]
    assert actual == list(map(tokens, texts))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = SMALL_LAYOUT.initial_weights(np.full(24, 1 / 24), 0).astype(np.float64)
    context = rng.integers(64, size=(50, 4))
    target = rng.integers(24, size=50)

    def loss(perturbed_weights):
        return (
            -WindowNetwork(SMALL_LAYOUT, perturbed_weights)
            .log_probabilities(context, target)
            .mean()
        )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert WindowNetwork(SMALL_LAYOUT, weights).gradient(
        context, target
    ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_scores_sum_token_log_likelihoods_using_full_corpus_counts(
    spark, corpus, model
):
    counts = Counter(token for _, text in corpus for token in tokens(text))
    assert dict(model.vocabulary.collect()) == counts and len(
        model.coding.common
    ) < len(counts)
    assert model.class_sizes.sum() == counts.total() + SMALL_LAYOUT.classes

    def log_likelihood(text):
        words = split_words(pa.array([text]))
        context, target = model.coding.examples(
            words, model.coding.ranks(words.vocabulary)
        )
        in_class_probs = [
            counts.get(token, 1) for token in tokens(text)
        ] / model.class_sizes[target]
        return (
            WindowNetwork(SMALL_LAYOUT, model.weights).log_probabilities(
                context, target
            )
            + np.log(in_class_probs)
        ).sum()

    rows = [*corpus[595:], (2000, "one neverseen three")]
    expected = sorted(
        (
            doc_id or -1,
            len(tokens(text)),
            sum(map(str.isalpha, tokens(text))),
            log_likelihood(text) if tokens(text) else 0,
        )
        for doc_id, text in rows
    )
    actual = score_documents(documents(spark, rows), model).collect()
    assert sorted((row[0] or -1, *row[1:4]) for row in actual) == [
        pytest.approx(row, rel=1e-4) for row in expected
    ]
    for row in actual:
        expected_perplexity = (
            pytest.approx(math.exp(-row.log_likelihood / row.n_words))
            if row.n_words
            else None
        )
        assert row.pseudo_perplexity == expected_perplexity


def test_learns_bidirectional_context_and_masks_target_token(spark, model):
    shuffled = " ".join(random.Random(0).sample(make_sequential_text(0).split(), 200))
    scores = (
        score_documents(
            documents(spark, [(0, make_sequential_text(3)), (1, shuffled)]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert scores[0].pseudo_perplexity < 2 < 10 < scores[1].pseudo_perplexity

    words = split_words(pa.array(["one two three four five", "one two nine four five"]))
    context, _ = model.coding.examples(words, model.coding.ranks(words.vocabulary))
    assert [(context[pos] == context[5 + pos]).all() for pos in range(5)] == [
        False,
        False,
        True,
        False,
        False,
    ]


def test_query_scores_all_tokens_and_gives_low_quality_documents_higher_perplexity(
    spark, data_dir
):
    scores = {
        row.doc_id: row for row in pseudo_likelihood_scores(spark, data_dir).collect()
    }
    token_counts = {
        doc["doc_id"]: len(tokens(doc["text"]))
        for doc in table_rows(data_dir, "documents")
    }
    assert {doc_id: row.n_tokens for doc_id, row in scores.items()} == token_counts
    assert all(row.log_likelihood < 0 for row in scores.values())
    labels = table_rows(data_dir, "labels")
    low_quality, high_quality = (
        [
            scores[row["doc_id"]].pseudo_perplexity
            for row in labels
            if row["quality"] == q
        ]
        for q in (0, 1)
    )
    assert median(low_quality) > 1.5 * median(high_quality)


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert score_documents(empty_df, fit_masked_model(empty_df, phases=[1])).isEmpty()
