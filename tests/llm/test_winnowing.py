"""Test winnowing against a naive sliding-window implementation and verify its guarantees on injected passages."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from broadsheet.llm.winnowing import (
    RollingHash,
    fingerprint_documents,
    jaccard_similarity,
    window_minima,
    winnow,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from tests.support import make_df


def reference_window_minima(hashes, window_size):
    windows = (
        range(start, min(start + window_size, len(hashes)))
        for start in range(max(len(hashes) - window_size + 1, 1))
    )
    return sorted(
        {
            min(reversed(positions), key=lambda pos: hashes[pos] >> 32)
            for positions in windows
            if positions
        }
    )


def reference_fingerprint(text, ngram_size, window_size):
    hashes = RollingHash().of_grams(text or "", ngram_size)
    return [
        (int(hashes.view(np.int64)[pos]), pos)
        for pos in reference_window_minima(hashes.tolist(), window_size)
    ]


def test_window_minima_match_published_example():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98], np.uint64
    ) << np.uint64(32)
    assert window_minima(hashes, 4).tolist() == [3, 6, 8, 11, 15]


@pytest.mark.parametrize("window", [1, 2, 3, 7, 8, 500])
def test_ties_select_rightmost_minimum(window):
    hashes = np.random.default_rng(window).integers(
        4, size=200, dtype=np.uint64
    ) << np.uint64(62)
    assert window_minima(hashes, window).tolist() == reference_window_minima(
        hashes.tolist(), window
    )


def test_rolling_hashes_match_individual_ngram_hashes():
    text = generate_text(random.Random(0), 30, "ru") + "🙂\0\0" * 4
    expected = [
        RollingHash().of_grams(text[start : start + 6], 6)[0]
        for start in range(len(text) - 5)
    ]
    assert RollingHash().of_grams(text, 6).tolist() == expected
    assert len(set(expected)) == len(
        {text[start : start + 6] for start in range(len(text) - 5)}
    )


def test_document_fingerprints_match_reference(spark):
    rows = [(0, "a" * 40), (1, "abcd"), (2, "abcde"), *make_edge_case_rows(10)]
    actual = fingerprint_documents(documents(spark, rows), 5, 4).collect()
    expected = [(doc_id, reference_fingerprint(text, 5, 4)) for doc_id, text in rows]
    assert to_sorted_tuples(
        (doc_id, list(map(tuple, fp))) for doc_id, fp in actual
    ) == to_sorted_tuples(expected)
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_locates_long_shared_passages_and_ignores_short_ones(spark):
    rng = random.Random(1)

    def pad_with_noise(passage, alphabet):
        return passage.join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(2)
        )

    passages = [generate_text(rng, 30)[:length] for length in [80, 24] * 100]
    rows = [
        (
            passage,
            pad_with_noise(passage, "0123456789"),
            pad_with_noise(passage, "ABCDEFGHIJ"),
        )
        for passage in passages
    ]
    pairs_df = make_df(spark, "passage string, one string, other string", rows)
    for passage, left, right, left_fp, right_fp in pairs_df.select(
        "*", winnow("one"), winnow("other")
    ).collect():
        shifts = {
            pos - dict(right_fp)[hash_value]
            for hash_value, pos in left_fp
            if hash_value in dict(right_fp)
        }
        assert shifts == (
            {left.index(passage) - right.index(passage)}
            if len(passage) == 80
            else set()
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    first, second, third = (generate_text(rng, 1500) for _ in range(3))
    rows = [
        (first, first),
        (first + second, first + third),
        (first, second),
        (None, ""),
        (None, "x"),
    ]
    pairs_df = make_df(spark, "one string, other string", rows).select(
        winnow("one").alias("a"), winnow("other").alias("b")
    )
    actual = [
        value
        for (value,) in pairs_df.select(
            jaccard_similarity(col("a"), col("b"))
        ).collect()
    ]
    assert actual == [1, pytest.approx(1 / 3, abs=0.04), 0, 1, 0]
