"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest
import xxhash

from broadsheet.llm import line_dedup
from broadsheet.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from broadsheet.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    to_sorted_tuples,
)
from tests.support import table_rows


def reference_line_dedup(rows, threshold):
    def sort_key(row):
        signed_hash = (
            xxhash.xxh64_intdigest((row[1] or "").encode(), 42) + 2**63
        ) % 2**64
        return row[0] is not None, row[0], signed_hash

    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_number, line in enumerate(lines):
            words = frozenset(re.findall("[^ \t\r]+", line.lower()))
            if words and any(
                denominator * len(words & other) >= numerator * len(words | other)
                for other in seen
            ):
                removed.append(line_number)
            seen.add(words)
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(lines),
            removed,
        )
    return [results[row] for row in rows]


@pytest.fixture(scope="module")
def corpus():
    """Build near-threshold variants of many lengths, a large near-duplicate cluster and small-vocabulary lines."""
    rng = random.Random(0)
    lines = []
    for length in [1, 2, 4, 5, 9, 10, 18, 40, 150, 600]:
        line = generate_text(rng, length)
        lines += [
            replace_random_words(rng, line, rng.randint(0, length // 7 + 1))
            for _ in range(8)
        ]
        lines += [
            line,
            f"{line} {generate_text(rng, length // 4)}",
            line.upper().replace(" ", " \t"),
        ]
    base_line = generate_text(rng, 20)
    lines += [
        replace_random_words(rng, base_line, rng.randint(0, 3)) for _ in range(200)
    ]
    lines += [
        " ".join(rng.choices("abcdefghij", k=rng.randint(1, 12))) for _ in range(200)
    ] + [""] * 20
    rng.shuffle(lines)
    return [
        (start - 50, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ] + make_edge_case_rows(1000)


def test_removes_only_later_duplicates(spark, corpus):
    assert to_sorted_tuples(
        find_duplicate_lines(documents(spark, corpus)).collect()
    ) == to_sorted_tuples(reference_line_dedup(corpus, 0.8))


def test_custom_threshold_with_hot_words_and_counter_collisions(
    spark, corpus, as_if_huge, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_COUNTERS", 2**12)
    monkeypatch.setattr(line_dedup, "_HOT_DOUBLINGS", 5)
    assert to_sorted_tuples(
        find_duplicate_lines(documents(spark, corpus), 0.6).collect()
    ) == to_sorted_tuples(reference_line_dedup(corpus, 0.6))


def test_stage_preserves_columns_and_drops_only_fully_duplicated_documents(spark):
    texts = ["a b c d", "new\nA b c d e\n\nnew", "a b c d e f\n", "a b c x", None, " "]
    docs = documents(spark, list(enumerate(texts)))
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [(0, "a b c d"), (1, "new\n"), (3, "a b c x"), (4, None), (5, " ")]
    assert to_sorted_tuples(deduped_df.select("doc_id", "text", "kept").collect()) == [
        (*row, "extra") for row in expected
    ]


def test_query_matches_reference_on_sample_data(spark, tiny_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in table_rows(tiny_dir, "documents")]
    expected = [
        (*row, ",".join(map(str, removed)), len(removed))
        for *row, removed in reference_line_dedup(rows, 0.8)
    ]
    assert to_sorted_tuples(
        deduplicated_lines(spark, tiny_dir).collect()
    ) == to_sorted_tuples(expected)


def test_empty_table_and_invalid_threshold(spark):
    assert find_duplicate_lines(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_duplicate_lines(documents(spark, []), 0)
