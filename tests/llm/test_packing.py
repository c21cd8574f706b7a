"""Test sequence packing: token IDs, least-squares optimality conditions and lossless round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from broadsheet.llm.packing import assemble_sequences, pack_pieces
from broadsheet.llm.patterns import fit_repeats, enumerate_full_patterns, plan_patterns
from broadsheet.llm.queries import packed_pieces
from broadsheet.llm.tokenizing import (
    WordwiseEncoder,
    default_tokenizer,
    tokenize_documents,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import make_df, table_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def split_into_chunks(token_ids, capacity):
    token_ids = [*token_ids, 2]
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    for chunk_index, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield chunk_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def reference_gapless_packing(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and end <= capacity
    return sequences


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def test_wordwise_encoder_matches_tokenizer(encode):
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r\x0b\x1c\x00\x85   　'sab7.é…🙂",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    encoder = WordwiseEncoder(
        Path(default_tokenizer()).read_text("utf-8"), remembered_words=500
    )
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
            map(encode, texts)
        )


@pytest.mark.parametrize("seed", range(4))
def test_fit_satisfies_least_squares_optimality_conditions(seed):
    histogram = np.append(
        0, np.random.default_rng(seed).integers(0, 10 ** (1 + 2 * seed), 60)
    )
    patterns = enumerate_full_patterns(60, 3)
    matrix = np.array([np.bincount(pattern, minlength=61) for pattern in patterns]).T[
        1:
    ]
    repeats = fit_repeats(patterns, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats) / histogram.max()
    assert len(set(map(tuple, patterns))) == 331 and (patterns.sum(axis=1) == 60).all()
    assert (
        (repeats >= 0).all()
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )


def test_plan_finds_a_perfect_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6 * 10**9, 6 * 10**9, 6 * 10**9, 12 * 10**9
    assert sum(count for _, count in plan_patterns(histogram, depth=4)) == 9 * 10**9
    assert best_fit_decreasing([51, 27, 26, 23, 23] * 6, 100) == 11


@pytest.mark.parametrize(
    "lengths", [range(1, 6), range(70, 129), range(1, 129), [43], []]
)
def test_plan_packs_each_item_exactly_once(lengths):
    items = random.Random(1).choices(lengths, k=900) if lengths else []
    plan = plan_patterns(np.bincount(np.array(items, int), minlength=129))
    assert Counter(
        length for pattern, count in plan for length in pattern * count
    ) == Counter(items)
    assert all(sum(pattern) <= 128 for pattern, _ in plan)
    assert sum(count for _, count in plan) <= 1.01 * best_fit_decreasing(items, 128)


def test_packing_round_trip_preserves_tokens(spark, encode, either_scale):
    rng = random.Random(2)
    rows = (
        [(doc_id, generate_text(rng, rng.randrange(40))) for doc_id in range(150)]
        + [(7, "same")] * 70
        + make_edge_case_rows(200)
    )
    rows += [
        (300 + num_words, " the" * num_words) for num_words in (62, 63, 64, 127, 128)
    ]
    pieces_df = with_clashing_columns(
        tokenize_documents(documents(spark, rows), capacity=64)
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    actual = packed_df.collect()
    assert packed_df.columns == pieces_df.columns
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in split_into_chunks(encode(text), 64)
    ]
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)

    expected_sequences = {
        seq_id: b"".join(row.ids for row in pieces)
        for seq_id, pieces in reference_gapless_packing(actual, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_query_needs_no_more_sequences_than_best_fit(spark, data_dir, encode):
    actual = packed_pieces(spark, data_dir).collect()
    expected = [
        (doc["doc_id"], *piece, zlib.crc32(token_bytes))
        for doc in table_rows(data_dir, "documents")
        for *piece, token_bytes in split_into_chunks(encode(doc["text"]), 1024)
    ]
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)
    assert len(reference_gapless_packing(actual, 1024)) <= best_fit_decreasing(
        [row.length for row in actual], 1024
    )


def test_empty_table_and_invalid_input(spark):
    empty_df = documents(spark, [])
    assert pack_pieces(tokenize_documents(empty_df)).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(spark, "doc_id long, length long", [(1, None), (2, 1025), (3, 5)])
        )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_documents(
            empty_df, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
