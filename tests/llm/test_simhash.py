"""Test SimHash grouping against an all-pairs comparison and exhaustively verify the covering guarantee."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
import xxhash

from broadsheet.llm.queries import simhash_components
from broadsheet.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_edges,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    to_sorted_tuples,
)
from tests.plain_python import components
from tests.support import make_df, table_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    group_by_fp = {
        fp: group
        for group in components(
            brute_force_hamming_pairs([fp for _, fp in fingerprints], 2)
        )
        for fp in group
    }

    def get_min_doc_id(fp):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if doc_id is not None and other in group_by_fp.get(fp, [fp])
            ),
            default=None,
        )

    return [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in fingerprints]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    texts = [
        "One",
        "one\x0bTWO",
        "ONE two",
        "one two",
        "É",
        *[generate_text(rng, 30)] * 40,
    ]
    for _ in range(4):
        texts.append(generate_text(rng, 700))
        for _ in range(12):
            texts.append(replace_random_words(rng, texts[-1], 1))
    return [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        *make_edge_case_rows(1000),
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_distance_at_each_level(distance):
    fixed_bits = 0
    for _ in range(2):
        masks, free_bits = covering_masks(distance, fixed_bits), [
            1 << bit for bit in range(64) if not fixed_bits >> bit & 1
        ]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, distance)
        )
        assert (
            all(mask & fixed_bits == fixed_bits for mask in masks)
            and len(masks) == 2 ** (distance + 1) - 1
        )
        fixed_bits = masks[-1]


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 256), (2, 4), (3, 16)])
def test_spanning_edges_preserve_connected_components(spark, distance, bucket_size):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(500)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    edges_df = spanning_edges(
        make_df(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
        distance,
        bucket_size,
    )
    assert components(edges_df.collect()) == components(
        brute_force_hamming_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force(spark, corpus, either_scale):
    actual = [
        (doc_id, fp % 2**64, group)
        for doc_id, fp, group in near_duplicate_groups(
            documents(spark, corpus)
        ).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_duplicate_groups(corpus)
    )
    assert len({group for *_, group in actual}) < len({fp for _, fp, _ in actual}) - 10


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs = documents(spark, corpus)
    deduped_df = drop_near_duplicates(docs)
    rows = deduped_df.select("doc_id", "text").collect()
    representatives = {
        (doc_id, fp)
        for doc_id, fp, group in reference_duplicate_groups(corpus)
        if doc_id == group
    }
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    ) == to_sorted_tuples(representatives)


def test_query_matches_reference_on_sample_data(spark, tiny_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in table_rows(tiny_dir, "documents")]
    expected = [
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in reference_duplicate_groups(rows)
    ]
    assert to_sorted_tuples(
        simhash_components(spark, tiny_dir).collect()
    ) == to_sorted_tuples(expected)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
