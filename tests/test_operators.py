"""Test the generic operators against brute-force results, on both the default and the skewed-key code paths."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from operator import mul

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from broadsheet.operators import cooccurrence
from broadsheet.operators.components import (
    connected_components,
    canonicalise_edges,
    propagate_labels,
)
from broadsheet.operators.neighbours import nearest_by_cosine
from broadsheet.operators.ordered import (
    as_of_join,
    highest,
    latest,
    with_running_aggregates,
    total,
)
from broadsheet.operators.pagerank import pagerank
from broadsheet.operators.similarity import JaccardIndex
from broadsheet.operators.skew import lookup_join
from tests import plain_python
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    measure_shuffle_bytes,
)


def test_running_aggregates_match_brute_force(spark, either_scale):
    rng = random.Random(0)
    keys = ["hot"] * 150 + [None] * 40 + [f"key{i % 20}" for i in range(50)]
    rows = [
        (key, position, rng.choice([None, None, rng.randrange(-5, 50)]))
        for position, key in enumerate(keys)
    ]
    value_col = col("value")
    running_aggs = {
        "sum": total(value_col),
        "max": highest(value_col),
        "last": latest(value_col),
    }
    df = make_df(spark, "key string, place int, value long", rows)

    expected = []
    for key, position, row_value in rows:
        group = [
            (row[1], row[2]) for row in rows if row[0] == key and row[2] is not None
        ]
        preceding = [
            value for other_position, value in group if other_position < position
        ]
        aggs = {
            "sum": sum(preceding),
            "max": max(preceding, default=None),
            "last": preceding[-1] if preceding else None,
        }
        group_total = sum(value for _, value in group)
        expected.append(
            {
                "key": key,
                "place": position,
                "value": row_value,
                **aggs,
                "all": group_total,
            }
        )
    assert_same_rows(
        with_running_aggregates(
            df, ["key"], ["place"], running_aggs, {"all": total(value_col)}
        ),
        expected,
    )


def test_running_aggregates_split_skewed_group_across_tasks(
    spark, as_if_huge, without_coalescing
):
    df = spark.range(4000).withColumn("key", lit("hot"))
    ranked_df = with_running_aggregates(
        df, ["key"], ["id"], {"rank": total(lit(1))}
    ).filter("rank = id")
    rows_per_task = [
        row["count"]
        for row in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 4000 and max(rows_per_task) < 2500


def test_as_of_join_matches_latest_row_at_or_before_probe_time(spark, either_scale):
    history_df = make_df(
        spark,
        "key int, time int, tie int",
        [(1, 10, 1), (1, 10, 3), (1, 10, 2), (1, 20, 0), (2, 0, 9)],
    )
    probes_df = make_df(
        spark,
        "key int, time int, name string",
        [(1, 9, "a"), (1, 10, "b"), (1, 25, "c"), (3, 5, "d")],
    )
    joined_df = as_of_join(probes_df, history_df, ["key"], "time", "tie")
    assert {row.name: row.tie for row in joined_df.collect()} == {
        "a": None,
        "b": 3,
        "c": 0,
        "d": None,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_scale, how):
    df = make_df(
        spark,
        "key int, n int",
        [(key, n) for n, key in enumerate([1] * 30 + [None] * 9 + [2, 3] + [4] * 9)],
    )
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(1, "one"), (1, "uno"), (2, "two"), (None, "none"), (5, "five")],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_dicts(df.join(lookup_df, "key", how)),
    )


def test_large_lookup_join_splits_skewed_key_without_broadcast(
    spark, as_if_huge, without_coalescing
):
    df = spark.range(4000).withColumn("key", col("id") - col("id"))
    joined_df = lookup_join(df, spark.range(10).toDF("key"), ["key"])
    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 4000 and max(rows_per_task) < 2500
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_item_pairs_emits_each_pair_once_for_long_arrays(spark):
    arrays = [list(range(300)), [], [1], [5, 6], list(range(129))]
    pairs_df = cooccurrence.item_pairs(
        make_df(spark, "items array<int>", [(items,) for items in arrays])
    )
    assert Counter(map(tuple, pairs_df.collect())) == Counter(
        pair for items in arrays for pair in combinations(items, 2)
    )


def test_profile_dot_products_across_blocks_and_shards(spark, monkeypatch):
    for name, value in {
        "_BLOCK_OWNERS": 5,
        "_SHARD_ENTRIES": 40,
        "_SLAB_FEATURES": 4,
    }.items():
        monkeypatch.setattr(cooccurrence, name, value)
    rng = random.Random(2)
    profiles = {
        f"o{i}": {f"f{j}": rng.randint(1, 9) for j in rng.sample(range(60), 8)}
        for i in range(17)
    }
    entries = [
        (owner, *entry)
        for owner, profile in profiles.items()
        for entry in profile.items()
    ]
    expected = [
        {
            "owner_a": a,
            "owner_b": b,
            "shared": len(shared),
            "dot": float(sum(left[f] * right[f] for f in shared)),
        }
        for (a, left), (b, right) in combinations(sorted(profiles.items()), 2)
        if (shared := left.keys() & right.keys())
    ]
    products_df = cooccurrence.profile_dot_products(
        make_df(spark, "owner string, feature string, weight long", entries)
    )
    assert_same_rows(products_df, expected)


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        [(i, i + 1) for i in range(400)]
        + [(1000, 1000 + i) for i in range(1, 200)]
        + [(-1, -2), (-2, -1)]
    )
    random.Random(3).shuffle(edges)
    actual = collect_dicts(
        connected_components(
            make_df(spark, "a long, b long", edges), edges_per_chunk=10
        )
    )
    assert len(actual) == 603
    assert plain_python.group_by_label(
        actual, "node", "component"
    ) == plain_python.components(edges)


def test_label_propagation_separates_cliques_joined_by_a_weak_edge(spark):
    cliques = [frozenset("abcd"), frozenset("wxyz"), frozenset("mn")]
    edges = [
        (a, b, 1.0) for clique in cliques for a, b in combinations(sorted(clique), 2)
    ] + [("d", "w", 0.5)]
    labels = collect_dicts(
        propagate_labels(make_df(spark, "a string, b string, weight double", edges))
    )
    assert plain_python.group_by_label(labels, "node", "community") == set(cliques)


def test_label_propagation_converges_on_long_chain_and_bipartite_graph(spark):
    chain = [(node, node + 1) for node in range(14)]
    bipartite = [(a, b) for a in range(20, 28, 2) for b in range(21, 28, 2)]
    edges = [(a, b, 1 - a / 100) for a, b in chain] + [
        (a, b, 1.0) for a, b in bipartite
    ]
    labels = collect_dicts(
        propagate_labels(make_df(spark, "a int, b int, weight double", edges))
    )
    assert plain_python.group_by_label(
        labels, "node", "community"
    ) == plain_python.components(chain + bipartite)


@pytest.mark.parametrize("shape", ["mixed", "single edge"])
def test_pagerank_converges_to_exact_solution(spark, either_scale, shape):
    weights = {(0, 1): 1}
    if shape == "mixed":
        rng = random.Random(4)
        weights = {
            tuple(rng.sample(range(30), 2)): rng.randint(1, 5) for _ in range(90)
        }
        weights |= {(3, 50): 2, (50, 51): 1, (51, 50): 1, (4, 60): 1} | {
            (leaf, 5): 1 for leaf in range(70, 90)
        }
    scores_df = pagerank(
        make_df(
            spark,
            "node int, other int, weight long",
            [(*edge, n) for edge, n in weights.items()],
        )
    )
    assert dict(scores_df.select("node", "score").collect()) == pytest.approx(
        plain_python.pagerank(weights), rel=2e-8
    )


@pytest.fixture(scope="module")
def word_sets():
    """Return set variants in every size class, plus large groups of near-duplicate and loosely similar sets."""
    rng = random.Random(5)
    sets = []
    for size in [4, 4, 5, 7, 10, 15, 16, 17, 20, 30, 125, 131, 170]:
        base = rng.sample(range(400), size + size // 3)
        sets += [
            set(rng.sample(base, rng.randint(max(4, size - size // 4), len(base))))
            for _ in range(5)
        ]
    sets += [{501, 502, 503, 504, 505, 1000 + i} for i in range(40)] + [
        {601, 602, 603, 604}
    ] * 12
    sets += [
        set(rng.sample(range(700, 712), rng.randint(4, 7))) for _ in range(120)
    ] + [{1, 2}, {1, 2}]
    return {key: (items, rng.randrange(-60, 60)) for key, items in enumerate(sets)}


def make_sets_df(spark, word_sets):
    rows = [
        (key, [f"w{item}" for item in items], time)
        for key, (items, time) in word_sets.items()
    ]
    return make_df(spark, "id long, items array<string>, at long", rows)


@pytest.mark.parametrize("crowd_size", [3, 1000])
def test_clusters_are_exact_regardless_of_large_bucket_threshold(
    spark, word_sets, crowd_size
):
    pairs = plain_python.similar_pairs(
        {key: items for key, (items, _) in word_sets.items()}, Fraction(3, 5)
    )
    edges = [(a, b) for a, b in pairs if abs(word_sets[a][1] - word_sets[b][1]) <= 25]
    clusters_df = JaccardIndex(
        make_sets_df(spark, word_sets),
        Fraction(3, 5),
        max_gap=25,
        crowd_size=crowd_size,
    ).clusters()
    assert plain_python.group_by_label(
        collect_dicts(clusters_df), "id", "cluster"
    ) == plain_python.components(edges)


def brute_force_neighbours(sets, k):
    return [
        {"id": key, "other": other, "similarity": similarity, "rank": rank}
        for key, neighbours in plain_python.neighbour_lists(
            plain_python.similar_pairs(sets, Fraction(1, 2))
        ).items()
        for rank, (other, similarity) in enumerate(neighbours[:k], 1)
    ]


def test_nearest_sets_are_exact_in_large_buckets(spark, word_sets, either_scale):
    nearest_df = JaccardIndex(
        make_sets_df(spark, word_sets), Fraction(1, 2), crowd_size=4
    ).nearest(3)
    assert_same_rows(
        nearest_df,
        brute_force_neighbours(
            {key: items for key, (items, _) in word_sets.items()}, 3
        ),
    )


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Split large buckets into many tiles that mix sets with inlined items and sets too long to inline."""
    monkeypatch.setattr("broadsheet.operators.similarity._TILE_MEMBERS", 3)
    monkeypatch.setattr("broadsheet.operators.similarity._TILE_SET_ITEMS", 6)


def test_nearest_sets_are_exact_across_many_tiles(spark, word_sets, tiny_tiles):
    short_sets = {key: row for key, row in word_sets.items() if len(row[0]) < 10}
    nearest_df = JaccardIndex(
        make_sets_df(spark, short_sets), Fraction(1, 2), crowd_size=4
    ).nearest(1)
    assert_same_rows(
        nearest_df,
        brute_force_neighbours(
            {key: items for key, (items, _) in short_sets.items()}, 1
        ),
    )


def test_tie_breaking_is_consistent_around_large_bucket_threshold(spark):
    sets = {
        key: {-size, -2 * size, -3 * size, -4 * size, key}
        for size in (64, 65)
        for key in range(100 * size, 101 * size)
    }
    nearest_df = JaccardIndex(
        make_sets_df(spark, {key: (items, 0) for key, items in sets.items()}),
        Fraction(1, 2),
    ).nearest(5)
    assert_same_rows(nearest_df, brute_force_neighbours(sets, 5))


def test_comparisons_scale_linearly_in_large_bucket_of_dissimilar_sets(
    spark, monkeypatch
):
    """Use duplicate pairs that all share their three rarest items; filler sets make the other items more frequent."""
    original_verify = JaccardIndex._verified
    comparison_counts = Counter()
    for size in (100, 200):
        sets = [
            {-1, -2, -3, *range(key // 2 * 7, key // 2 * 7 + 7)} for key in range(size)
        ]
        bucket_df = make_sets_df(
            spark, {key: (items, 0) for key, items in enumerate(sets)}
        )
        filler_df = spark.range(size, size + size * size * 7 // 2).selectExpr(
            "id", f"array('w' || id % {size * 7 // 2})", "0"
        )

        def verify_spy(self, candidates, size=size):
            comparison_counts[size] += canonicalise_edges(candidates).distinct().count()
            return original_verify(self, candidates)

        monkeypatch.setattr(JaccardIndex, "_verified", verify_spy)
        assert (
            JaccardIndex(bucket_df.union(filler_df), Fraction(1, 2)).nearest(5).count()
            == size
        )
    assert comparison_counts == {100: 50, 200: 100}


def test_sets_are_compared_without_shuffling_each_signature(spark):
    """Use near-duplicate pairs of 16-item sets, where each set has 165 eight-byte signatures."""
    rng = random.Random(8)
    bases = [rng.sample(range(2000), 17) for _ in range(1000)]
    sets_df = make_sets_df(
        spark, {key: (bases[key // 2][key % 2 :][:16], 0) for key in range(2000)}
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: JaccardIndex(sets_df, Fraction(1, 2)).nearest(5)
    )
    assert_same_rows(
        actual,
        [
            {"id": key, "other": key ^ 1, "similarity": 15 / 17, "rank": 1}
            for key in range(2000)
        ],
    )
    assert shuffle_bytes < 2000 * 165 * 8


def test_clusters_of_overlapping_spans_are_exact(spark, word_sets):
    pairs = plain_python.similar_pairs(
        {key: items for key, (items, _) in word_sets.items()}, Fraction(3, 5)
    )
    day_by_id = {key: time % 3 for key, (_, time) in word_sets.items()}
    edges = [
        ((a, i), (b, j))
        for a, b in pairs
        for i in (0, 1)
        for j in (0, 1)
        if day_by_id[a] + i == day_by_id[b] + j
    ]
    sets_df = make_sets_df(
        spark, {key: (items, day_by_id[key]) for key, (items, _) in word_sets.items()}
    )
    clusters_df = JaccardIndex(
        sets_df, Fraction(3, 5), max_gap=1, crowd_size=12
    ).clusters_per_span([col("at"), col("at") + 1])
    members = [
        {"member": (row.id, row.span), "cluster": row.cluster}
        for row in clusters_df.collect()
    ]
    assert plain_python.group_by_label(
        members, "member", "cluster"
    ) == plain_python.components(edges)


def test_cosine_neighbours_across_blocks(spark):
    rng = random.Random(7)
    vectors = [[rng.randint(-2, 2) for _ in range(4)] for _ in range(90)] + [[0] * 4]
    expected = []
    for key, vector in enumerate(vectors):
        cosines = (
            sum(map(mul, vector, other))
            / (math.hypot(*vector) * math.hypot(*other) or 1)
            for other in vectors
        )
        ranked = sorted(
            (-round(cosine, 9), other)
            for other, cosine in enumerate(cosines)
            if other != key and cosine > 0.55
        )
        for rank, (cosine, other) in enumerate(ranked[:3], 1):
            expected.append(
                {"id": key, "other": other, "similarity": -cosine, "rank": rank}
            )
    rows = [(key, list(range(4)), vector) for key, vector in enumerate(vectors)]
    vectors_df = make_df(spark, "id long, slots array<int>, weights array<float>", rows)
    assert_same_rows(
        nearest_by_cosine(vectors_df, 4, 3, 0.55, block_vectors=16), expected
    )
