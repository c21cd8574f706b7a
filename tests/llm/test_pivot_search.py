"""Test the pivot index against brute-force top-k search."""

import math

import duckdb
import numpy as np
import pytest

from broadsheet.llm.annuli import LOWEST_SCORE, Annuli
from broadsheet.llm.pivot_search import build_index, search
from broadsheet.llm.queries import nearest_embeddings
from broadsheet.sql import load_expected_sql
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns
from tests.support import make_df


def embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)
    )


def brute_force_top_k(rows, is_query, k):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in dict(
        sorted((row for row in quantized if is_query(row[0])), reverse=True)
    ).items():
        dot_products = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        ]
        scores = sorted(
            (-max(min(score, -LOWEST_SCORE), LOWEST_SCORE), vec_id)
            for score, vec_id in dot_products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def make_clustered_vectors(count):
    """Generate tight clusters with different norms, where a third of all vectors are identical."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(9, 5)) * rng.uniform(0.5, 1.5, size=(9, 1))
    vectors = centroids[rng.integers(9, size=count)] + rng.normal(
        0, 0.05, size=(count, 5)
    )
    vectors[::3] = vectors[0]
    return list(zip(range(-20, count), vectors.tolist()))


@pytest.mark.parametrize(
    "layout", [{}, {"pivots": 5, "sample_size": 30, "cell_components": 300}]
)
def test_search_matches_brute_force(spark, layout):
    edge_cases = [
        None,
        [],
        [1.0],
        [0.0] * 5,
        [1.0, None] + [0.0] * 3,
        [math.nan] * 5,
        [-math.inf] * 5,
        [-1e-9] * 5,
    ]
    rows = make_clustered_vectors(600) + [
        (1000 + 10 * i, vector) for i, vector in enumerate(edge_cases)
    ]
    rows += [(None, [9.0] * 5), rows[30], rows[31], (rows[40][0], rows[41][1])]
    df = embeddings(spark, rows)
    actual = search(
        build_index(df, **layout), df.filter("vec_id % 10 = 0"), k=5, annulus_vectors=8
    )
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(
        brute_force_top_k(rows, lambda vec_id: vec_id % 10 == 0, 5)
    )


def test_fewer_than_k_candidates_and_scores_exceeding_float_precision(spark):
    rows = [
        (0, [2.0**21 + 1 / 256, 1.0]),
        (1, [2.0**21 + 1 / 256, 0.0]),
        (2, [-3e38, 0.0]),
        (3, [3e38, 1.0]),
    ]
    df = embeddings(spark, rows)
    assert to_sorted_tuples(
        search(build_index(df), df, k=5).collect()
    ) == to_sorted_tuples(brute_force_top_k(rows, lambda _: True, 5))


def test_bounds_prune_most_annuli():
    angles = np.linspace(0, np.pi, 4000)
    vectors = np.floor(10_000 * np.column_stack([np.cos(angles), np.sin(angles)]))
    ids, queries = np.arange(4000), vectors[::100]
    annuli = Annuli(
        vectors[0], ids, vectors, np.linalg.norm(vectors - vectors[0], axis=1), size=40
    )
    _, _, scores = annuli.search(np.full(40, -1), queries, 3, np.full(40, LOWEST_SCORE))
    assert (scores.reshape(40, 3) == -np.sort(-queries @ vectors.T)[:, :3]).all()
    assert annuli.scored < 0.1 * 40 * 4000


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = connection.execute(
            load_expected_sql("nearest_embeddings")
        ).fetchall()
    assert expected and to_sorted_tuples(
        nearest_embeddings(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def test_empty_index(spark):
    assert search(
        build_index(embeddings(spark, [])), embeddings(spark, [(1, [1.0, 2.0])]), k=5
    ).isEmpty()
