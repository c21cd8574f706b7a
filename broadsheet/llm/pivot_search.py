"""Exact top-k inner product search over a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are hash-partitioned
into cells according to their count, which spreads skewed pivots across tasks. Queries run in blocks over two passes:
the first searches one cell of the nearest pivot to get a score threshold, the second only cells that could reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from broadsheet.llm.annuli import (
    ANNULUS_VECTORS,
    LOWEST_SCORE,
    Annuli,
    can_reach_score,
    score_upper_bound,
)
from broadsheet.llm.frames import stored
from broadsheet.operators.ranking import top_k

SCALE = 256

# Approximate number of vector components per cell. A query block holds about a quarter as many.
CELL_COMPONENTS = 2**22


@dataclass(frozen=True)
class _Pivots:
    """Per-pivot coordinates and cell count, with the distance range and maximum norm of the assigned vectors."""

    points: np.ndarray
    cells: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Materialised ``entries`` (``vec_id``, ``vector``, ``pivot``, ``distance``) and their per-pivot bounds."""

    entries: DataFrame
    pivots: _Pivots
    scale: float
    cell_vectors: int


def build_index(
    embeddings: DataFrame,
    scale: float = SCALE,
    pivots: int = 64,
    sample_size: int = 4096,
    cell_components: int = CELL_COMPONENTS,
) -> PivotIndex:
    """Index each ``embedding`` by ``vec_id``, quantising each component ``x`` to ``floor(scale * x)``.

    Pivots are fitted with k-means on at most ``sample_size`` vectors; they affect performance but not results.
    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors are
    zero-padded. Duplicate rows are indexed separately.
    """
    vectors = _quantise_vectors(embeddings, scale)
    count, dimensions = vectors.select(F.count("*"), F.max(size("vector"))).first()
    sampled_vectors = vectors.sample(min(sample_size / max(count, 1), 1.0), seed=0)
    sample = sampled_vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    points = _k_means(_to_matrix(sample["vector"], dimensions or 1), pivots)
    entries = stored(_with_nearest_pivot(vectors, points))

    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    pivot_stats = np.zeros((len(points), 4))
    aggregates = entries.groupBy("pivot").agg(
        F.count("*"), F.min("distance"), F.max("distance"), F.max(norm)
    )
    for pivot, *stats in aggregates.collect():
        pivot_stats[pivot] = stats
    cell_vectors = max(cell_components // points.shape[1], 1)
    cell_counts = np.ceil(pivot_stats[:, 0] / cell_vectors).astype(np.int64)
    return PivotIndex(
        entries,
        _Pivots(points, cell_counts, *pivot_stats[:, 1:].T),
        scale,
        cell_vectors,
    )


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    annulus_vectors: int = ANNULUS_VECTORS,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are preprocessed like the indexed rows and deduplicated by id, keeping the smallest vector. Rows with
    the query's own id are excluded. Ties are broken by ascending ``vec_id``. Scores are clamped to the int64 range.
    """
    query_vectors = top_k(
        _quantise_vectors(queries, index.scale), ["vec_id"], ["vector"], 1, "copy"
    ).drop("copy")
    query_vectors = stored(
        _with_nearest_pivot(query_vectors, index.pivots.points).withColumnRenamed(
            "vec_id", "query_id"
        )
    )
    num_blocks = 4 * query_vectors.count() // index.cell_vectors + 1
    num_cells = lit(index.pivots.cells.clip(1).tolist())[col("pivot")]
    entries = index.entries.withColumn("cell", pmod(xxhash64("serial"), num_cells))
    entries = entries.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    query_vectors = query_vectors.withColumns(
        {
            "cell": pmod(xxhash64("query_id"), num_cells),
            "block": pmod(F.hash("query_id"), num_blocks),
        }
    )

    def search_cells(probes: DataFrame) -> DataFrame:
        points = index.pivots.points
        group_keys = ["pivot", "cell", "block"]
        cogrouped = entries.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
        return cogrouped.applyInArrow(
            lambda cell, block: _search_cell(points, k, annulus_vectors, cell, block),
            "query_id bigint, vec_id bigint, score bigint",
        )

    initial_hits = stored(
        search_cells(query_vectors.withColumn("floor", lit(LOWEST_SCORE)))
    )
    thresholds = initial_hits.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    with_thresholds = query_vectors.join(thresholds, "query_id", "left").withColumn(
        "floor", coalesce("floor", lit(LOWEST_SCORE))
    )
    remaining_probes = (
        with_thresholds.withColumn("home", struct("pivot", "cell"))
        .withColumn("pivot", explode(_candidate_pivots(index.pivots)))
        .withColumn("cell", explode(sequence(lit(0).cast("long"), num_cells - 1)))
        .filter(struct("pivot", "cell") != col("home"))
    )
    hits = initial_hits.union(
        search_cells(
            remaining_probes.select(
                "pivot", "cell", "block", "query_id", "vector", "floor"
            )
        )
    )
    return top_k(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def _quantise_vectors(embeddings: DataFrame, scale: float) -> DataFrame:
    """Scale and floor valid embeddings. Results stay doubles, which hold them exactly at any magnitude."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: F.abs(x) < float("inf"))
    quantised = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x).cast("double")).otherwise(x)
    )
    valid_rows = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_rows.select(col("vec_id").cast("long"), quantised.alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dimensions`` components."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix


def _nearest_pivot(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return ((points**2).sum(axis=1) - 2 * vectors @ points.T).argmin(axis=1)


def _k_means(sample: np.ndarray, num_clusters: int, iterations: int = 8) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = np.unique(sample[:num_clusters], axis=0)
    for _ in range(iterations):
        nearest = _nearest_pivot(sample, centroids)
        centroids = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return centroids


def _with_nearest_pivot(vectors: DataFrame, points: np.ndarray) -> DataFrame:
    schema = "vec_id bigint, vector array<double>, pivot bigint, distance double"
    return vectors.mapInArrow(partial(_assign_pivots, points), schema).withColumn(
        "serial", monotonically_increasing_id()
    )


def _assign_pivots(
    points: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], points.shape[1])
        nearest = _nearest_pivot(vectors, points)
        distance = np.linalg.norm(vectors - points[nearest], axis=1)
        yield batch.append_column("pivot", pa.array(nearest)).append_column(
            "distance", pa.array(distance)
        )


def _candidate_pivots(pivots: _Pivots) -> Column:
    """Return the pivots whose vectors could reach the score threshold (``floor``) for a query's ``vector``."""

    @arrow_udf("array<bigint>")
    def find_candidates(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        queries = _to_matrix(vectors, pivots.points.shape[1])
        pivot_stats = zip(pivots.points, pivots.inner, pivots.outer, pivots.longest)
        bounds = np.hstack(
            [score_upper_bound(queries, *stats) for stats in pivot_stats]
        )
        rows, pivot_ids = np.nonzero(
            can_reach_score(bounds, thresholds.to_numpy()[:, None]) & (pivots.cells > 0)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(queries) + 1)), pivot_ids
        )

    return find_candidates("vector", "floor")


def _search_cell(
    points: np.ndarray, k: int, annulus_vectors: int, cell: pa.Table, block: pa.Table
) -> pa.Table:
    hits = [np.empty(0, np.int64)] * 3
    if cell.num_rows and block.num_rows:
        pivot = points[cell["pivot"][0].as_py()]
        vectors = _to_matrix(cell["vector"], len(pivot))
        queries = _to_matrix(block["vector"], len(pivot))
        annuli = Annuli(
            pivot,
            cell["vec_id"].to_numpy(),
            vectors,
            cell["distance"].to_numpy(),
            annulus_vectors,
        )
        hits = annuli.search(
            block["query_id"].to_numpy(), queries, k, block["floor"].to_numpy()
        )
    return pa.table(list(hits), ["query_id", "vec_id", "score"])
