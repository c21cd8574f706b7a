"""Exact k-nearest-neighbour search by cosine similarity, using matrix products of bounded-size blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, pmod, size, struct

from broadsheet.operators.ranking import top_k
from broadsheet.session import shuffle_partitions
from broadsheet.storage.scratch import materialize

BLOCK_VECTORS = 8192
_BLOCK_WEIGHTS = 2_000_000
_SLAB_VECTORS = 512


def nearest_by_cosine(
    vectors: DataFrame,
    dimensions: int,
    k: int,
    min_similarity: float,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find the ``k`` most similar ``other`` vectors per ``id``, with ``similarity`` (nine decimals) and ``rank``.

    Each sparse vector has ``weights`` at distinct indices (``slots``) below ``dimensions``; ``vectors`` is read twice.
    Ties go to the lowest ``other``. Blocks are cross-joined, but each block pair emits at most ``k`` rows per vector.
    Blocks are materialized once and read by each task that needs them, so disk usage is linear in the input size.
    """

    # Nested so they are pickled by value and executors do not need to import this package.
    def to_normalised_matrix(block: pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((block.num_rows, dimensions))
        rows = np.repeat(
            np.arange(block.num_rows), pc.list_value_length(block["slots"]).to_numpy()
        )
        matrix[rows, pc.list_flatten(block["slots"]).to_numpy()] = pc.list_flatten(
            block["weights"]
        ).to_numpy()
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-300)

    def search_block(
        queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> pa.RecordBatch:
        candidates = candidates.sort_by("id")
        query_matrix = to_normalised_matrix(queries)
        candidate_matrix = to_normalised_matrix(candidates).T
        top_indices = np.zeros(
            (len(query_matrix), min(k, candidates.num_rows)), np.int64
        )
        scores = np.zeros(top_indices.shape)
        for start in range(0, len(query_matrix), _SLAB_VECTORS):
            query_slice = slice(start, start + _SLAB_VECTORS)
            similarities = np.round(query_matrix[query_slice] @ candidate_matrix, 9)
            similarities[
                queries["id"].to_numpy()[query_slice, None]
                == candidates["id"].to_numpy()
            ] = -np.inf
            for rank in range(top_indices.shape[1]):
                best = np.arange(len(similarities)), similarities.argmax(axis=1)
                top_indices[query_slice, rank], scores[query_slice, rank] = (
                    best[1],
                    similarities[best],
                )
                similarities[best] = -np.inf
        rows, ranks = np.nonzero(scores >= min_similarity)
        columns = [
            queries["id"].take(rows),
            candidates["id"].take(top_indices[rows, ranks]),
            scores[rows, ranks],
        ]
        return pa.record_batch(columns, ["id", "other", "similarity"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pair in zip(batch["asking"], batch["offered"]):
                yield search_block(
                    *(
                        pa.RecordBatch.from_struct_array(block.values)
                        for block in block_pair
                    )
                )

    n_vectors, n_weights = vectors.agg(count("*"), F.sum(size("slots"))).first()
    min_blocks = max(n_vectors // block_vectors, (n_weights or 0) // _BLOCK_WEIGHTS) + 1
    n_blocks = max(min_blocks, math.isqrt(2 * shuffle_partitions(vectors.sparkSession)))
    slots = col("slots").cast(
        "array<smallint>" if dimensions <= 2**15 else "array<int>"
    )
    with_block_id = vectors.select(
        "id", slots, "weights", pmod(F.hash("id"), n_blocks).cast("int").alias("block")
    )
    grouped = with_block_id.repartitionById(n_blocks, "block").groupBy("block")
    blocks = materialize(
        grouped.agg(collect_list(struct("id", "slots", "weights"))).drop("block")
    )

    block_pairs = blocks.toDF("asking").crossJoin(
        blocks.toDF("offered").hint("shuffle_replicate_nl")
    )
    neighbours = block_pairs.mapInArrow(
        search_partition, "id bigint, other bigint, similarity double"
    )
    return top_k(neighbours, ["id"], [desc("similarity"), "other"], k, "rank")
