"""Graph clustering: connected components and community detection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from broadsheet.functions.aggregates import first_by
from broadsheet.operators.skew import repeated_lookup
from broadsheet.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_as_table,
)


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge ``a``, ``b`` into two directed edges with columns ``node`` and ``other``."""
    directions = array(
        struct(col("a").alias("node"), col("b").alias("other")),
        struct(col("b").alias("node"), col("a").alias("other")),
    )
    return edges.select("*", inline(directions)).drop("a", "b")


def canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and order each edge's endpoints so that ``a < b``."""
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 2_000_000
) -> DataFrame:
    """Label each integer ``node`` of the edges ``a``, ``b`` with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the connected node
    that comes first in a pseudo-random order, and the merged groups become the nodes of a smaller graph. The
    iteration count is logarithmic even for a long chain, and the graph never grows. Each task resolves
    components locally, one chunk of edges at a time, which eliminates most of those iterations.
    """
    levels: list[DataFrame] = []
    checkpointer = IterationCheckpointer()
    edges = checkpointer.pass_on(
        edges.select(col("a").cast("long"), col("b").cast("long"))
    )
    while not levels or not edges.isEmpty():
        candidates = _choose_representatives(edges, len(levels), edges_per_chunk)
        assignments = candidates.groupBy("node").agg(
            min_by("choice", "place").alias("component")
        )
        levels.append(materialize_as_table(assignments))
        contracted_edges = _relabel(_relabel(edges, "a", levels[-1]), "b", levels[-1])
        edges = checkpointer.pass_on(canonicalise_edges(contracted_edges).distinct())

    components = levels.pop()
    while levels:
        components = _relabel(levels.pop(), "component", components)
    return components


def extend_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update ``components`` with new ``edges``. Only cross-component edges need contracting."""
    cross_edges = canonicalise_edges(
        _relabel(_relabel(edges, "a", components), "b", components)
    )
    merged = connected_components(cross_edges.distinct())
    return _relabel(components, "component", merged).union(
        merged.join(components, "node", "left_anti")
    )


def _choose_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Per edge chunk, map each ``node`` to the connected node (``choice``) with the lowest hash (``place``)."""

    # Nested so they are pickled by value and executors do not need to import this package.
    def find_local_components(chunk: pa.Table) -> pa.RecordBatch:
        nodes = np.concatenate([chunk["a"], chunk["b"]])
        hashes, first_indices, endpoints = np.unique(
            np.concatenate([chunk["place_a"], chunk["place_b"]]),
            return_index=True,
            return_inverse=True,
        )
        root = np.arange(len(hashes))
        low, high = np.sort(endpoints.reshape(2, -1), axis=0)
        while (unmerged := low != high).any():
            np.minimum.at(root, high[unmerged], low[unmerged])
            while not np.array_equal(root, root[root]):
                root = root[root]
            low, high = np.sort([root[low[unmerged]], root[high[unmerged]]], axis=0)
        node_ids = nodes[first_indices]
        return pa.record_batch(
            {"node": node_ids, "choice": node_ids[root], "place": hashes[root]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            next_batches = islice(
                batches, edges_per_chunk // max(first_batch.num_rows, 1)
            )
            table = pa.Table.from_batches([first_batch, *next_batches])
            for start in range(0, table.num_rows, edges_per_chunk):
                yield find_local_components(table.slice(start, edges_per_chunk))

    hashed_edges = edges.withColumns(
        {f"place_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")}
    )
    return hashed_edges.mapInArrow(
        process_partition, "node bigint, choice bigint, place bigint"
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, if any. AQE handles join skew from hub nodes."""
    joined = df.join(
        components.select(col("node").alias(column), col("component").alias("_to")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_to", column)).select(*df.columns)


def propagate_labels(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Assign a ``community`` to each ``node`` of the undirected edges ``a``, ``b``, ``weight``, grouped by ``keys``.

    Uses label propagation (Raghavan, Albert and Kumara, 2007): each node adopts the label with the highest total
    weight among its neighbours, the lowest label on ties, until no label changes. A node also votes for its own
    label with its maximum edge weight. It can revisit a previous label only if that is lower than its current one,
    so it moves up to each label at most once, which prevents oscillation and guarantees convergence.
    """
    adjacency = symmetrise_edges(materialize(edges.select(*keys, "a", "b", "weight")))
    nodes = materialize(
        adjacency.groupBy(*keys, "node").agg(
            F.max("weight").alias("weight"), count("*").alias("degree")
        )
    )
    self_loops = nodes.withColumn("other", col("node"))
    labels = nodes.select(
        *keys, "node", col("node").alias("community"), array("node").alias("held")
    )
    # Integer weights sum to the same total in any order, which keeps tie-breaking deterministic.
    votes = adjacency.unionByName(self_loops.drop("degree")).withColumn(
        "weight", F.round(col("weight") * 1e6).cast("long")
    )
    node_state = when(col("node") == col("other"), struct("community", "held"))
    best_label = col("winner")
    current_label = col("own.community")
    seen_labels = col("own.held")
    should_update = (best_label < current_label) | ~array_contains(
        seen_labels, best_label
    )
    checkpointer = IterationCheckpointer()
    with repeated_lookup(
        votes, [*keys, "node"], self_loops, "degree", [*keys, "other"]
    ) as join_labels:
        while "moved" not in labels.columns or not labels.filter("moved").isEmpty():
            candidates = (
                join_labels(labels)
                .groupBy(*keys, "other", "community")
                .agg(F.sum("weight").alias("weight"), F.max(node_state).alias("own"))
                .groupBy(*keys, col("other").alias("node"))
                .agg(
                    first_by("community", -col("weight")).alias("winner"),
                    F.max("own").alias("own"),
                )
            )
            updates = {
                "community": when(should_update, best_label).otherwise(current_label),
                "held": array_union(seen_labels, array(best_label)),
            }
            labels = checkpointer.pass_on(
                candidates.withColumns(updates | {"moved": should_update}).drop(
                    "winner", "own"
                )
            )
    return labels.select(*keys, "node", "community")
