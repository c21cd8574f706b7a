"""Item co-occurrence counts and pairwise dot products of sparse feature profiles."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
)

from broadsheet.operators.skew import lookup_join
from broadsheet.session import shuffle_partitions

_TILE_ITEMS = 128
_BLOCK_OWNERS = 1_000
_SHARD_ENTRIES = 400_000
_SLAB_FEATURES = 2_048
_CHUNK_PAIRS = 2_000_000
_RUN_FIELDS = "together: bigint, high: bigint, lows: array<smallint>"


def frequent_pairs(
    itemsets: DataFrame, keys: Sequence[str], min_count: int
) -> DataFrame:
    """Find the pairs ``item_a < item_b`` that occur in at least ``min_count`` itemsets per group.

    ``itemsets`` must have a unique ``id`` and distinct ``items``, and is read twice. ``pair_count`` counts
    the itemsets containing both items; ``count_a`` and ``count_b`` count those containing each. Infrequent
    items are pruned before pairs are generated.
    """
    exploded = itemsets.select(*keys, "id", explode("items").alias("item"))
    frequent_items = (
        exploded.groupBy(*keys, "item").count().filter(col("count") >= min_count)
    )
    pruned = (
        lookup_join(exploded, frequent_items, [*keys, "item"], size="count")
        .groupBy(*keys, "id")
        .agg(sort_array(collect_list(struct("item", "count"))).alias("items"))
    )
    pairs = item_pairs(pruned, keys).select(
        *keys,
        col("item_a.item").alias("item_a"),
        col("item_b.item").alias("item_b"),
        col("item_a.count").alias("count_a"),
        col("item_b.count").alias("count_b"),
    )
    pair_counts = pairs.groupBy(*pairs.columns).agg(count("*").alias("pair_count"))
    return pair_counts.filter(col("pair_count") >= min_count)


def item_pairs(itemsets: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Generate all pairs ``item_a``, ``item_b`` from each row's ``items`` array, in array order.

    Intended for short arrays such as the words of a headline. Unusually long arrays are split into square
    tiles and distributed across tasks, so no single row expands to more than 128 x 128 pairs.
    """
    last_index = size("items") - 1
    tile_size = lit(_TILE_ITEMS)
    tiles = (
        itemsets.filter(last_index > 0)
        .withColumn("row", explode(sequence(lit(0), last_index, tile_size)))
        .withColumn("column", explode(sequence("row", last_index, tile_size)))
        .select(
            *keys,
            F.slice("items", col("row") + 1, tile_size).alias("left"),
            when(
                col("column") > col("row"),
                F.slice("items", col("column") + 1, tile_size),
            ).alias("right"),
        )
        .repartition(shuffle_partitions(itemsets.sparkSession))
    )
    right_items = coalesce("right", F.slice("left", col("pos") + 2, tile_size))
    exploded = tiles.select("*", posexplode("left").alias("pos", "item_a"))
    return exploded.select(*keys, "item_a", explode(right_items).alias("item_b"))


def cooccurrence_counts(pairs: DataFrame, expected_pairs: int) -> DataFrame:
    """Sum the count ``together`` per unordered pair and return it in both directions as ``node``, ``other``.

    ``pairs`` has integer columns ``a`` and ``b``, which must differ, and ``together``. Each task pre-aggregates one
    bounded chunk at a time and shuffles one row per node instead of one per pair. Within that row, neighbours with
    the same count and high bits are packed into a run at two bytes each. The result is partitioned by ``node``,
    with the partition count scaled to ``expected_pairs``, so grouping it by node needs no further shuffle.
    """
    pairs_per_chunk = _CHUNK_PAIRS

    # Nested so they are pickled by value and executors do not need to import this package.
    def sum_by_key(
        keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = keys.argsort()
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
        is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        return np.flatnonzero(np.concatenate([[True], is_boundary, [True]])).astype(
            np.int32
        )

    def encode_adjacency_lists(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        node_ids, node_indices = np.unique(
            endpoints.dictionary.to_numpy(), return_inverse=True
        )
        n_nodes = np.int64(len(node_ids))
        a, b = node_indices.astype(np.int32)[endpoints.indices.to_numpy()].reshape(
            2, -1
        )
        keys, counts = sum_by_key(
            np.minimum(a, b) * n_nodes + np.maximum(a, b), chunk["together"].to_numpy()
        )
        keys, counts = sum_by_key(
            np.concatenate([keys, keys % n_nodes * n_nodes + keys // n_nodes]),
            np.tile(counts, 2),
        )
        nodes = keys // n_nodes
        order = np.lexsort([counts, nodes])
        neighbours = node_ids[keys[order] % n_nodes]
        counts = counts[order]

        offsets = find_run_offsets(nodes, counts, neighbours >> 16)
        starts = offsets[:-1]
        low_bits = pa.ListArray.from_arrays(offsets, neighbours.astype(np.int16))
        runs = pa.StructArray.from_arrays(
            [counts[starts], neighbours[starts] >> 16, low_bits],
            ["together", "high", "lows"],
        )
        offsets = find_run_offsets(nodes[starts])
        return pa.record_batch(
            {
                "node": node_ids[nodes[starts[offsets[:-1]]]],
                "runs": pa.ListArray.from_arrays(offsets, runs),
            }
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield encode_adjacency_lists(
                pa.Table.from_batches(
                    [batch, *islice(batches, pairs_per_chunk // max(batch.num_rows, 1))]
                )
            )

    return (
        pairs.select(*(col(name).cast("long") for name in ("a", "b", "together")))
        .mapInArrow(encode_partition, f"node bigint, runs array<struct<{_RUN_FIELDS}>>")
        .repartition(
            max(
                shuffle_partitions(pairs.sparkSession),
                expected_pairs // pairs_per_chunk,
            ),
            "node",
        )
        .select("node", inline("runs"))
        .withColumn("low", explode("lows"))
        .withColumn(
            "other", shiftleft("high", 16) + col("low").cast("long").bitwiseAND(0xFFFF)
        )
        .groupBy("node", "other")
        .agg(F.sum("together").alias("together"))
    )


def profile_dot_products(entries: DataFrame) -> DataFrame:
    """Compute the ``shared`` feature count and ``dot`` product for pairs ``owner_a < owner_b`` with a common feature.

    ``entries`` has one row per string ``owner`` and ``feature`` with a ``weight``, and is read twice. A
    self-join on feature would emit every owner pair for every feature. Instead, owners are hashed into blocks
    and features into shards; each task multiplies the matrices of two blocks for one shard and emits one
    partial sum per owner pair.
    """
    entry_count, owner_count = entries.agg(
        count("*"), approx_count_distinct("owner")
    ).first()
    n_blocks = max(1, math.ceil(owner_count / _BLOCK_OWNERS))
    n_shards = max(1, math.ceil(2 * entry_count / n_blocks / _SHARD_ENTRIES))
    batch_size = _SLAB_FEATURES

    # Nested so it is pickled by value and executors do not need to import this package.
    def multiply_blocks(key: tuple, table: pa.Table) -> pa.Table:
        owners = table["owner"].combine_chunks().dictionary_encode()
        owner_indices = owners.indices.to_numpy()
        feature_indices = (
            table["feature"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        weights = table["weight"].to_numpy()
        n_owners = len(owners.dictionary)
        dot = np.zeros((n_owners, n_owners))
        shared = np.zeros((n_owners, n_owners), np.int64)
        for start in range(0, feature_indices.max() + 1, batch_size):
            in_batch = (feature_indices >= start) & (
                feature_indices < start + batch_size
            )
            matrix = np.zeros((batch_size, n_owners))
            indicator = np.zeros((batch_size, n_owners), np.float32)
            matrix[feature_indices[in_batch] - start, owner_indices[in_batch]] = (
                weights[in_batch]
            )
            indicator[feature_indices[in_batch] - start, owner_indices[in_batch]] = 1
            dot += matrix.T @ matrix
            shared += (indicator.T @ indicator).astype(np.int64)
        block_ids = np.zeros(n_owners, np.int32)
        block_ids[owner_indices] = table["block"].to_numpy()
        left, right = np.nonzero(np.triu(shared, 1))
        if key[0] != key[1]:
            is_cross_block = block_ids[left] != block_ids[right]
            left = left[is_cross_block]
            right = right[is_cross_block]
        owner_names = owners.dictionary
        columns = [
            owner_names.take(left),
            owner_names.take(right),
            shared[left, right],
            dot[left, right],
        ]
        return pa.table(columns, names=["one", "other", "shared", "dot"])

    replicated_entries = entries.select(
        "owner",
        "feature",
        col("weight").cast("double"),
        pmod(F.hash("owner"), lit(n_blocks)).alias("block"),
        pmod(F.hash("feature"), lit(n_shards)).alias("shard"),
        explode(sequence(lit(0), lit(n_blocks - 1))).alias("partner"),
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    partial_sums = replicated_entries.groupBy("low", "high", "shard").applyInArrow(
        multiply_blocks, "one string, other string, shared bigint, dot double"
    )
    return partial_sums.groupBy(
        least("one", "other").alias("owner_a"),
        greatest("one", "other").alias("owner_b"),
    ).agg(F.sum("shared").alias("shared"), F.sum("dot").alias("dot"))
