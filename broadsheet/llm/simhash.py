"""SimHash near-duplicate detection using covering locality-sensitive hashing, with no false negatives (Pagh, 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    min_by,
    struct,
    to_json,
)

from broadsheet.llm.frames import document_key, stored
from broadsheet.operators.components import connected_components
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import union_all
from broadsheet.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Maximum bucket size for pairwise fingerprint comparison. Larger buckets are split further.
BUCKET_SIZE = 256

_SEED = 42
_BUCKET_COLUMNS = ["mask", "masked"]


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a
    single shingle. A null text or a text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = (_fingerprint(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return compute_fingerprints(text.cast("binary"))


def covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``max_distance`` other bits are all unset in at least one.

    Each free bit is assigned a non-zero binary vector of length ``max_distance + 1``. Each such vector also defines
    a mask, which selects the bits whose vectors have an odd dot product with it. The vectors of ``max_distance``
    bits cannot span the space, so some mask is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    masks = (
        sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return [base_mask | int(np.uint64(mask).view(np.int64)) for mask in masks]


def spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints with the same connectivity as all matching pairs.

    Fingerprints that are equal under a covering mask share a bucket. Oversized buckets are split with further masks
    over the bits in which their members may differ. Each level halves those bits, so only a few levels are needed.
    Each bucket produces fewer edges than it has members.
    """
    # Any larger bucket has enough free bits for each mask to select at least one more.
    bucket_size = max(bucket_size, 2**max_distance)
    to_split, masks, buckets = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        refined_masks = create_map(
            *(
                lit(part)
                for mask in masks
                for part in (mask, covering_masks(max_distance, mask))
            )
        )
        members = to_split.withColumn(
            "mask",
            explode(refined_masks.cast("map<bigint, array<bigint>>")[col("mask")]),
        )
        members = members.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        if buckets:
            # Deduplicate, since different masks can be refined to the same mask.
            members = members.distinct()
        bucket_counts = (
            members.groupBy(*_BUCKET_COLUMNS).count().filter(col("count") > 1)
        )
        members = stored(
            lookup_join(members, bucket_counts, _BUCKET_COLUMNS, size="count")
        )
        within_limit = members.filter(col("count") <= bucket_size)
        buckets.append(
            within_limit.groupBy(*_BUCKET_COLUMNS).agg(
                collect_list("fingerprint").alias("members")
            )
        )
        to_split = members.filter(col("count") > bucket_size).select(
            "fingerprint", "mask"
        )
        masks = [row.mask for row in to_split.select("mask").distinct().collect()]
    return (
        union_all(buckets)
        .select("members")
        .mapInArrow(partial(_build_bucket_edges, max_distance), "a bigint, b bigint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, SimHash ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component's id is its smallest
    non-null ``doc_id``. Texts with no words all share one component. Duplicate rows are preserved.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group in ``near_duplicate_groups``, choosing the smallest ``doc_id``."""
    representatives = _with_representatives(docs, shingle_words, max_distance).filter(
        col("key") == col("leader")
    )
    keyed_rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    tiebreaker = to_json(col("row").dropFields("text"))
    deduplicated = top_k(keyed_rows, ["key"], [tiebreaker], 1, "copy")
    return deduplicated.join(
        representatives.select("key").distinct(), "key", "left_semi"
    ).select("row.*")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def _build_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest one in its connected component within the bucket."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for bucket in batch["members"]:
            members = np.sort(bucket.values.to_numpy())
            adjacency = (
                np.bitwise_count((members[:, None] ^ members).view(np.uint64))
                <= max_distance
            )
            root = np.arange(len(members))
            while (
                (min_root := np.where(adjacency, root, len(root)).min(axis=1)) < root
            ).any():
                root = min_root[min_root]
            edges.append(
                np.array([members[root], members])[:, members[root] != members]
            )
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document ``key``, ``fingerprint`` and its component's representative key (``leader``)."""

    def select_representative(key_column: str) -> Column:
        return min_by(
            key_column, struct(col(key_column)["doc_id"].isNull(), key_column)
        ).alias("leader")

    fingerprints = stored(
        docs.select(
            document_key().alias("key"),
            simhash(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    fingerprint_groups = stored(
        fingerprints.groupBy("fingerprint").agg(
            select_representative("key"), count("*").alias("copies")
        )
    )
    components = connected_components(
        spanning_edges(fingerprint_groups, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = fingerprint_groups.join(components, "fingerprint", "left").filter(
        "copies > 1 or component is not null"
    )
    duplicates = stored(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = duplicates.groupBy("component").agg(
        select_representative("leader"), count("*").alias("classes")
    )
    representative_lookup = lookup_join(
        duplicates.drop("leader"), representatives, ["component"], size="classes"
    )
    joined = lookup_join(
        fingerprints,
        representative_lookup.select("fingerprint", "leader", "copies"),
        ["fingerprint"],
        "left",
        size="copies",
    )
    return joined.select(
        "key", "fingerprint", coalesce("leader", "key").alias("leader")
    )
