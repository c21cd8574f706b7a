"""Test source mixing against a sequential earliest-deadline-first scheduler and verify its lag bound."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from broadsheet.llm.frames import with_row_number
from broadsheet.llm.mixing import flattened_weights, mix_sources, mixed_documents
from broadsheet.llm.pfair import pfair_slots
from broadsheet.llm.queries import source_mix
from tests.llm.corpus import documents


def earliest_deadline_first(shares, num_slots):
    weights = [Fraction(share, sum(shares)) for share in shares]
    counts = [0] * len(shares)
    for slot in range(num_slots):
        released = [
            source
            for source, weight in enumerate(weights)
            if math.floor(counts[source] / weight) <= slot
        ]
        source = min(
            released,
            key=lambda source: math.ceil((counts[source] + 1) / weights[source]),
        )
        yield slot, source, counts[source]
        counts[source] += 1


def compute_max_lag(schedule, weights):
    counts, lags = Counter(), []
    for prefix_length, source in enumerate(schedule, 1):
        counts[source] += 1
        lags += [
            abs(counts[name] - weight * prefix_length)
            for name, weight in weights.items()
        ]
    return max(lags)


def sourced(spark, source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return documents(
        spark,
        [(doc_id, None, source) for doc_id, source in enumerate(sources)],
        ", source string",
    )


@pytest.mark.parametrize("stretch", [1, 7, 64])
@pytest.mark.parametrize("seed", range(2))
def test_chunked_schedule_matches_sequential_schedule(spark, seed, stretch):
    rng = random.Random(seed)
    shares = [
        1,
        2,
        2,
        500 * seed + 2,
        *(rng.randint(1, 90) for _ in range(3 + 9 * seed)),
    ]
    actual = pfair_slots(spark, shares, 1500, stretch).collect()
    assert sorted(row[:3] for row in actual) == list(
        earliest_deadline_first(shares, 1500)
    )
    assert all(row.release <= row.slot < row.deadline for row in actual)


def test_every_prefix_is_within_one_block_of_target_mix(spark, either_scale):
    weights = {"web": 0.5, "books": 0.3, None: 0.2}
    docs = sourced(spark, {"web": 900, "books": 121, None: 200, "unwanted": 10})
    actual = mix_sources(docs, weights | {"absent": 9}, block_documents=4).collect()
    scheduled = sorted(
        (row for row in actual if row.slot is not None), key=lambda row: row.position
    )
    source_by_slot = {row.slot: row.source for row in scheduled}

    assert len(actual) == 1231 and list(source_by_slot) == list(range(103))
    assert compute_max_lag(source_by_slot.values(), weights) < 1
    assert Counter(row.source for row in scheduled)["books"] == 121
    assert len({row.position for row in scheduled}) == len(scheduled) == 4 * 103 - 3
    assert {row.source: row.target_weight for row in actual} == weights | {
        "unwanted": 0
    }


def test_default_weights_downsample_only_the_dominant_source(spark):
    source_counts = {"hot": 400, "middle": 100, "tiny": 1}
    assert flattened_weights(source_counts) == {"hot": 323, "middle": 100, "tiny": 1}
    docs = sourced(spark, source_counts)
    mixed_df = mixed_documents(docs)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and Counter(
        row.source for row in rows
    ) == flattened_weights(source_counts)
    assert (
        compute_max_lag(
            [row.source for row in rows], {"hot": 323 / 424, "middle": 100 / 424}
        )
        < 1
    )
    assert mixed_documents(docs.repartition(7)).collect() == rows


def test_duplicate_and_null_ids_are_scheduled_once(spark):
    rows = [
        (1, "a", "s"),
        (1, "a", "s"),
        (1, "b" * 10**6, "s"),
        (None, "", "s"),
        (1, None, None),
    ]
    actual = mix_sources(documents(spark, rows, ", source string")).collect()
    assert sorted(row.position for row in actual) == [0, 1, 2]


def test_row_numbering_spreads_identical_rows_across_partitions(
    spark, without_coalescing
):
    numbered_df = with_row_number(
        spark.range(0, 4000, 1, 8).selectExpr("'hot' AS key", "1 AS value"),
        "key",
        ["value"],
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(4000))
    assert len(numbered_df.inputFiles()) > 4


def test_query_schedules_all_documents_when_sources_are_balanced(spark, tiny_dir):
    actual = source_mix(spark, tiny_dir).orderBy("position").collect()
    assert [row.position for row in actual] == list(range(200))
    assert (
        compute_max_lag(
            [row.source for row in actual],
            {row.source: row.target_weight for row in actual},
        )
        < 1
    )


def test_empty_table_and_negative_weights(spark):
    assert mix_sources(sourced(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(sourced(spark, {"web": 1}), {"web": -1})
