"""Build a global index of captures, sorted by URL key and time, using an external merge sort.

Each task sorts its index lines into a run, splits the run at the shards' range boundaries and shuffles it in
blocks. A shard receives its blocks sorted by the last line of the previous block in the same run, which is
exactly the order in which a k-way merge consumes them. It therefore buffers one block per run and never sorts lines.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    from_json,
    inline,
    lag,
    lit,
    lower,
    lpad,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from broadsheet.llm.frames import stored
from broadsheet.llm.loser_tree import merge_runs
from broadsheet.operators.skew import broadcast_if_small
from broadsheet.session import shuffle_partitions

BLOCK_LINES = 256

_DETAILS_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, file string, offset bigint, length bigint"
)
_BLOCKS_SCHEMA = "shard bigint, after string, lines array<string>, is_last boolean"
_SAMPLES_PER_SHARD = 32
_OUTPUT_BATCH_LINES = 10_000

# Captures a URL's host, port, and path with query, skipping the scheme, user info, leading www and fragment.
_URL_PATTERN = r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)(:\d+)?([^#]*)"


def url_key(url: Column) -> Column:
    """Convert a URL to a SURT-style key such as ``com,example)/a?b=1&c=2``, so that a site's URLs sort together.

    The URL is lowercased, its host is reversed and its query parameters are sorted. The scheme, user info, leading
    www, ports 80 and 443, trailing slash and fragment are dropped. Non-URL text is used as its own key, and null
    becomes an empty string.
    """
    url = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path_and_query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    path = regexp_replace(substring_index(path_and_query, "?", 1), "^/|/$", "")
    query = array_join(
        sort_array(split(regexp_extract(path_and_query, r"(?s)\?(.*)", 1), "&")), "&"
    )
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        concat_ws("?", path, nullif(query, lit(""))),
    )
    return when(url.rlike(_URL_PATTERN), key).otherwise(url)


def build_capture_index(
    captures: DataFrame, num_shards: int | None = None, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return the rows of ``read_archives`` without payloads, adding their ``url_key`` and global index position.

    ``position`` numbers all captures from 0, ordered by key, time, page id (nulls first) and location.
    ``capture_number`` numbers the captures of each key from 1. A null time is treated as the epoch. Shards are
    ranges of the full sort order, so a hot URL key is merged across multiple tasks. Duplicate rows are preserved.
    """
    details = to_json(
        struct(*(field.split()[0] for field in _DETAILS_SCHEMA.split(", ")))
    )
    time_key = _to_sortable_string(coalesce(unix_micros("captured_at"), lit(0)))
    line = concat_ws(
        " ",
        url_key(col("url")),
        time_key,
        coalesce(_to_sortable_string(col("page_id")), lit("-")),
        details,
    )
    lines = stored(captures.select(line.alias("line")))

    num_shards = num_shards or shuffle_partitions(captures.sparkSession)
    blocks = lines.sortWithinPartitions("line").mapInArrow(
        partial(
            _split_run_into_blocks, _sample_range_bounds(lines, num_shards), block_lines
        ),
        _BLOCKS_SCHEMA,
    )
    sorted_blocks = blocks.repartitionById(
        num_shards, col("shard").cast("int")
    ).sortWithinPartitions("shard", "after")
    merged = stored(
        sorted_blocks.mapInArrow(
            _merge_shards,
            "shard bigint, row bigint, url_key string, nth bigint, line string",
        )
    )

    parts = split("line", " ", 4)
    capture_offset = when(
        col("url_key") == col("first_key"), col("captures_before")
    ).otherwise(0)
    indexed = merged.join(
        broadcast_if_small(stored(_shard_offsets(merged))), "shard"
    ).select(
        (col("rows_before") + col("row")).alias("position"),
        "url_key",
        (capture_offset + col("nth")).alias("capture_number"),
        timestamp_micros(
            conv(parts[1], 16, -10).cast("long").bitwiseXOR(-(2**63))
        ).alias("captured_at"),
        from_json(parts[3], _DETAILS_SCHEMA).alias("details"),
    )
    return indexed.select(
        "position", "url_key", "capture_number", "captured_at", inline(array("details"))
    )


def _to_sortable_string(number: Column) -> Column:
    """Encode a signed 64-bit integer as an order-preserving hex string."""
    return lpad(F.hex(number.cast("long").bitwiseXOR(-(2**63))), 16, "0")


def _sample_range_bounds(lines: DataFrame, num_shards: int) -> list[str]:
    """Sample a few lines per shard and return boundaries that split the index into roughly equal ranges."""
    fraction = min(_SAMPLES_PER_SHARD * num_shards / max(lines.count(), 1), 1.0)
    sample = sorted(row.line for row in lines.sample(fraction, seed=0).collect())
    return [
        sample[len(sample) * shard // num_shards]
        for shard in range(1, num_shards)
        if sample
    ]


def _split_run_into_blocks(
    splitters: Sequence[str], block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    run = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    for shard, lines in groupby(run, partial(bisect_right, splitters)):
        previous_line = ""
        block = list(islice(lines, block_lines))
        while block:
            next_block = list(islice(lines, block_lines))
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "after": [previous_line],
                    "lines": [block],
                    "is_last": [not next_block],
                }
            )
            previous_line, block = block[-1], next_block


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )
    for shard, shard_blocks in groupby(blocks, itemgetter("shard")):
        lines_by_key = groupby(
            merge_runs(_read_sorted_runs(shard_blocks)),
            lambda line: line.partition(" ")[0],
        )
        rows = enumerate(
            (key, nth, line)
            for key, lines in lines_by_key
            for nth, line in enumerate(lines, 1)
        )
        while batch_rows := [
            (shard, row, *entry) for row, entry in islice(rows, _OUTPUT_BATCH_LINES)
        ]:
            yield pa.record_batch(
                list(zip(*batch_rows)), ["shard", "row", "url_key", "nth", "line"]
            )


def _read_sorted_runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Return one line iterator per sorted run in a shard.

    ``blocks`` starts with the first block of every run. Each later block goes to the next run to exhaust its block.
    """
    first_blocks = []
    while (block := next(blocks, None)) and not block["after"]:
        first_blocks.append(block)
    remaining_blocks = chain([block], blocks)

    def iter_run(current_block: dict) -> Iterator[str]:
        yield from current_block["lines"]
        while not current_block["is_last"]:
            current_block = next(remaining_blocks)
            yield from current_block["lines"]

    return [iter_run(first_block) for first_block in first_blocks]


def _shard_offsets(merged: DataFrame) -> DataFrame:
    """Return each shard's row offset (``rows_before``), ``first_key`` and that key's offset (``captures_before``)."""
    shard_stats = merged.groupBy("shard").agg(
        count("*").alias("rows"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        max_by("nth", "row").alias("trailing"),
    )
    shard_window = Window.orderBy("shard")
    shard_stats = shard_stats.withColumn(
        "trailing",
        F.sum("trailing").over(Window.partitionBy("last_key").orderBy("shard")),
    )
    key_spans_shards = lag("last_key").over(shard_window) == col("first_key")
    return shard_stats.select(
        "shard",
        "first_key",
        (F.sum("rows").over(shard_window) - col("rows")).alias("rows_before"),
        when(key_spans_shards, lag("trailing").over(shard_window))
        .otherwise(0)
        .alias("captures_before"),
    )
