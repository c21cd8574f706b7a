"""Message broker health: partition load, consumer lag and reconciliation with the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from broadsheet.functions.times import parse_iso
from broadsheet.operators.ordered import OrderedGroups, total
from broadsheet.operators.rows import union_all
from broadsheet.sources.articles import read_articles
from broadsheet.sources.messages import extract_message_articles
from broadsheet.sources.tables import read_table

_PARTITION_KEYS = ["topic", "msg_partition"]


def measure_partition_load(messages: DataFrame) -> DataFrame:
    """Return each topic partition's message, byte and key counts, top key and load relative to the topic mean."""
    value_bytes = coalesce(octet_length("msg_value"), lit(0)).alias("size")
    deduplicated = messages.select(
        *_PARTITION_KEYS, "msg_offset", "msg_key", value_bytes
    ).distinct()
    key_stats = deduplicated.groupBy(*_PARTITION_KEYS, "msg_key").agg(
        count("*").alias("count"), F.sum("size").alias("size")
    )
    has_key = col("msg_key").isNotNull()
    partition_stats = key_stats.groupBy(*_PARTITION_KEYS).agg(
        F.sum("count").alias("message_count"),
        F.sum("size").alias("value_bytes"),
        count("msg_key").alias("key_count"),
        F.min(when(has_key, struct(-col("count"), "msg_key")))["msg_key"].alias(
            "top_key"
        ),
        F.max(when(has_key, col("count")).otherwise(0)).alias("top_key_count"),
    )
    topic_mean = avg("message_count").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("load_ratio", col("message_count") / topic_mean)


def compute_consumer_backlog(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """For each commit, count the messages sent by then that are at or above the committed offset.

    Offsets are not necessarily in time order, so this is a two-dimensional range count. To avoid comparing every
    message with every commit, messages are first aggregated into grid cells between consecutive commits.
    """
    min_offset = F.min("next_offset").alias("next_offset")
    committed_offsets = commits.groupBy(
        "group_name", *_PARTITION_KEYS, "committed_at"
    ).agg(min_offset)
    return _count_pending_messages(
        _build_commit_grid(committed_offsets, messages)
    ).select(
        "commit.group_name",
        *_PARTITION_KEYS,
        "commit.committed_at",
        "commit.next_offset",
        "backlog_count",
        "oldest_waiting",
    )


def _build_commit_grid(committed_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Build a grid of commits and aggregated messages, indexed by running commit counts within each partition.

    ``tick`` counts by ascending time and ``depth`` by descending offset. A message is pending at a commit if and
    only if neither of its coordinates exceeds the commit's.
    """
    message_events = messages.select(
        *_PARTITION_KEYS,
        col("msg_time").alias("time"),
        col("msg_offset").alias("offset"),
    )
    commit_events = committed_offsets.select(
        *_PARTITION_KEYS,
        col("committed_at").alias("time"),
        col("next_offset").alias("offset"),
        struct("group_name", "committed_at", "next_offset").alias("commit"),
    )
    partitions = OrderedGroups(message_events, _PARTITION_KEYS)
    commit_count = total(col("commit").isNotNull().cast("long"))
    events = union_all([message_events.distinct(), commit_events])
    events = partitions.scan(
        events,
        ["time", "commit", "offset"],
        {"tick": commit_count},
        {"ticks": commit_count},
    )
    events = partitions.scan(
        events, [bitwise_not("offset"), "commit", "time"], {"depth": commit_count}
    )
    is_message = col("commit").isNull()
    return events.groupBy(*_PARTITION_KEYS, "ticks", "tick", "depth", "commit").agg(
        count_if(is_message).alias("messages"),
        F.min(when(is_message, col("time"))).alias("oldest"),
    )


def _count_pending_messages(grid: DataFrame) -> DataFrame:
    """Sum the cells pending at each commit, using a logarithmic number of rows per cell and commit.

    As in a Fenwick tree, the ticks up to a commit split into aligned blocks, one per set bit of the tick count. Each
    cell is assigned to its enclosing block at each level, and each block is summed with a running total over ``depth``.
    That window has at most two rows per commit, regardless of the number of messages.
    """
    is_commit = col("commit").isNotNull()
    levels = grid.withColumn(
        "level", explode(sequence(lit(0), length(F.bin("ticks")) - 1))
    )
    shifted_tick = call_function(
        "shiftright", col("tick") + is_commit.cast("long"), col("level")
    )
    blocks = levels.withColumn("block", shifted_tick - is_commit.cast("long")).filter(
        col("block").bitwiseAND(1) == 0
    )
    block_window = Window.partitionBy(*_PARTITION_KEYS, "level", "block").orderBy(
        "depth"
    )
    return (
        blocks.groupBy(*_PARTITION_KEYS, "level", "block", "depth", "commit")
        .agg(F.sum("messages").alias("messages"), F.min("oldest").alias("oldest"))
        .withColumns(
            {
                "messages": F.sum("messages").over(block_window),
                "oldest": F.min("oldest").over(block_window),
            }
        )
        .filter(is_commit)
        .groupBy(*_PARTITION_KEYS, "commit")
        .agg(
            F.sum("messages").alias("backlog_count"),
            F.min("oldest").alias("oldest_waiting"),
        )
    )


def reconcile(messages: DataFrame, articles: DataFrame) -> DataFrame:
    """Compare sent and archived counts for each sent channel, URL and fetch time, and assign a ``status``.

    An unarchived record is ``pending`` if it is newer than its channel's archive high-water mark, or the channel
    has none. Any other record is ``lost``, ``ok`` or ``duplicated``.
    """
    record_keys = ["channel", "url", "fetch_timestamp"]
    has_complete_key = (col("url") != "") & (col("fetch_timestamp") != "")
    sent_counts = (
        extract_message_articles(messages, ["url", "fetch_timestamp"])
        .filter(has_complete_key)
        .distinct()
        .groupBy(*record_keys)
        .agg(F.min("msg_time").alias("first_sent"), count("*").alias("sent_count"))
    )
    archive_stats = (
        articles.filter(has_complete_key)
        .groupBy(*record_keys)
        .agg(count("*").alias("archived_count"))
    )
    high_water_marks = articles.groupBy("channel").agg(
        F.max(parse_iso(col("consumer_timestamp"))).alias("high_mark")
    )

    archived_count = coalesce("archived_count", lit(0))
    is_new = coalesce(col("first_sent") > col("high_mark"), lit(True))
    status = (
        when((archived_count == 0) & is_new, "pending")
        .when(archived_count < col("sent_count"), "lost")
        .when(archived_count == col("sent_count"), "ok")
        .otherwise("duplicated")
    )
    # Safe to broadcast: there is one high-water mark per channel, so at most two rows.
    joined = sent_counts.join(archive_stats, record_keys, "left").join(
        broadcast(high_water_marks), "channel", "left"
    )
    return joined.select(
        *sent_counts.columns,
        archived_count.alias("archived_count"),
        status.alias("status"),
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how evenly the routing keys spread messages over each topic's partitions."""
    return measure_partition_load(read_table(spark, data_dir, "topic_messages"))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag at each of its commits."""
    return compute_consumer_backlog(
        read_table(spark, data_dir, "consumer_commits"),
        read_table(spark, data_dir, "topic_messages"),
    )


def topic_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topics with the archive to find lost, duplicated and pending messages."""
    return reconcile(
        read_table(spark, data_dir, "topic_messages"), read_articles(spark, data_dir)
    )
