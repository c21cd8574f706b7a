"""Read and write Kafka messages and decode them into articles, in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from broadsheet.functions.json_text import (
    parse_json_object,
    string_struct_type,
    with_json_fields,
)
from broadsheet.functions.times import iso_text
from broadsheet.operators.rows import with_column_evaluated_once
from broadsheet.schemas import TOPICS, json_name
from broadsheet.sources.tables import stream_location

KAFKA_SCHEME = "kafka://"

# Deduplication key: rows that match on these columns are deliveries of the same message.
MESSAGE_ID = ("channel", "msg_partition", "msg_offset")


def stream_messages(
    spark: SparkSession, location: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream both topics from the earliest offsets, using the ``topic_messages`` schema.

    ``location`` is ``kafka://host:port`` or a path to Parquet files. ``batch_limit`` caps the number of
    offsets or files per micro-batch.
    """
    if not location.startswith(KAFKA_SCHEME):
        return stream_location(spark, location, "topic_messages", batch_limit)
    options = {
        "kafka.bootstrap.servers": location.removeprefix(KAFKA_SCHEME),
        "subscribe": ",".join(TOPICS.values()),
        "startingOffsets": "earliest",
    }
    if batch_limit is not None:
        options["maxOffsetsPerTrigger"] = str(batch_limit)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the ``topic_messages`` schema."""
    return records.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink schema. Kafka assigns the partition and offset."""
    return messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def send_to_kafka(messages: DataFrame, location: str) -> None:
    """Send messages to the broker at ``kafka://host:port`` and wait for all in-sync replicas to acknowledge them."""
    options = {
        "kafka.bootstrap.servers": location.removeprefix(KAFKA_SCHEME),
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    to_kafka_records(messages).write.format("kafka").options(**options).save()


def with_article_columns(
    df: DataFrame, payload: Column, columns: Sequence[str]
) -> DataFrame:
    """Add article ``columns`` from ``payload`` (null if absent) and ``is_article`` (true if it is a JSON object)."""
    fields = [json_name(name) for name in columns] or ["url"]
    parsed = with_column_evaluated_once(
        df, "_article", parse_json_object(payload, string_struct_type(fields))
    )
    values = {name: col("_article")[json_name(name)] for name in columns}
    return parsed.withColumns(
        {**values, "is_article": col("_article").isNotNull()}
    ).drop("_article")


def topic_to_channel(topic: Column) -> Column:
    """Return the channel for a topic, or null if the topic is unknown."""
    return coalesce(*(when(topic == name, channel) for channel, name in TOPICS.items()))


def decode_messages(messages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add each message's ``channel``, the article ``columns`` and a ``problem`` error code (null if valid)."""
    with_channel = messages.withColumn("channel", topic_to_channel(col("topic")))
    decoded = with_article_columns(with_channel, col("msg_value"), columns)
    error_code = when(col("channel").isNull(), "unknown_topic").when(
        ~col("is_article"), "malformed"
    )
    return decoded.withColumn("problem", error_code).drop("is_article")


def filter_news_topics(messages: DataFrame) -> DataFrame:
    """Keep only messages from the two news topics."""
    return messages.filter(col("topic").isin(*TOPICS.values()))


def extract_message_articles(
    messages: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``MESSAGE_ID``, ``msg_time``, article ``columns`` and ``keep`` from news messages containing a JSON object.

    Only the requested fields are decoded. Redelivered messages are not deduplicated.
    """
    decoded = decode_messages(filter_news_topics(messages), columns)
    return decoded.filter(col("problem").isNull()).select(
        *MESSAGE_ID, "msg_time", *columns, *keep
    )


def stored_article_struct() -> Column:
    """Build the record stored in archives and snapshots: the full article plus its message metadata.

    A missing ``consumer_timestamp`` defaults to the message timestamp, so that reprocessing a
    message produces the same record.
    """
    message_time = iso_text("msg_time")
    metadata = {
        "consumer_timestamp": coalesce("consumer_timestamp", message_time),
        "msg_partition": col("msg_partition"),
        "msg_offset": col("msg_offset"),
        "msg_time": message_time,
    }
    return with_json_fields(col("msg_value"), metadata)
