"""Quarantine invalid raw records with their rejection reason and full payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from broadsheet.operators.rows import union_all
from broadsheet.sources.feeds import decode_fetches
from broadsheet.sources.messages import decode_messages
from broadsheet.sources.responses import decode_responses
from broadsheet.sources.tables import read_table
from broadsheet.storage.scratch import scratch_folder
from broadsheet.storage.versioned import VersionedTable

_SCHEMA = "input_table string, record_id string, reason string, payload string"


def find_rejected(
    responses: DataFrame, fetches: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the distinct invalid records of the three raw inputs, with reasons from the decoders the jobs use."""
    inputs = [
        ("api_responses", decode_responses(responses), ["response_id"], "body"),
        ("feed_fetches", decode_fetches(fetches), ["fetch_id"], "body"),
        (
            "topic_messages",
            decode_messages(messages),
            ["topic", "msg_partition", "msg_offset"],
            "msg_value",
        ),
    ]
    rejected = union_all(
        decoded.filter(col("problem").isNotNull()).select(
            lit(table_name).alias("input_table"),
            concat_ws("/", *key_cols).alias("record_id"),
            col("problem").alias("reason"),
            col(payload_col).alias("payload"),
        )
        for table_name, decoded, key_cols, payload_col in inputs
    )
    return rejected.distinct()


def quarantine(spark: SparkSession, data_dir: str, path: str) -> VersionedTable:
    """Overwrite the quarantine table at ``path`` with the invalid records in ``data_dir``, partitioned by input."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("api_responses", "feed_fetches", "topic_messages")
    )
    table = VersionedTable(spark, path, _SCHEMA, ["input_table"], rebalance=False)
    table.replace(find_rejected(*inputs))
    return table


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all raw inputs, quarantine the invalid records and return them."""
    return quarantine(spark, data_dir, scratch_folder(spark, "quarantine")).read()
