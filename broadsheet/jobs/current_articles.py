"""Maintain a table of the latest version of each article by upserting topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trunc, when

from broadsheet.operators.skew import broadcast_if_small
from broadsheet.sources.articles import with_fetch_day, read_articles
from broadsheet.sources.messages import extract_message_articles
from broadsheet.sources.tables import read_table
from broadsheet.storage.scratch import materialize, scratch_folder
from broadsheet.storage.versioned import VersionedTable

_KEY_COLUMNS = ["channel", "url"]
_CONTENT_COLUMNS = ["title", "source", "published_at"]

# Versions are compared on these columns in order, and the highest is the current one.
_PRECEDENCE_COLUMNS = ["last_seen", "from_archive", "msg_partition", "position"]

_SCHEMA = """
    channel string, url string, title string, source string, published_at string, first_seen timestamp,
    last_seen timestamp, from_archive boolean, msg_partition int, position bigint, ever_archived boolean,
    filed_week date
"""


class CurrentArticles:
    """Table holding the most recently fetched article version for each channel and URL.

    An article stays in the weekly partition it was first inserted into. Edits mostly affect recent
    articles, so a merge typically rewrites only the last few partitions. Merges use only min and max
    aggregates, which makes them idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, ["filed_week"])

    def merge_archive(self, articles: DataFrame) -> None:
        """Upsert archived articles. On fetch time ties, prefer them over messages, then take the highest ``seq``."""
        self._merge(_versions(articles, True, lit(0), col("seq")))

    def merge_messages(self, messages: DataFrame) -> None:
        """Upsert broker messages, breaking fetch time ties by highest partition, then highest offset."""
        articles = extract_message_articles(
            messages, ["url", "fetch_timestamp", *_CONTENT_COLUMNS]
        )
        self._merge(_versions(articles, False, col("msg_partition"), col("msg_offset")))

    def read(self) -> DataFrame:
        """Read the articles. ``action`` is the outcome of message upserts: ``inserted``, ``updated`` or ``kept``."""
        action = (
            when(col("from_archive"), "kept")
            .when(col("ever_archived"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            *_KEY_COLUMNS,
            *_CONTENT_COLUMNS,
            "first_seen",
            "last_seen",
            action.alias("action"),
        )

    def _merge(self, versions: DataFrame) -> None:
        if not self._table.version:
            self._table.replace(_current(versions))
            return
        incoming = materialize(_current(versions))
        existing = self._table.read().join(
            broadcast_if_small(incoming.select(*_KEY_COLUMNS)),
            _KEY_COLUMNS,
            "left_semi",
        )
        upserts = incoming.join(
            existing.select(*_KEY_COLUMNS, col("filed_week").alias("known_week")),
            _KEY_COLUMNS,
            "left",
        )
        self._table.merge(
            materialize(
                upserts.withColumn("filed_week", coalesce("known_week", "filed_week"))
            ),
            _current,
        )


def _versions(
    articles: DataFrame, from_archive: bool, partition: Column, position: Column
) -> DataFrame:
    return with_fetch_day(articles.filter(col("url") != "")).withColumns(
        {
            "first_seen": col("fetched_ts"),
            "last_seen": col("fetched_ts"),
            "from_archive": lit(from_archive),
            "ever_archived": lit(from_archive),
            "msg_partition": partition,
            "position": position,
            "filed_week": trunc("day", "week"),
        }
    )


def _current(versions: DataFrame) -> DataFrame:
    merged = versions.groupBy(*_KEY_COLUMNS).agg(
        F.max(struct(*_PRECEDENCE_COLUMNS, *_CONTENT_COLUMNS)).alias("winner"),
        F.min("first_seen").alias("first_seen"),
        F.max("ever_archived").alias("ever_archived"),
        F.min("filed_week").alias("filed_week"),
    )
    return merged.select("*", "winner.*").drop("winner")


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current articles table from the archive, upsert topic messages and return its rows."""
    table = CurrentArticles(spark, scratch_folder(spark, "current-articles"))
    table.merge_archive(read_articles(spark, data_dir))
    table.merge_messages(read_table(spark, data_dir, "topic_messages"))
    return table.read()
