"""Read live snapshots: one JSON file per channel containing its latest articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, posexplode

from broadsheet.functions.json_text import (
    json_elements,
    parse_json_object,
    nullify_object_like_strings,
)
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import union_all, with_column_evaluated_once
from broadsheet.schemas import CHANNELS
from broadsheet.sources.messages import with_article_columns
from broadsheet.sources.responses import ARTICLE_LIST_SCHEMA
from broadsheet.storage.documents import read_document

SNAPSHOT_SIZE = 50


def snapshot_path(folder: str, channel: str) -> str:
    """Return the path of a channel's snapshot file."""
    return f"{folder}/live_{channel}.json"


def read_live_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``channel`` and ``content`` of each snapshot file in a folder, skipping missing files."""
    return union_all(
        read_document(spark, snapshot_path(folder, channel)).withColumn(
            "channel", lit(channel)
        )
        for channel in CHANNELS
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the ``channel`` and ``content`` of each channel's latest row in the ``snapshot_files`` table."""
    valid_snapshots = snapshots.filter(col("channel").isin(*CHANNELS))
    latest = top_k(
        valid_snapshots,
        ["channel"],
        [desc("written_at"), desc("snapshot_id")],
        1,
        "age",
    )
    return latest.select("channel", "content")


def explode_snapshots(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode ``content`` into one row per article, with position ``pos``, JSON text ``article`` and ``columns``.

    The content must be a JSON array or an object with an ``articles`` array. Anything else yields no rows.
    """

    def parse_articles(text: Column) -> Column:
        return coalesce(
            json_elements(text),
            parse_json_object(text, ARTICLE_LIST_SCHEMA)["articles"],
        )

    passthrough_columns = [name for name in snapshots.columns if name != "content"]
    elements = with_column_evaluated_once(
        snapshots, "listed", parse_articles(col("content"))
    ).select(
        *passthrough_columns,
        posexplode(
            nullify_object_like_strings(col("listed"), col("content"), parse_articles)
        ).alias("pos", "article"),
    )
    articles = with_article_columns(elements, col("article"), columns)
    return (
        articles.filter("is_article")
        .drop("is_article")
        .withColumn("pos", col("pos") + 1)
    )
