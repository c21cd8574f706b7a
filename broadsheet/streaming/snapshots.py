"""Live snapshots: one file of the latest articles per channel, which the dashboard can read at any time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    reverse,
    sort_array,
    struct,
)

from broadsheet.functions.times import parse_iso
from broadsheet.operators.ranking import top_k
from broadsheet.sources.messages import (
    MESSAGE_ID,
    extract_message_articles,
    filter_news_topics,
    stored_article_struct,
)
from broadsheet.sources.snapshots import (
    SNAPSHOT_SIZE,
    read_live_snapshots,
    snapshot_path,
    explode_snapshots,
)
from broadsheet.storage import files
from broadsheet.streaming.job import StreamJob

_ARRIVAL_ORDER = ["msg_time", "msg_partition", "msg_offset"]


class LiveSnapshots(StreamJob):
    """Maintains ``<output>/live_<channel>.json`` as a JSON array of the latest ``size`` articles, oldest first.

    The files also serve as the job's state: each flush merges the batch into them, which is idempotent.
    A channel's file is left unchanged if the batch has no articles for it.
    """

    _cache_batches = False

    def __init__(
        self, source: DataFrame, output: str, state: str, size: int = SNAPSHOT_SIZE
    ):
        super().__init__(source, output, state)
        self._size = size

    def results(self) -> DataFrame:
        columns = [
            "title",
            "description",
            "summary",
            "url",
            "source",
            "published_at",
            "fetch_timestamp",
        ]
        return self._stored(columns).select(
            "channel", "pos", "msg_partition", "msg_offset", *columns
        )

    def _stored(self, columns: Sequence[str] = ()) -> DataFrame:
        articles = explode_snapshots(
            read_live_snapshots(self.spark, self.output), [*_ARRIVAL_ORDER, *columns]
        )
        return articles.withColumns(
            {
                "msg_time": parse_iso(col("msg_time")),
                "msg_partition": col("msg_partition").try_cast("int"),
                "msg_offset": col("msg_offset").try_cast("bigint"),
            }
        )

    def _rows(self) -> DataFrame:
        return filter_news_topics(self.source)

    def _newest(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's latest articles. Only message IDs are ranked, so discarded payloads are not shuffled."""
        message_ids = extract_message_articles(batch_df, [], keep=["topic"]).distinct()
        latest_ids = top_k(
            message_ids,
            ["topic"],
            [desc(name) for name in _ARRIVAL_ORDER],
            self._size,
            "age",
        )
        latest_messages = batch_df.join(
            broadcast(latest_ids), ["topic", *_ARRIVAL_ORDER], "left_semi"
        ).distinct()
        return extract_message_articles(
            latest_messages, ["consumer_timestamp"], keep=["msg_value"]
        )

    def _flush(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._newest(batch_df).select(
            *MESSAGE_ID,
            "msg_time",
            stored_article_struct().alias("article"),
            lit(True).alias("is_new"),
        )
        existing_df = (
            self._stored()
            .filter(col("msg_time").isNotNull())
            .withColumn("is_new", lit(False))
        )
        merged_df = (
            new_df.unionByName(existing_df.select(*new_df.columns))
            .repartition("channel")
            .groupBy(*MESSAGE_ID, "msg_time")
            .agg(F.max("article").alias("article"), F.max("is_new").alias("is_new"))
        )
        latest_first = sort_array(
            collect_list(struct(*_ARRIVAL_ORDER, "article")), asc=False
        )
        articles = reverse(F.slice(latest_first, 1, self._size))["article"]
        snapshots = merged_df.groupBy("channel").agg(
            concat(lit("[\n"), array_join(articles, ",\n"), lit("\n]")).alias(
                "content"
            ),
            F.max("is_new").alias("changed"),
        )
        with files.StagingFolder(self.spark, self.output) as staging:
            snapshots.filter("changed").drop("changed").write.partitionBy(
                "channel"
            ).text(staging.path)
            for partition_dir in files.list_visible_names(self.spark, staging.path):
                staging.replace_file(
                    snapshot_path(self.output, partition_dir.removeprefix("channel=")),
                    partition_dir,
                )


def live_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics into the two snapshot files and return their final articles."""
    return LiveSnapshots.replay(spark, data_dir)
