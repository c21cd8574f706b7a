"""Polling health for API providers and feeds: quota usage, outages, failover and polling frequency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from broadsheet.functions.times import local_date, to_micros, micros_between
from broadsheet.operators.ordered import (
    as_of_join,
    latest,
    with_running_aggregates,
    total,
)
from broadsheet.operators.ranking import first_per_key
from broadsheet.operators.rows import union_all
from broadsheet.operators.skew import lookup_join
from broadsheet.sources.feeds import decode_fetches, listed_entries, with_feed_name
from broadsheet.sources.responses import poll_failed
from broadsheet.sources.tables import read_table
from broadsheet.storage.scratch import materialize

# The free plans of both API providers allow 100 requests per 24 hours.
REQUEST_QUOTA = 100
QUOTA_PERIOD = timedelta(hours=24)

_TOO_MANY_REQUESTS = 429


def track_quota(
    responses: DataFrame, quota: int = REQUEST_QUOTA, period: timedelta = QUOTA_PERIOD
) -> DataFrame:
    """Summarize polls, failures, peak usage and polls exceeding ``quota`` per provider and UTC day.

    Usage is the provider's poll count in the sliding window of length ``period`` ending at each poll. It is
    computed as a running total over two events per poll: +1 when it is made and -1 when it leaves the window.
    """
    polls = responses.select(
        "response_id", "provider", "fetched_at", "http_status"
    ).distinct()
    events = polls.withColumn("is_poll", explode(lit([True, False])))
    is_poll = col("is_poll")
    event_time = unix_micros("fetched_at") + when(is_poll, 0).otherwise(
        to_micros(period)
    )
    event_counts = events.groupBy("provider", event_time.alias("moment")).agg(
        count_if(is_poll).alias("polls"),
        count_if(is_poll & poll_failed()).alias("failed"),
        count_if(is_poll & (col("http_status") == _TOO_MANY_REQUESTS)).alias("limited"),
        F.sum(when(is_poll, 1).otherwise(-1)).alias("change"),
    )
    usage = col("in_use") + col("change")
    return (
        with_running_aggregates(
            event_counts, ["provider"], ["moment"], {"in_use": total(col("change"))}
        )
        .filter(col("polls") > 0)
        .groupBy("provider", local_date(timestamp_micros("moment")).alias("day"))
        .agg(
            F.sum("polls").alias("poll_count"),
            F.sum("failed").alias("failed_count"),
            F.sum("limited").alias("rate_limited_count"),
            F.max(usage).alias("peak_usage"),
            F.sum(when(usage > quota, col("polls")).otherwise(0)).alias(
                "over_quota_count"
            ),
        )
    )


def _deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.select("fetch_id", "feed_id", "fetched_at", "http_status").distinct()


def find_outages(fetches: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed fetches of a feed, with its recovery time."""
    is_failed = poll_failed()
    last_success = {"last_success": latest(when(~is_failed, col("fetch_id")))}
    # Gaps and islands: grouping by the preceding success yields a run of failures plus the success that ends it.
    runs = (
        with_running_aggregates(
            _deduplicate_fetches(fetches),
            ["feed_id"],
            ["fetched_at", "fetch_id"],
            last_success,
        )
        .groupBy("feed_id", "last_success")
        .agg(
            F.min(when(is_failed, struct("fetched_at", "fetch_id"))).alias("first"),
            F.max(when(is_failed, col("fetched_at"))).alias("last_failed_at"),
            F.max(when(~is_failed, col("fetched_at"))).alias("recovered_at"),
            count_if(is_failed).alias("failed_count"),
        )
    )
    return with_feed_name(
        runs.filter(col("failed_count") > 0), feeds, "feed_name"
    ).select(
        col("first.fetch_id").alias("first_fetch_id"),
        "feed_id",
        "feed_name",
        col("first.fetched_at").alias("started_at"),
        "last_failed_at",
        "recovered_at",
        "failed_count",
    )


def decide_failover(fetches: DataFrame, feeds: DataFrame) -> DataFrame:
    """As-of join each backup fetch to its main feed's latest fetch, setting ``use_backup`` if the main fetch failed."""
    polls = _deduplicate_fetches(fetches)
    backups = feeds.filter(col("backup_for").isNotNull()).select(
        "feed_id", col("backup_for").alias("main_feed_id")
    )
    backup_fetches = lookup_join(polls.drop("http_status"), backups, ["feed_id"])
    main_fetches = polls.withColumnsRenamed(
        {"feed_id": "main_feed_id", "fetch_id": "main_fetch_id"}
    )
    return as_of_join(
        backup_fetches, main_fetches, ["main_feed_id"], "fetched_at", "main_fetch_id"
    ).select(
        "fetch_id",
        "feed_id",
        "fetched_at",
        "main_feed_id",
        "main_fetch_id",
        col("http_status").alias("main_status"),
        (col("main_fetch_id").isNotNull() & poll_failed()).alias("use_backup"),
    )


def measure_poll_coverage(fetches: DataFrame, feeds: DataFrame) -> DataFrame:
    """Measure URL overlap between each feed's parseable documents to detect over- or under-polling.

    Each document after a feed's first is ``idle`` if all of its URLs have appeared in the feed before, and
    ``overrun`` if none have, meaning that entries may have been missed between polls.
    ``turnover_minutes`` is the time the feed takes to replace all entries in an average-length document; polling
    at well under that interval avoids missing entries. It is null until a new entry has been seen.
    """
    poll_keys = ["feed_id", "fetched_at", "fetch_id"]
    entries = listed_entries(decode_fetches(fetches)).filter(col("url") != "")
    entries = materialize(entries.select(*poll_keys, "url").distinct())
    new_entries = first_per_key(entries, ["feed_id", "url"], poll_keys[1:]).select(
        *poll_keys, lit(1).alias("debut")
    )
    documents = materialize(
        union_all([entries, new_entries])
        .groupBy(*poll_keys)
        .agg(count("url").alias("listed"), count("debut").alias("new"))
    )
    new_url_count = when(col("earlier") > 0, col("new"))
    elapsed_minutes = micros_between(
        F.min("fetched_at"), F.max("fetched_at")
    ) / to_micros(timedelta(minutes=1))
    summary = (
        with_running_aggregates(
            documents, ["feed_id"], poll_keys[1:], {"earlier": total(lit(1))}
        )
        .groupBy("feed_id")
        .agg(
            count("*").alias("document_count"),
            count_if(new_url_count == 0).alias("idle_count"),
            count_if(new_url_count == col("listed")).alias("overrun_count"),
            try_divide(elapsed_minutes * avg("listed"), F.sum(new_url_count)).alias(
                "turnover_minutes"
            ),
        )
    )
    return with_feed_name(summary, feeds, "feed_name").select(
        "feed_id", "feed_name", *summary.columns[1:]
    )


def api_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API provider's failures and usage against its quota of 100 requests per 24 hours."""
    return track_quota(read_table(spark, data_dir, "api_responses"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals during which a feed could not be fetched."""
    return find_outages(
        read_table(spark, data_dir, "feed_fetches"),
        read_table(spark, data_dir, "feeds"),
    )


def backup_feed_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the backup feed fetches that are needed because the main feed was down."""
    return decide_failover(
        read_table(spark, data_dir, "feed_fetches"),
        read_table(spark, data_dir, "feeds"),
    )


def feed_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds are polled more often than needed and which so rarely that articles may be missed."""
    return measure_poll_coverage(
        read_table(spark, data_dir, "feed_fetches"),
        read_table(spark, data_dir, "feeds"),
    )
