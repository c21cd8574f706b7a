"""The command line: one subcommand per kind of job, each taking its locations as options."""

from __future__ import annotations

import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from broadsheet.catalog import all_queries
from broadsheet.jobs.backfill import backfill_history
from broadsheet.jobs.canonical import write_canonical
from broadsheet.jobs.compaction import compact
from broadsheet.jobs.current_articles import CurrentArticles
from broadsheet.jobs.daily_counts import DailyCounts
from broadsheet.jobs.dashboard import publish_dashboard
from broadsheet.jobs.flow import run_pipeline
from broadsheet.jobs.ingest import ApiProducer, Producer, RssProducer
from broadsheet.jobs.inventory import check_storage, build_inventory
from broadsheet.jobs.quarantine import quarantine
from broadsheet.jobs.retention import RetainedArchive
from broadsheet.jobs.trend_report import DEFAULT_TOPIC, publish_report, read_report
from broadsheet.jobs.url_sketches import UrlSketches
from broadsheet.models import categories, pickup, related_words, topics
from broadsheet.session import build_session
from broadsheet.sources.archive_files import (
    export_archive_files,
    import_archive_files,
    read_archive_files,
)
from broadsheet.sources.articles import read_articles
from broadsheet.sources.messages import stream_messages
from broadsheet.sources.snapshots import read_live_snapshots
from broadsheet.sources.tables import read_location, read_table, stream_location
from broadsheet.storage.models import load_model
from broadsheet.storage.versioned import list_unused_folders
from broadsheet.streaming.archiver import ARCHIVER_GROUP, Archiver, ResumingArchiver
from broadsheet.streaming.breaking_words import BreakingWords
from broadsheet.streaming.channel_match import ChannelMatch
from broadsheet.streaming.counts import RunningReport, TrendingWords, WindowedVolume
from broadsheet.streaming.job import FLUSH_SECONDS, StreamJob
from broadsheet.streaming.late_arrivals import LateArrivals
from broadsheet.streaming.producers import PollStream
from broadsheet.streaming.sessions import SourceSessions
from broadsheet.streaming.snapshots import LiveSnapshots
from broadsheet.streaming.url_dedup import UrlDeduplicator

_PATH_OPTIONS = {
    "data": "folder of input tables, each as <name>.parquet",
    "input": "Parquet file or folder of landed polls",
    "feeds": "Parquet table of the configured feeds",
    "source": "folder of topic messages, or kafka://host:port",
    "commits": "Parquet table of committed offsets",
    "output": "where the job writes its result",
    "state": "folder in which the job remembers its progress",
    "home": "folder for everything that the flow stores",
    "archive": "folder of the JSON Lines archive",
    "reports": "folder of the trend reports",
    "snapshots": "folder of the live snapshots",
    "table": "folder of a stored table",
    "model": "folder of the saved models",
}

_CONSUMERS: dict[str, type[StreamJob]] = {
    "archive": Archiver,
    "snapshots": LiveSnapshots,
    "url-dedup": UrlDeduplicator,
    "volume": WindowedVolume,
    "trending-words": TrendingWords,
    "report": RunningReport,
    "breaking-words": BreakingWords,
    "sessions": SourceSessions,
    "channel-match": ChannelMatch,
    "late-arrivals": LateArrivals,
}

_STORE_WRITERS: dict[str, Callable[[DataFrame, str], object]] = {
    "canonical": write_canonical,
    "compacted": compact,
    "report-history": backfill_history,
    "daily-counts": lambda articles, path: DailyCounts(
        articles.sparkSession, path
    ).load(articles),
    "url-sketches": lambda articles, path: UrlSketches(
        articles.sparkSession, path
    ).store(articles),
    "current": lambda articles, path: CurrentArticles(
        articles.sparkSession, path
    ).merge_archive(articles),
    "json-lines": lambda articles, path: export_archive_files(
        articles, path, by_day=True
    ),
}

_TRAINERS = {
    "categories": categories.train_and_classify,
    "topics": topics.discover_topics,
    "pickup": pickup.train_and_score,
    "related-words": related_words.build_thesaurus,
}

# For each saved model: how articles become its input, and how it is applied to that.
_PREDICTORS = {
    "categories": (categories.label_articles, categories.classify),
    "topics": (topics.distinct_headlines, topics.assign_topics),
    "pickup": (pickup.first_appearances, pickup.score_pickup),
}


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    return all_queries()[args.name](spark, args.data)


def _flow(spark: SparkSession, args: Namespace) -> None:
    """Take landed polls all the way to the report and the dashboard document."""
    run_pipeline(spark, args.data, args.home, args.topic)


def _ingest_api(spark: SparkSession, args: Namespace) -> None:
    """Publish the articles in newly landed headline-service responses."""
    _ingest(spark, args, ApiProducer(spark, args.output, args.state), "api_responses")


def _ingest_rss(spark: SparkSession, args: Namespace) -> None:
    """Publish the items in newly landed RSS documents."""
    feeds = read_location(spark, args.feeds, "feeds")
    _ingest(
        spark, args, RssProducer(spark, args.output, args.state, feeds), "feed_fetches"
    )


def _ingest(
    spark: SparkSession, args: Namespace, producer: Producer, table: str
) -> None:
    _run_stream_job(
        PollStream(
            stream_location(spark, args.input, table, args.batch_limit), producer
        ),
        args,
    )


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Run a stream job over the two news topics."""
    _run_stream_job(
        _CONSUMERS[args.name](
            stream_messages(spark, args.source, args.batch_limit),
            args.output,
            args.state,
        ),
        args,
    )


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Archive the messages that a consumer group has not read yet."""
    messages = stream_messages(spark, args.source, args.batch_limit)
    commits = read_location(spark, args.commits, "consumer_commits")
    _run_stream_job(
        ResumingArchiver(messages, args.archive, args.state, commits, args.group), args
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the trend report of a JSON Lines archive."""
    publish_report(read_archive_files(spark, args.archive), args.reports, args.topic)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Combine the latest report and the live snapshots into the dashboard document."""
    publish_dashboard(
        read_report(spark, args.reports),
        read_live_snapshots(spark, args.snapshots),
        args.output,
    )


def _inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count what the archive holds and check the dashboard's input files."""
    check_storage(spark, args.archive, args.reports, args.snapshots)
    return build_inventory(spark, args.archive)


def _import_archive(spark: SparkSession, args: Namespace) -> None:
    """Add the new files of a JSON Lines archive to the archive tables of a data folder."""
    import_archive_files(spark, args.archive, args.data)


def _store(spark: SparkSession, args: Namespace) -> None:
    """Build or update a store that is derived from the archive tables."""
    _STORE_WRITERS[args.name](read_articles(spark, args.data), args.output)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge topic messages into the table of current articles."""
    CurrentArticles(spark, args.output).merge_messages(
        read_table(spark, args.data, "topic_messages")
    )


def _retention(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the seven-day rule to a working copy of the archive, first filling it if --data is given."""
    copy = RetainedArchive(spark, args.output)
    return (
        copy.fill(read_articles(spark, args.data), args.clock)
        if args.data
        else copy.expire(args.clock)
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Store the unusable polls and messages of a data folder with their reasons."""
    quarantine(spark, args.data, args.output)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a stored table that earlier runs left behind and that can be removed."""
    for folder in list_unused_folders(spark, args.table):
        print(folder)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a model to the archive tables and save it."""
    return _TRAINERS[args.name](read_articles(spark, args.data), args.model)


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the newest saved model to the archive tables without training."""
    prepare, predict = _PREDICTORS[args.name]
    return predict(
        prepare(read_articles(spark, args.data)), load_model(spark, args.model)
    )


def _run_stream_job(job: StreamJob, args: Namespace) -> None:
    """Drain a stream job, or with --follow keep it running until a signal asks for a last flush."""
    if args.follow:
        stopping = threading.Event()
        for number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(number, lambda *_: stopping.set())
        query = job.start(args.flush_seconds)
        while query.isActive and not stopping.is_set():
            query.awaitTermination(1)
    job.stop()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="broadsheet", description="News ingestion, archiving and trend analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        handler=None
    )

    rows = ArgumentParser(add_help=False)
    rows.add_argument(
        "--save",
        help="write the rows to this new Parquet folder instead of showing the first ones",
    )
    stream = ArgumentParser(add_help=False)
    stream.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping once caught up",
    )
    stream.add_argument(
        "--flush-seconds", type=int, default=FLUSH_SECONDS, help="time between batches"
    )
    stream.add_argument(
        "--batch-limit", type=int, help="most files, or Kafka offsets, in one batch"
    )
    labelled = ArgumentParser(add_help=False)
    labelled.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the label that the report carries"
    )

    def command(
        handler: Callable, locations: str, *parents: ArgumentParser, names=None
    ) -> ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        added.set_defaults(handler=handler)
        if names is not None:
            added.add_argument(
                "name", choices=names, metavar="name", help="one of: %(choices)s"
            )
        for location in locations.split():
            added.add_argument(
                f"--{location}", required=True, help=_PATH_OPTIONS[location]
            )
        return added

    command(_query, "data", rows, names=all_queries())
    command(_flow, "data home", labelled)
    command(_ingest_api, "input output state", stream)
    command(_ingest_rss, "input feeds output state", stream)
    command(_consume, "source output state", stream, names=_CONSUMERS)
    resume = command(_resume, "source commits archive state", stream)
    resume.add_argument(
        "--group", default=ARCHIVER_GROUP, help="the consumer group to take over from"
    )
    command(_report, "archive reports", labelled)
    command(_dashboard, "reports snapshots output")
    command(_inventory, "archive reports snapshots", rows)
    command(_import_archive, "archive data")
    command(_store, "data output", names=_STORE_WRITERS)
    command(_upsert, "data output")
    retention = command(_retention, "output", rows)
    retention.add_argument("--data", help=_PATH_OPTIONS["data"])
    retention.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="ISO time; by default the latest flush",
    )
    command(_quarantine, "data output")
    command(_unused, "table")
    command(_train, "data model", rows, names=_TRAINERS)
    command(_predict, "data model", rows, names=_PREDICTORS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, in the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    if args.handler is None:
        for name, query in all_queries().items():
            print(f"{name:30} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("broadsheet").setLevel(logging.INFO)
    rows = args.handler(SparkSession.getActiveSession() or build_session(), args)
    if rows is not None and args.save:
        rows.write.parquet(args.save)
    elif rows is not None:
        rows.show(truncate=60)
