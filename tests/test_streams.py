"""Test that streaming jobs produce the same rows regardless of micro-batch boundaries and restarts."""

import json
import os
import random
import time
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from broadsheet.jobs.dashboard import publish_dashboard
from broadsheet.jobs.trend_report import read_report
from broadsheet.session import session_settings
from broadsheet.sources.messages import (
    from_kafka_records,
    extract_message_articles,
    stream_messages,
    to_kafka_records,
)
from broadsheet.sources.snapshots import read_live_snapshots
from broadsheet.sources.tables import read_table
from broadsheet.streaming.archiver import Archiver, ResumingArchiver
from broadsheet.streaming.breaking_words import BreakingWords
from broadsheet.streaming.channel_match import ChannelMatch
from broadsheet.streaming.counts import RunningReport, TrendingWords, WindowedVolume
from broadsheet.streaming.late_arrivals import LateArrivals
from broadsheet.streaming.sessions import SourceSessions, session_table
from broadsheet.streaming.snapshots import LiveSnapshots
from broadsheet.streaming.url_dedup import UrlDeduplicator
from tests.support import (
    START,
    assert_same_rows,
    at,
    column,
    make_df,
    make_message,
    run_expected_sql,
    table_rows,
    write_rows,
)


class FakeBroker:
    """File-backed broker that writes messages to a directory, where each file is read as one micro-batch."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.topics, self.output, self.state = (
            base_dir / name for name in ("topics", "output", "state")
        )
        self.topics.mkdir(parents=True)
        self.landed = 0

    def land(self, *batches):
        for rows in batches:
            self.landed += 1
            path = self.topics / f"{self.landed}.parquet"
            write_rows(path, "topic_messages", rows)
            os.utime(path, (self.landed, self.landed))

    def job(self, job_class, **options):
        source = stream_messages(self.spark, str(self.topics), batch_limit=1)
        return job_class(source, str(self.output), str(self.state), **options)

    def lines(self, subdir):
        paths = (self.output / subdir).rglob("part-*")
        return [
            json.loads(line)
            for path in paths
            for line in path.read_text("utf-8").splitlines()
        ]


@pytest.fixture(autouse=True)
def two_partitions(spark):
    """Use the fewest partitions that still require a shuffle, since each partition adds files to every batch."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def broker(spark, tmp_path):
    return FakeBroker(spark, tmp_path)


def split_into_batches(data_dir, sort_cols, num_batches=4):
    rows = table_rows(data_dir, "topic_messages")
    random.Random(0).shuffle(rows)
    rows.sort(key=lambda row: [row[name] for name in sort_cols])
    return [
        rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


ANY_ORDER = []
BY_TIME = ["msg_time", "msg_partition", "msg_offset"]
JOBS = {
    "archive_consumer_job": (Archiver, ANY_ORDER),
    "live_snapshot_job": (LiveSnapshots, ANY_ORDER),
    "stream_five_minute_volume": (WindowedVolume, ANY_ORDER),
    "stream_running_report": (RunningReport, ANY_ORDER),
    "stream_trending_words": (TrendingWords, ANY_ORDER),
    "stream_source_sessions": (SourceSessions, ANY_ORDER),
    "stream_channel_match": (ChannelMatch, ANY_ORDER),
    "stream_breaking_words": (BreakingWords, BY_TIME),
    "stream_url_dedup": (partial(UrlDeduplicator, lookahead=4), BY_TIME),
    "stream_late_arrivals": (LateArrivals, ["msg_offset"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_batching_restarts_and_replay(
    spark, any_dir, tmp_path, with_siblings, name
):
    def check_query(query_name):
        job_class, sort_cols = JOBS[query_name]
        broker = FakeBroker(spark, tmp_path / query_name)
        batches = split_into_batches(any_dir, sort_cols)
        broker.land(*batches[:2])
        broker.job(job_class).drain()
        # Delete the second batch's commit file so it is replayed, simulating a crash right after its write.
        for commit_file in (broker.state / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        broker.land(*batches[2:])
        assert_same_rows(
            broker.job(job_class).drain().results(),
            run_expected_sql(any_dir, query_name),
        )

    with_siblings(check_query)


@pytest.mark.parametrize(
    "name", ["stream_trending_words", "stream_source_sessions", "stream_channel_match"]
)
def test_consuming_broker_partitions_sequentially_loses_no_data(
    spark, data_dir, tmp_path, with_siblings, name
):
    def check_query(query_name):
        broker = FakeBroker(spark, tmp_path / query_name)
        rows = table_rows(data_dir, "topic_messages")
        broker.land(
            *(
                [row for row in rows if row["msg_partition"] == partition]
                for partition in range(3)
            )
        )
        assert_same_rows(
            broker.job(JOBS[query_name][0]).drain().results(),
            run_expected_sql(data_dir, query_name),
        )

    with_siblings(check_query)


@pytest.mark.parametrize(
    ("name", "path_part"),
    [
        ("archive_consumer_job", "/rss/"),
        ("archive_consumer_job", "/taken/"),
        ("stream_url_dedup", "/memory/"),
        ("stream_five_minute_volume", "/taken/"),
        ("stream_running_report", "/totals/"),
        ("stream_trending_words", "/output/"),
        ("stream_source_sessions", "/taken/"),
        ("stream_channel_match", "/taken/"),
    ],
)
def test_recovers_from_crash_between_writes_of_a_batch(
    broker, awkward_dir, crash_before_publishing, name, path_part
):
    job_class, sort_cols = JOBS[name]
    broker.land(*split_into_batches(awkward_dir, sort_cols, 2))
    crash_before_publishing(path_part)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        broker.job(job_class).drain()
    assert_same_rows(
        broker.job(job_class).drain().results(), run_expected_sql(awkward_dir, name)
    )


def test_archiver_preserves_all_fields_and_rejects_malformed_messages(broker):
    valid = make_message(
        1, at(seconds=1), title="Kopi é", tags=["a"], consumer_timestamp=None
    )
    broker.land(
        [valid, make_message(2, START, raw="plain text")],
        [valid, make_message(3, START, topic="other")],
    )
    broker.job(Archiver).drain()
    timestamp = "2026-03-02T00:00:01.000000"
    metadata = {
        "consumer_timestamp": timestamp,
        "msg_partition": 0,
        "msg_offset": 1,
        "msg_time": timestamp,
    }
    assert broker.lines("rss") == [{"title": "Kopi é", "tags": ["a"], **metadata}]
    assert [
        (line["msg_offset"], line["msg_value"]) for line in broker.lines("rejected")
    ] == [(2, "plain text")]
    assert len(list(broker.output.rglob("part-*"))) == 2


def test_every_message_is_fully_archived_or_rejected(spark, broker):
    # Synthetic payloads: two valid ones with a duplicate key, and two that try to escape any enclosing JSON.
    payloads = [
        '{"title":"a","consumer_timestamp":null,"x":{"k":1,"k":2}}',
        '{"title":"b","y":1,"y":2,"msg_time":3}',
    ]
    payloads += ['{"title":"d"},{}]} junk', '{}],"three":[{},{"title":"e"}']
    broker.land(
        [
            make_message(offset, START, raw=payload)
            for offset, payload in enumerate(payloads)
        ]
    )
    broker.job(Archiver).drain()
    archived = sorted(broker.lines("rss"), key=lambda line: line["msg_offset"])
    assert [(line["title"], line.get("x"), line.get("y")) for line in archived] == [
        ("a", {"k": 2}, None),
        ("b", None, 2),
    ]
    assert {
        line[name] for line in archived for name in ("consumer_timestamp", "msg_time")
    } == {f"{START:%FT%T.%f}"}
    assert sorted(line["msg_offset"] for line in broker.lines("rejected")) == [2, 3]

    broker.state = broker.state.with_name("snapshot-state")
    assert column(broker.job(LiveSnapshots).drain().results(), "title") == ["a", "b"]
    output_dir = str(broker.output)
    publish_dashboard(
        read_report(spark, output_dir),
        read_live_snapshots(spark, output_dir),
        f"{output_dir}/dashboard.json",
    )
    assert (
        json.loads((broker.output / "dashboard.json").read_bytes())["recent_news"]
        == archived
    )


def test_archiver_deduplicates_and_fills_offset_gaps_after_compaction(broker):
    broker.land(
        *([make_message(10 * batch, START)] for batch in range(8)),
        [make_message(0, START), make_message(5, START)],
    )
    assert column(broker.job(Archiver).drain().results(), "msg_offset") == [
        0,
        5,
        *range(10, 80, 10),
    ]


def test_sessions_are_stored_every_batch_and_merged_by_late_message(spark, broker):
    def ingest_and_read_counts(*minutes):
        broker.land(
            [
                make_message(minute, at(hours=23, minutes=minute), source="Kabar")
                for minute in minutes
            ]
        )
        broker.job(SourceSessions).drain()
        return column(session_table(spark, str(broker.output)).read(), "article_count")

    assert ingest_and_read_counts(10, 40, 100) == [1, 2]
    assert ingest_and_read_counts(70, 131) == [1, 4]


def test_stop_flushes_pending_messages(broker):
    broker.land([make_message(1, START)])
    job = broker.job(Archiver)
    query = job.start(flush_seconds=10**6)
    while query.isActive and query.lastProgress is None:
        time.sleep(0.1)
    broker.land([make_message(2, START)])
    assert column(job.results(), "msg_offset") == [1]
    job.stop()
    assert column(job.results(), "msg_offset") == [1, 2] and not query.isActive


def test_resuming_from_committed_offsets_writes_no_new_files(
    spark, broker, awkward_dir
):
    commits_df = read_table(spark, awkward_dir, "consumer_commits")
    for batch in split_into_batches(awkward_dir, ANY_ORDER, 2):
        broker.land(batch)
        first_job = broker.job(ResumingArchiver, commits=commits_df).drain()
    assert_same_rows(
        first_job.results(), run_expected_sql(awkward_dir, "consumer_resume_job")
    )

    output_paths = set(broker.output.rglob("*"))
    broker.state = broker.state.with_name("successor")
    broker.job(ResumingArchiver, commits=first_job.positions()).drain()
    assert set(broker.output.rglob("*")) == output_paths


def test_offsets_are_committed_only_after_articles_are_written(
    spark, broker, empty_dir, crash_before_publishing
):
    broker.land([make_message(7, START)])
    job = broker.job(
        ResumingArchiver, commits=read_table(spark, empty_dir, "consumer_commits")
    )
    crash_before_publishing("/rss/")
    with pytest.raises(StreamingQueryException):
        job.drain()
    assert job.positions().isEmpty()
    assert column(job.drain().positions(), "next_offset") == [8]


def test_snapshot_of_idle_channel_is_not_rewritten(broker):
    broker.land(
        [
            make_message(0, START, "news-api", title="only", extra=1),
            *(make_message(n, at(minutes=n)) for n in range(50)),
        ]
    )
    broker.job(LiveSnapshots).drain()
    api_file = broker.output / "live_api.json"
    original_mtime = api_file.stat().st_mtime_ns
    broker.land([make_message(50, at(minutes=50))])
    broker.job(LiveSnapshots).drain()

    assert api_file.stat().st_mtime_ns == original_mtime
    (api_article,) = json.loads(api_file.read_text())
    assert (api_article["extra"], api_article["consumer_timestamp"]) == (
        1,
        "2026-03-02T00:00:00.000000",
    )
    rss_articles = json.loads((broker.output / "live_rss.json").read_text())
    assert [article["msg_offset"] for article in rss_articles] == list(range(1, 51))


def test_url_is_emitted_again_after_exactly_one_day_and_then_evicted(
    broker, either_scale
):
    timestamps = [
        START,
        at(hours=23),
        at(hours=24, microseconds=-1),
        at(hours=24),
        at(hours=47),
    ]
    duplicates = [
        make_message(offset, timestamp, url="page")
        for offset, timestamp in enumerate(timestamps)
    ]
    broker.land(
        duplicates[:2], duplicates[2:], [make_message(9, at(hours=48), url="other")]
    )
    job = broker.job(UrlDeduplicator).drain()
    assert (column(job.results(), "msg_offset"), column(job.memory(), "url")) == (
        [0, 3, 9],
        ["other"],
    )


@pytest.mark.parametrize("job_class", [UrlDeduplicator, BreakingWords, ChannelMatch])
def test_small_batch_writes_only_new_rows_to_state(broker, job_class):
    messages = [
        make_message(i, at(minutes=i), url=f"page{i}", title=f"kata{i}")
        for i in range(101)
    ]
    broker.land(messages[:100], messages[100:])
    assert broker.job(job_class).drain().memory().count() == 101
    state_files = broker.state.glob("memory/_versions/version=*2/*/*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in state_files) == 1


def test_alert_is_emitted_once_when_third_source_arrives(broker):
    def make_mention(minutes, source):
        return make_message(
            minutes,
            at(days=1, hours=23, minutes=minutes),
            title="gempa lama",
            source=source,
        )

    history = [
        make_message(0, START),
        make_message(1, at(hours=23, minutes=40), title="lama"),
    ]
    broker.land(
        history, [make_mention(40, "A"), make_mention(41, None), make_mention(50, "B")]
    )
    assert broker.job(BreakingWords).drain().results().isEmpty()
    broker.land([make_mention(61, "A"), make_mention(70, "C")], [make_mention(80, "D")])
    alert = {
        "word": "gempa",
        "emerged_at": at(days=1, hours=23, minutes=40),
        "alerted_at": at(days=2, minutes=10),
    }
    assert_same_rows(broker.job(BreakingWords).drain().results(), [alert])


def test_channel_match_evicts_expired_state_and_fails_beyond_max_disorder(broker):
    for day in range(3):
        broker.land(
            [
                make_message(day, at(days=day), topic, url=f"page{day}")
                for topic in ("news-api", "news-rss")
            ]
        )
    job = broker.job(ChannelMatch, max_disorder=timedelta(days=1)).drain()
    assert set(column(job.memory(), "url")) == {"page1", "page2"}
    assert column(job.results(), "url") == ["page0", "page1", "page2"]
    broker.land([make_message(9, START, url="page0")])
    with pytest.raises(StreamingQueryException, match="max_disorder"):
        job.drain()


def test_channel_match_splits_skewed_url_across_tasks(
    spark, broker, as_if_huge, without_coalescing
):
    broker.land(
        [
            make_message(0, START, "news-api", url="hot"),
            *(make_message(n, START, url="hot") for n in range(800)),
        ]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        broker.job(ChannelMatch).drain()
    rows_per_task = [
        pq.read_metadata(path).num_rows for path in broker.output.glob("*/*.parquet")
    ]
    assert sum(rows_per_task) == 800 and max(rows_per_task) < 300


def test_jobs_leave_session_settings_unchanged(spark, broker):
    original_conf = spark.conf.getAll
    broker.job(SourceSessions).drain()
    assert spark.conf.getAll == original_conf


def test_kafka_records_round_trip_through_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(
        make_df(
            spark, schema, [(b"k", '{"title": "é"}'.encode(), "news-api", 2, 7, START)]
        )
    )
    expected = {
        "channel": "api",
        "msg_partition": 2,
        "msg_offset": 7,
        "msg_time": START,
        "title": "é",
    }
    assert_same_rows(extract_message_articles(messages_df, ["title"]), [expected])
    assert_same_rows(
        to_kafka_records(messages_df),
        [{"topic": "news-api", "key": "k", "value": '{"title": "é"}'}],
    )
