"""Tests that compare feed queries with Python's XML parser. The malformed feeds are synthetic."""

import json
from collections import defaultdict
from statistics import mean

from broadsheet.jobs.quarantine import rejected_records
from broadsheet.plans.poll_health import feed_poll_coverage
from broadsheet.sources.responses import decode_responses, explode_articles
from broadsheet.sources.snapshots import explode_snapshots
from broadsheet.sources.tables import read_table
from tests import plain_python
from tests.support import START, assert_same_rows, make_df, write_tables


def write_fetch_tables(data_dir, bodies):
    fetches = (
        {
            "fetch_id": fetch_id,
            "feed_id": 1,
            "fetched_at": START,
            "http_status": 200,
            "body": body,
        }
        for fetch_id, body in enumerate(bodies)
    )
    return write_tables(
        data_dir, feed_fetches=fetches, feeds=[{"feed_id": 1, "feed_name": "Kabar"}]
    )


def test_feed_poll_coverage(spark, any_dir):
    feeds = defaultdict(lambda: defaultdict(set))
    for entry in plain_python.feed_entries(any_dir):
        if entry["url"]:
            feeds[entry["feed_id"], entry["source"]][
                entry["fetched_at"], entry["fetch_id"]
            ].add(entry["url"])
    expected = []
    for (feed_id, feed_name), urls_by_poll in feeds.items():
        documents = [urls_by_poll[poll] for poll in sorted(urls_by_poll)]
        new_urls_per_poll = [
            urls.difference(*documents[:i]) for i, urls in enumerate(documents)
        ][1:]
        item_minutes = (
            (max(urls_by_poll)[0] - min(urls_by_poll)[0]).total_seconds()
            / 60
            * mean(map(len, documents))
        )
        expected.append(
            {
                "feed_id": feed_id,
                "feed_name": feed_name,
                "document_count": len(documents),
                "idle_count": new_urls_per_poll.count(set()),
                "overrun_count": sum(
                    new_urls == urls
                    for new_urls, urls in zip(new_urls_per_poll, documents[1:])
                ),
                "turnover_minutes": (
                    item_minutes / sum(map(len, new_urls_per_poll))
                    if any(new_urls_per_poll)
                    else None
                ),
            }
        )
    assert_same_rows(feed_poll_coverage(spark, any_dir), expected)


def is_json_object(text):
    try:
        return isinstance(json.loads(text or ""), dict)
    except ValueError:
        return False


def test_rejected_records(spark, any_dir):
    expected = []

    def add_if_rejected(table, record_id, payload, **failures):
        reason = next((name for name, applies in failures.items() if applies), None)
        if reason:
            expected.append(
                {
                    "input_table": table,
                    "record_id": str(record_id),
                    "reason": reason,
                    "payload": payload,
                }
            )

    for row in plain_python.distinct_rows(any_dir, "api_responses"):
        failed = (row["http_status"] or 500) >= 400
        unknown = row["provider"] not in ("gnews", "newsapi")
        failures = {
            "fetch_failed": failed,
            "unknown_provider": unknown,
            "malformed": not is_json_object(row["body"]),
        }
        add_if_rejected("api_responses", row["response_id"], row["body"], **failures)
    for row in plain_python.distinct_rows(any_dir, "feed_fetches"):
        root = plain_python.parse_xml_root(row["body"])
        if root is None or root.tag != "rss":
            failures = {
                "fetch_failed": (row["http_status"] or 500) >= 400,
                "malformed": root is None,
                "not_rss": True,
            }
            add_if_rejected("feed_fetches", row["fetch_id"], row["body"], **failures)
    for row in plain_python.distinct_rows(any_dir, "topic_messages"):
        unknown = row["topic"] not in ("news-api", "news-rss")
        failures = {
            "unknown_topic": unknown,
            "malformed": not is_json_object(row["msg_value"]),
        }
        add_if_rejected(
            "topic_messages",
            "{topic}/{msg_partition}/{msg_offset}".format(**row),
            row["msg_value"],
            **failures,
        )
    assert_same_rows(rejected_records(spark, any_dir), expected)


def test_string_encoded_json_object_is_not_parsed_as_article(spark, tmp_path):
    valid_article = {
        "url": "real",
        "tags": ['{"kept": 1}'],
        "title": 'ends in a comma, "{',
    }
    articles_json = (
        json.dumps(['{"url":"str"}', valid_article, ' \n{"url":"padded"}'])[:-1]
        + r', "\u007b}"]'
    )
    response = {
        "response_id": 1,
        "provider": "gnews",
        "http_status": 200,
        "body": f'{{"articles": {articles_json}}}',
    }
    articles = explode_articles(
        decode_responses(
            read_table(
                spark, write_tables(tmp_path, api_responses=[response]), "api_responses"
            )
        )
    )
    assert articles.select("pos", "url").collect() == [(2, "real")]
    snapshots = explode_snapshots(
        make_df(spark, "content string", [(articles_json,), (response["body"],)]), []
    )
    assert [(row.pos, json.loads(row.article)) for row in snapshots.collect()] == [
        (2, valid_article)
    ] * 2
