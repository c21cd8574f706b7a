"""Edge-case input rows and manually calculated expected results for each query that has SQL."""

import json
from typing import NamedTuple

from tests.support import START, article, at, make_message

MONDAY, TUESDAY, THURSDAY, NEXT_MONDAY = (at(days=days).date() for days in (0, 1, 3, 7))
NOON = "2026-03-02T12:00:00"
TICK = {"microseconds": 1}


class Example(NamedTuple):
    """Input tables and the expected rows after filtering the result by ``condition`` and selecting ``columns``."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    condition: str = "true"


def archive(*rss, api=()):
    rows_by_table = {"rss_archive": rss, "api_archive": api}
    return {
        table: [{"seq": seq, **row} for seq, row in enumerate(rows)]
        for table, rows in rows_by_table.items()
    }


def page(outlet, page_number=1):
    return f"https://{outlet}/{page_number}"


def make_flushed_article(title, timestamp, **fields):
    return article(
        title, timestamp, file_name=f"news_rss_{timestamp:%F_%H-%M-%S}.json", **fields
    )


def topics(*messages, commits=()):
    columns = ("next_offset", "committed_at", "group_name", "topic", "msg_partition")
    commit_rows = [
        dict(zip(columns, (*commit, "news-consumer-group", "news-rss", 0)))
        for commit in commits
    ]
    return {"topic_messages": list(messages), "consumer_commits": commit_rows}


def response(response_id, fetched_at, *articles, status=200):
    body = json.dumps({"articles": articles})
    return {
        "response_id": response_id,
        "provider": "newsapi",
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body,
    }


def snapshot(snapshot_id, content, channel="api"):
    return {
        "snapshot_id": snapshot_id,
        "channel": channel,
        "written_at": START,
        "content": content,
    }


REPORT_TABLES = archive(
    article("BANJIR  banjir, yang kota banjir air", at(hours=23), source="A"),
    *[article(None, fetch_timestamp="2026-03-02T06:59:59+07:00", source="a")] * 31,
    article("", fetch_timestamp="2026-02-30T01:00:00", published_at=NOON),
)
EXPECTED_REPORT = [
    ("top_words", 1, "banjir", 2, None),
    ("top_words", 2, "kota", 1, None),
]
EXPECTED_REPORT += [
    ("source_distribution", 1, "a", 31, 96.88),
    ("source_distribution", 2, "A", 1, 3.12),
]

CATEGORY_TABLES = archive(
    article("Pantai", url="https://x/INTERNASIONAL"),
    article("Film menteri", url="https://money.x/politik"),
    article("sepak  bola", url=None),
    article(None, url="https://x/?health"),
)

SYNDICATION_TABLES = archive(
    article("Gempa  Besar ", at(minutes=1), page("WWW.b")),
    article("gempa besar", at(minutes=1), page("c")),
    article("gempa besar", at(minutes=9), page("c", 2)),
    article("gempa besar", at(minutes=3), page("a")),
    article("lain", START, page("c", 3)),
    article("lain", at(seconds=1), page("a", 2)),
    article("lain!", START, page("d")),
)

QUAKE_HEADLINE = "gempa guncang kota pesisir"
STORY_TABLES = archive(
    article(QUAKE_HEADLINE, at(hours=5), page("a")),
    article("gempa guncang kota lagi", at(hours=29), page("a", 2)),
    article("gempa guncang lagi malam", at(hours=30), page("b")),
    article("gempa guncang kota", START, page("c")),
    article("gempa guncang lagi malam ini", at(hours=54, **TICK), page("d")),
)

API_RESPONSE_TABLES = {
    "api_responses": [
        *[
            response(
                2,
                START,
                None,
                {
                    "url": "",
                    "link": "l",
                    "title": "Saham",
                    "urlToImage": "i",
                    "image": "x",
                },
            )
        ]
        * 2,
        response(3, START, {"url": "l", "source": {"name": ""}}, {}),
        response(1, START, {"url": "l"}, status=400),
    ]
}

POLLS = [
    (1, 1, 0, None),
    (2, 1, 5, 400),
    (2, 1, 5, 400),
    (3, 1, 10, 399),
    (4, 1, 10, 500),
]
POLLS += [(5, 2, -1, 200), (6, 2, 0, 200), (7, 2, 10, 200)]
FETCH_TABLES = {
    "feeds": [
        {"feed_id": 1, "feed_name": "Utama"},
        {"feed_id": 2, "feed_name": "Cadangan", "backup_for": 1},
    ],
    "feed_fetches": [
        {
            "fetch_id": fetch_id,
            "feed_id": feed_id,
            "fetched_at": at(minutes=minute),
            "http_status": status,
        }
        for fetch_id, feed_id, minute, status in POLLS
    ],
}

BROKER_TABLES = topics(
    make_message(1, START),
    *[make_message(5, at(hours=2))] * 2,
    make_message(9, at(hours=1), raw="text"),
    make_message(7, at(hours=3)),
    commits=[(8, START), (6, at(hours=2)), (5, at(hours=2))],
)
