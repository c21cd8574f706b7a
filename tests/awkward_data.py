"""A small edge-case dataset with many ties, boundary values and nulls, and one hot key.

All data is synthetic, including the malformed JSON and XML.
"""

import json
import random
from xml.sax.saxutils import escape

from tests.support import at, make_message, write_tables

WORDS = "banjir Jakarta RUPIAH naik turun Pantai presiden vaksin film kampus tenis harga beras 2026".split()
EDGE_CASE_TOKENS = [
    "yang",
    "DPR:",
    "harga,",
    "café",
    "",
    "sepak bola",
    "a\tb",
    "naik\n",
    "🔥",
    "beras\u00a0naik",
]
COMMON_TITLES = [None, "", " ", "Harga beras naik turun", " harga  BERAS naik turun"]
SOURCES = [
    "Kabar",
    "Kabar",
    "Kabar",
    "kabar",
    "Kabar ",
    "",
    "Unknown",
    "Édisi",
    "Zona",
    "Warta",
    None,
]
LIVE_PAGE = "https://kabar.example/langsung"
EDGE_CASE_URLS = [
    None,
    "",
    " ",
    "no-host",
    "https:///path-only",
    "ftp://files.example/money",
    "HTTP://WWW.Kabar.example/langsung//",
    "https://kabar.example/langsung?utm_source=x&&#top",
    "https://kabar.example/langsung?page=2&utm_medium=y",
    "http://kabar.example/langsung/?utm_a=1&page=2",
    "https://zona.example:8080/internasional/1",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "kemarin",
    "2026-02-30T10:00:00",
    "2026-03-03T24:00:00",
    "2026-03-03 10:00:00",
    "2026-03-03T10:00:00\n",
    "2026-03-03T10:00:00.1234567",
    "2026-03-03T00:30:00+07:00",
    "2026-03-08T23:30:00.5-05:30",
    "2026-03-08T02:30:00Z",
]


class ArticleGenerator:
    """Generates random articles from a small pool of words, hosts and timestamps, so that values often collide."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def sometimes(self, edge_cases, default, probability=0.2):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def instant(self, days):
        return at(
            days=self.random.randrange(days),
            hours=self.random.choice([0, 0, 1, 23]),
            minutes=self.random.choice([0, 0, 5, 30]),
            microseconds=self.random.choice([0, 0, 0, 1]),
        )

    def title(self):
        words = [
            self.sometimes(EDGE_CASE_TOKENS, self.random.choice(WORDS))
            for _ in range(self.random.randint(1, 8))
        ]
        return self.sometimes(COMMON_TITLES, " ".join(words), 0.35)

    def url(self):
        host = self.random.choice(["kabar", "www.kabar", "zona", "warta", "Edisi"])
        section = self.random.choice(["politik", "Money", "baca", "olahraga"])
        default_url = f"https://{host}.example/{section}/{self.random.randrange(8)}"
        return self.sometimes(
            [LIVE_PAGE], self.sometimes(EDGE_CASE_URLS, default_url), 1 / 3
        )

    def article(self, fetched_at):
        received_at = fetched_at + (self.instant(1) - at()) - (at(minutes=5) - at())
        return {
            "title": self.title(),
            "description": self.sometimes(
                [None, "", " ", "🔥" * 201, "<b>tebal</b>"], self.title()
            ),
            "summary": self.title(),
            "url": self.url(),
            "source": self.random.choice(SOURCES),
            "published_at": self.sometimes(
                EDGE_CASE_TIMES, self.instant(18).isoformat() + "+07:00"
            ),
            "timestamp": self.sometimes(EDGE_CASE_TIMES, fetched_at.isoformat()),
            "consumer_timestamp": self.sometimes(
                EDGE_CASE_TIMES, received_at.isoformat()
            ),
        }

    def archive(self, channel):
        for seq in self.random.sample(range(2000), 300):
            fetched_at = self.instant(18)
            default_name = f"news_{channel}_{fetched_at:%Y-%m-%d_%H-%M-%S}.json"
            edge_case_names = [
                "scratch.json",
                "news_2026-13-01_00-00-00.json",
                "copy_2026-03-04.json.bak",
            ]
            article = self.sometimes([{}], self.article(fetched_at), 0.03)
            file_name = self.sometimes(edge_case_names, default_name, 0.05)
            yield {
                **article,
                "seq": seq,
                "file_name": file_name,
                "fetch_timestamp": article.get("timestamp"),
            }

    def messages(self):
        edge_case_values = [
            None,
            "",
            "{}",
            "null",
            "[{}]",
            "plain",
            '{"title": "cut',
            '{"title": "x"} y',
            "{'url': 'q'}",
        ]
        for offset, msg_time in enumerate(sorted(self.instant(6) for _ in range(400))):
            article = self.article(self.sometimes([self.instant(6)], msg_time))
            article["title"] = (
                f"{article['title']} kilat{msg_time.day % 3} kabut{msg_time.hour}"
            )
            article = {
                name: value
                for name, value in article.items()
                if self.random.random() < 0.9
            }
            topic = self.sometimes(
                ["NEWS-API", "other"],
                self.random.choice(["news-api", "news-rss"]),
                0.05,
            )
            value = self.sometimes(
                edge_case_values,
                json.dumps(article, indent=self.random.choice([None, 1])),
                0.1,
            )
            row = make_message(
                3 * (offset ^ 5),
                msg_time,
                topic,
                self.random.choice([0, 0, 1, 2]),
                value,
            )
            yield row | {"msg_key": self.random.choice([None, "sports", "economy"])}

    def commits(self):
        for _ in range(60):
            yield {
                "group_name": self.random.choice(["news-consumer-group", "indexer"]),
                "topic": self.random.choice(["news-api", "news-rss", "silent"]),
                "msg_partition": self.random.randrange(2),
                "next_offset": self.random.randrange(0, 900, 30),
                "committed_at": self.instant(5),
            }

    def responses(self):
        for response_id in range(160):
            articles = [
                self.sometimes([None, {}, 7, []], self._listed(), 0.15)
                for _ in range(3)
            ]
            body = json.dumps({"articles": articles, "total": 3})
            edge_case_bodies = [
                None,
                "",
                "[]",
                body[:-1],
                body + "]",
                '{"articles": null}',
                '{"articles": {"url": "u"}}',
            ]
            yield {
                "response_id": response_id,
                "provider": self.sometimes(["newsapi", "newsapi", "GNews"], "gnews"),
                "fetched_at": self.instant(2),
                "http_status": self.sometimes([None, 304, 400, 429], 200),
                "body": self.sometimes(edge_case_bodies, body),
            }

    def _listed(self):
        article = self.article(at())
        source = self.sometimes([None, {}], {"name": article["source"]})
        extra_fields = {
            "link": self.url(),
            "image": "a.jpg",
            "urlToImage": "b.jpg",
            "publishedAt": article["published_at"],
        }
        return {**article, **extra_fields, "source": source}

    def fetches(self):
        for fetch_id in range(80):
            items = "".join(
                self.sometimes(["<item/>"], self._item())
                for _ in range(self.random.randrange(4))
            )
            body = f'<?xml version="1.0"?>\n<rss version="2.0"><channel><title>feed</title>{items}</channel></rss>'
            edge_case_bodies = [
                None,
                "",
                body[:-3],
                body + "x",
                "<html/>",
                "<feed><entry/></feed>",
                "<rss>&</rss>",
            ]
            yield {
                "fetch_id": fetch_id,
                "feed_id": self.random.choice([1, 1, 2, 3, 4, 99]),
                "fetched_at": self.instant(2),
                "http_status": self.sometimes([None, 404, 500], 200, 0.5),
                "body": self.sometimes(edge_case_bodies, body),
            }

    def _item(self):
        dates = [
            "Mon, 27 Apr 2026 10:30:00 +0700",
            "2 Mar 2026 01:05 GMT",
            "31 Feb 2026 10:00 UT",
            *EDGE_CASE_TIMES,
        ]
        fields = {
            "title": self.title(),
            "link": self.url(),
            "url": self.url(),
            "description": "<p>a &amp; b</p> ",
            "pubDate": self.random.choice(dates),
        }
        elements = (
            f"<{name}>{escape(text)}</{name}>"
            for name, text in fields.items()
            if text is not None
        )
        return f"<item>{''.join(elements)}</item>"

    def snapshots(self):
        for snapshot_id in range(12):
            articles = [
                self.sometimes([None, 3], self.article(self.instant(1)), 0.1)
                for _ in range(15)
            ]
            content = json.dumps(
                self.random.choice([articles, {"articles": articles}]), indent=2
            )
            yield {
                "snapshot_id": snapshot_id,
                "channel": self.random.choice(["api", "rss"]),
                "written_at": self.instant(1),
                "content": self.sometimes(
                    [None, "", content[:-2], '{"status": "up"}'], content, 0.25
                ),
            }

    def with_repeats(self, rows):
        rows = list(rows)
        return rows + self.random.sample(rows, len(rows) // 5) + rows[:1] * 10


def write_edge_case_tables(output_dir, seed=7):
    generator = ArticleGenerator(seed)
    backup_to_primary = {1: None, 2: 1, 3: 3, 4: 77}
    feeds = [
        {
            "feed_id": i,
            "feed_name": f"Feed {i}",
            "feed_url": "-",
            "backup_for": primary_id,
        }
        for i, primary_id in backup_to_primary.items()
    ]
    return write_tables(
        output_dir,
        feeds=feeds,
        api_archive=generator.archive("api"),
        rss_archive=generator.archive("rss"),
        topic_messages=generator.with_repeats(generator.messages()),
        consumer_commits=generator.with_repeats(generator.commits()),
        api_responses=generator.with_repeats(generator.responses()),
        feed_fetches=generator.with_repeats(generator.fetches()),
        snapshot_files=generator.snapshots(),
    )
