"""Test WARC archives for gzip compatibility and lossless round trips, and the capture index for sort order."""

import gzip
import hashlib
import heapq
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PythonException

from broadsheet.llm.capture_index import build_capture_index, url_key
from broadsheet.llm.loser_tree import merge_runs
from broadsheet.llm.queries import archived_captures
from broadsheet.llm.warc import read_archives, write_archives
from broadsheet.llm.warc_records import (
    decode_records,
    encode_record,
    strip_trailing_zero,
)
from tests.llm.corpus import generate_text, to_sorted_tuples, with_clashing_columns
from tests.support import at, evaluate, make_df, collect_dicts, table_rows

RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(
            spark, "page_id long, url string, html string, time timestamp", rows
        ).repartition(3)
    )


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html, *_ in pages]
    for page_id, payload in payloads:
        max_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


@pytest.fixture(scope="module")
def pages():
    """Build synthetic pages where a third share one canonical URL and one body mimics a WARC record header."""
    rng = random.Random(0)
    bodies = [
        None,
        "",
        "é" * 500,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0",
        generate_text(rng, 300),
    ]
    urls = [
        None,
        "",
        "not a url\r\nWARC-Type: fake",
        *(f"https://site{n}.example/é" for n in range(9)),
    ]
    urls += ["http://www.hot.example/", "https://HOT.example#top"] * 3
    rows = [
        (
            page_id,
            rng.choice(urls),
            rng.choice([*bodies, generate_text(rng, 200)]),
            at(hours=rng.randrange(5)),
        )
        for page_id in range(-20, 280)
    ]
    return [
        *rows,
        rows[5],
        (None, urls[4], bodies[2], None),
        (300, urls[4], generate_text(rng, 200_000), at(days=-30_000)),
    ]


@pytest.fixture(scope="module")
def archives(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl"
    write_archives(
        make_pages_df(spark, pages), str(archive_dir), "time", archive_bytes=20_000
    )
    return archive_dir


def test_payloads_round_trip_and_revisits_reference_their_response(
    spark, pages, archives
):
    actual = (
        read_archives(spark, str(archives)).select(*RECORD_COLUMNS, "payload").collect()
    )
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(
        expected_records(pages)
    )
    payloads = {
        row.payload_digest: row.payload
        for row in actual
        if row.record_type == "response"
    }
    restored = [(row.page_id, payloads[row.payload_digest].decode()) for row in actual]
    assert to_sorted_tuples(restored) == to_sorted_tuples(
        (page_id, html or "") for page_id, _, html, _ in pages
    )


def test_skewed_payloads_without_broadcast(spark, pages, tmp_path, as_if_huge):
    write_archives(make_pages_df(spark, pages), f"{tmp_path}/crawl")
    assert to_sorted_tuples(
        read_archives(spark, f"{tmp_path}/crawl")[RECORD_COLUMNS].collect()
    ) == to_sorted_tuples(expected_records(pages))


def test_files_are_valid_gzip_and_offsets_locate_single_records(spark, archives):
    captures = read_archives(spark, str(archives), with_payload=False).collect()
    assert (
        len(list(archives.glob("*.warc.gz"))) == len({row.file for row in captures}) > 3
    )
    assert sum(row.length for row in captures) == sum(
        path.stat().st_size for path in archives.glob("*.warc.gz")
    )
    response_ids, referenced_ids = set(), set()
    for row in captures:
        record = gzip.decompress(
            Path(urlparse(row.file).path).read_bytes()[
                row.offset : row.offset + row.length
            ]
        )
        header_bytes, _, block = record.partition(b"\r\n\r\n")
        version, *fields = header_bytes.decode().split("\r\n")
        headers = dict(field.split(": ", 1) for field in fields)
        assert (version, headers["WARC-Type"]) == ("WARC/1.1", row.record_type)
        assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        response_ids.add(
            headers["WARC-Record-ID"] if row.record_type == "response" else None
        )
        referenced_ids.add(headers.get("WARC-Refers-To"))
    assert len(referenced_ids) == 3 and referenced_ids <= response_ids


@pytest.mark.parametrize(("shards", "block_lines"), [(1, 256), (3, 2), (16, 1)])
def test_index_is_globally_sorted_and_numbers_captures_per_url(
    spark, archives, shards, block_lines
):
    captures_df = read_archives(spark, str(archives), with_payload=False)
    captures_df = captures_df.union(captures_df.filter("page_id % 7 = 0"))
    index = collect_dicts(
        build_capture_index(captures_df, shards, block_lines).orderBy("position")
    )
    assert to_sorted_tuples(
        [row[name] for name in captures_df.columns] for row in index
    ) == to_sorted_tuples(row.values() for row in collect_dicts(captures_df))
    sort_keys = [
        (row["url_key"], row["captured_at"], row["page_id"] is not None, row["page_id"])
        for row in index
    ]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for position, row in enumerate(index):
        capture_counts[row["url_key"]] += 1
        assert (row["position"], row["capture_number"]) == (
            position,
            capture_counts[row["url_key"]],
        )
    assert capture_counts["example,hot)/"] > len(index) / 4


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://user@WWW.News.Example.com:80/A/b/?z=1&a=2#top": "com,example,news)/a/b?a=2&z=1",
        "https://example.com:8443": "com,example:8443)/",
        "http://[::1]/a b": "[::1])/a%20b",
        "about:blank": "about:blank",
        None: "",
    }
    assert evaluate(spark, url_key, list(expected_keys)) == list(expected_keys.values())


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5, 8, 37])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(30), k=rng.randrange(12))) for _ in range(count)]
    assert list(merge_runs(runs)) == list(heapq.merge(*runs))


def test_record_over_16_mib_round_trips_with_text_writer_delimiter():
    blocks = [b"a" * 2**24, b"after"]
    archive = b"".join(
        strip_trailing_zero(encode_record({}, block, 1)) + b"\0" for block in blocks
    )
    assert [record.payload for record in decode_records(archive)] == blocks
    assert gzip.decompress(archive).endswith(b"after\r\n\r\n")


def test_truncated_archive_error_reports_file_and_offset(spark, archives, tmp_path):
    # Deliberately truncate the last record.
    (tmp_path / "broken.warc.gz").write_bytes(
        next(archives.glob("*.warc.gz")).read_bytes()[:-5]
    )
    with pytest.raises(
        PythonException, match=r"broken.warc.gz: the record at byte \d+ is cut off"
    ):
        read_archives(spark, str(tmp_path)).collect()


def test_query_matches_reference_on_sample_data(spark, data_dir):
    pages = [tuple(page.values()) for page in table_rows(data_dir, "pages")]
    assert to_sorted_tuples(
        archived_captures(spark, data_dir)[RECORD_COLUMNS].collect()
    ) == to_sorted_tuples(expected_records(pages))


def test_empty_table_and_existing_output_directory(spark, tmp_path):
    write_archives(make_pages_df(spark, []), f"{tmp_path}/crawl")
    assert build_capture_index(read_archives(spark, f"{tmp_path}/crawl")).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), f"{tmp_path}/crawl")
