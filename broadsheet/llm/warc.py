"""Read and write WARC archives of web pages, deduplicating large payloads on write."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from broadsheet.llm.warc_records import (
    Record,
    decode_records,
    encode_record,
    strip_trailing_zero,
)
from broadsheet.llm.words import CHUNK_BYTES, iter_chunks
from broadsheet.operators.skew import lookup_join
from broadsheet.storage import files

RESPONSE, REVISIT = "response", "revisit"

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 * 2**20

# Defaults for pages with no URL or capture time; the WARC format requires both.
DEFAULT_URL = "about:blank"
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a record to ``.warc.gz`` files in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    a response record and the others become revisit records. Rows tied on that id are all responses, and null
    ids sort lowest. Null html is written as an empty payload. A missing URL or time defaults to ``DEFAULT_URL``
    or ``DEFAULT_CAPTURE_TIME``, and spaces and control characters in URLs are percent-encoded. Files roll over
    once they reach ``archive_bytes``. The folder is published atomically.
    """
    spark = pages.sparkSession
    time = col(time_column).cast("timestamp") if time_column else lit(None)
    url = coalesce(nullif(make_valid_utf8("url"), lit("")), lit(DEFAULT_URL))
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        coalesce(time, lit(DEFAULT_CAPTURE_TIME)).alias("time"),
    )
    captures = pages.select(
        capture.alias("capture"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("text"),
    )
    captures = captures.withColumn("digest", unhex(sha1("text")))
    large_captures = captures.where(length("text") >= min_revisit_bytes)
    digest_counts = large_captures.groupBy("digest").agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    )
    captures = lookup_join(
        captures, digest_counts.where("copies > 1"), ["digest"], "left", size="copies"
    )
    records = captures.mapInArrow(
        partial(_write_records, archive_bytes, compression_level),
        "volume bigint, record binary",
    )

    with files.StagingFolder(
        spark, folder.rstrip("/").rpartition("/")[0] or "."
    ) as staging:
        # The text writer preserves raw bytes and commits a retried task only once.
        # Its line separator supplies each record's trailing zero byte.
        lines = records.withColumn("record", col("record").cast("string"))
        lines.write.partitionBy("volume").text(
            staging.path, compression="none", lineSep="\0"
        )
        volumes = files.list_visible_names(spark, staging.path)
        part_files = [
            f"{volume}/{name}"
            for volume in volumes
            for name in files.list_visible_names(spark, f"{staging.path}/{volume}")
        ]
        files.make_folder(spark, f"{staging.path}/named")
        for index, part_file in enumerate(part_files):
            staging.publish(
                f"{staging.path}/named/pages-{index:07d}.warc.gz", part_file
            )
        staging.publish(folder, "named")


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``folder`` into one row per response or revisit record.

    The columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, the full payload's ``payload_bytes``
    and hex SHA-1 ``payload_digest``, ``refers_to`` (a revisit's original page id), and the ``file``, ``offset``
    and ``length`` of the compressed record. ``with_payload`` adds each response's ``payload``. Fields missing
    from a record are null.

    Each file is read by a single task. A corrupt record or a payload digest mismatch raises an error.
    """
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _CAPTURE_SCHEMA
    )
    archives = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return archives.select("path", "content").mapInArrow(
        partial(_read_records, schema), from_arrow_schema(schema)
    )


def _capture_identifiers(
    capture: dict, digest: bytes
) -> tuple[str, str, str, int | None]:
    """Return the record id, URL, date and page id that identify a capture in WARC headers."""
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", capture["url"]
    )
    date = capture["time"].astimezone(UTC).replace(tzinfo=None).isoformat() + "Z"
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {capture['page_id']} {digest.hex()}"
    )
    return f"<{record_id.urn}>", url, date, capture["page_id"]


def _encode_page(page: dict, level: int) -> bytes:
    capture = page["capture"]
    original = page["original"]
    digest = page["digest"]
    payload = page["text"]
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    headers = {"WARC-Type": REVISIT if is_revisit else RESPONSE}
    headers.update(
        zip(
            ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID"),
            _capture_identifiers(capture, digest),
        )
    )
    if is_revisit:
        fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "Refers-To-Page-ID",
        )
        headers.update(zip(fields, _capture_identifiers(original, digest)))
        headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(digest).decode()
    headers["Content-Type"] = "application/http; msgtype=response"
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    return encode_record(
        {name: value for name, value in headers.items() if value is not None},
        block,
        level,
    )


def _write_records(
    archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_written = 0
    for chunk in iter_chunks(batches):
        volumes, records = [], []
        for page in chunk.to_pylist():
            volumes.append(bytes_written // archive_bytes)
            records.append(strip_trailing_zero(_encode_page(page, level)))
            bytes_written += len(records[-1]) + 1
        yield pa.record_batch({"volume": volumes, "record": records})


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"-?[0-9]+", text or "") else None


def _record_to_capture(record: Record, path: str) -> dict:
    headers = record.headers
    is_response = record.headers["warc-type"] == RESPONSE
    algorithm, _, header_digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm == "sha1":
        header_digest = (
            header_digest.lower()
            if len(header_digest) == 40
            else base64.b32decode(header_digest, casefold=True).hex()
        )
    else:
        header_digest = None
    digest = hashlib.sha1(record.payload).hexdigest() if is_response else header_digest
    if header_digest not in (None, digest):
        raise ValueError(
            f"the payload at byte {record.offset} does not match its digest"
        )
    return {
        "page_id": _parse_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "captured_at": (
            datetime.fromisoformat(headers["warc-date"])
            if "warc-date" in headers
            else None
        ),
        "record_type": headers["warc-type"],
        "payload_bytes": (
            len(record.payload)
            if is_response
            else _parse_int(record.http_headers.get("content-length"))
        ),
        "payload_digest": digest,
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "file": path,
        "offset": record.offset,
        "length": record.length,
        "payload": record.payload if is_response else None,
    }


def _read_records(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            captures, buffered_bytes = [], 0
            try:
                for record in decode_records(memoryview(content.as_buffer())):
                    if record.headers.get("warc-type") in (RESPONSE, REVISIT):
                        captures.append(_record_to_capture(record, path))
                        buffered_bytes += record.length + len(record.payload)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(captures, schema)
                        captures, buffered_bytes = [], 0
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error
            yield pa.RecordBatch.from_pylist(captures, schema)
