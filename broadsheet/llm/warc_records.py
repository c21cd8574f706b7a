"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14


class Record(NamedTuple):
    """A decoded record: its byte range in the file, WARC and HTTP headers keyed by lowercase name, and payload."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its ``Content-Length``. Header values must not contain line breaks."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, so that appending one restores a valid record.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
    If that byte is nonzero, an empty member, which gzip readers skip, is appended and stripped instead.
    """
    return (
        member[:-1]
        if member[-1] == 0
        else member + zlib.compress(b"", wbits=_GZIP_WBITS)[:-1]
    )


def decode_records(archive: bytes | memoryview) -> Iterator[Record]:
    """Yield the records of a whole ``.warc.gz`` file. Raise ``ValueError`` at the first corrupt or truncated one."""
    end = 0
    while end < len(archive):
        start = end
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        try:
            while not decompressor.eof and end < len(archive):
                chunks.append(decompressor.decompress(archive[end : end + _READ_BYTES]))
                end = min(end + _READ_BYTES, len(archive)) - len(
                    decompressor.unused_data
                )
        except zlib.error as error:
            raise ValueError(f"the record at byte {start} is damaged") from error
        if not decompressor.eof:
            raise ValueError(f"the record at byte {start} is cut off")
        if any(chunks):
            yield Record(start, end - start, *_parse_record(b"".join(chunks), start))


def _parse_record(
    record: bytes, offset: int
) -> tuple[dict[str, str], dict[str, str], bytes]:
    headers, body = _split_headers(record)
    content_length = headers.get("content-length", "")
    if (
        not record.startswith(b"WARC/")
        or not content_length.isdigit()
        or body[int(content_length) :] != _BLANK_LINE
    ):
        raise ValueError(f"the bytes at {offset} are not one WARC record")
    block = body[: int(content_length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return (headers, *_split_headers(block)) if is_http else (headers, {}, block)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body
