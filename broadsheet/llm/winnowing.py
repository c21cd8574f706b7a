"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)

from broadsheet.llm.frames import to_valid_utf8
from broadsheet.llm.words import sizes_to_offsets, code_points

GRAM_CHARS = 25
WINDOW_GRAMS = 56

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_32_MASK = np.uint64(2**32 - 1)


def winnow(
    text: Column | str, gram_chars: int = GRAM_CHARS, window_grams: int = WINDOW_GRAMS
) -> Column:
    """Return a text's fingerprint as an array of ``hash`` and ``position`` structs, sorted by code point position.

    Every n-gram of ``gram_chars`` characters is hashed, and the minimum of each sliding window of
    ``window_grams`` hashes is selected, taking the rightmost on ties. Two texts therefore share a hash within
    any common substring of ``gram_chars + window_grams - 1`` characters, and none for substrings shorter than
    ``gram_chars``.

    A text shorter than a window is treated as a single window, and one shorter than an n-gram as a single
    n-gram. A null or empty text has an empty fingerprint.
    """
    if min(gram_chars, window_grams) < 1:
        raise ValueError("grams and windows need a length of at least 1")

    @arrow_udf("array<struct<hash bigint, position int>>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hasher = RollingHash()
        min_hashes, positions = [], []
        for text_scalar in texts:
            hashes = hasher.of_grams(text_scalar.as_py(), gram_chars)
            positions.append(window_minima(hashes, window_grams))
            min_hashes.append(hashes[positions[-1]].view(np.int64))
        entries = pa.StructArray.from_arrays(
            [np.concatenate(min_hashes), np.concatenate(positions)],
            ["hash", "position"],
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.fromiter(map(len, min_hashes), int)), entries
        )

    return fingerprints(to_valid_utf8(text))


def fingerprint_documents(
    docs: DataFrame, gram_chars: int = GRAM_CHARS, window_grams: int = WINDOW_GRAMS
) -> DataFrame:
    """Return the ``doc_id`` and winnowing ``fingerprint`` of every row in ``docs``, including duplicates."""
    return docs.select(
        "doc_id", winnow("text", gram_chars, window_grams).alias("fingerprint")
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(
        try_divide(intersection_size, size(array_union(left["hash"], right["hash"]))),
        lit(1.0),
    )


class RollingHash:
    """A polynomial rolling hash modulo 2**64 that uses prefix sums to hash each n-gram in constant time."""

    def __init__(self):
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def of_grams(self, text: str, gram_chars: int) -> np.ndarray:
        """Hash each n-gram of ``gram_chars`` characters, or the whole text if it is shorter."""
        if not text:
            return np.empty(0, np.uint64)
        if len(text) > len(self._powers):
            self._powers = np.cumprod(np.full(len(text), _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(len(text), pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        width = min(gram_chars, len(text))
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(
            (code_points(text) + 1) * self._powers[: len(text)], out=prefix_sums[1:]
        )
        hashes = prefix_sums[width:] - prefix_sums[:-width]
        hashes *= self._inverse_powers[: len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX_MULTIPLIER
        return hashes


def window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each window's rightmost minimum hash, comparing only the upper 32 bits."""
    # Pack the inverted position into the lower 32 bits, so the minimum breaks ties and also encodes its position.
    keys = (hashes | _LOW_32_MASK) - np.arange(len(hashes), dtype=np.uint64)
    span = 1
    window_size = min(window_size, len(hashes))
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    distinct_keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return (~distinct_keys & _LOW_32_MASK).astype(np.int32)
