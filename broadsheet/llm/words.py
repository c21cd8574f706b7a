"""Tokenize batches of texts without creating a Python object per word.

Each batch is dictionary-encoded, so expensive operations run once per distinct word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text a task processes at once. Task memory is a small multiple of this or of the longest text.
CHUNK_BYTES = 4 * 2**20

_SPACE, _LETTER, _DIGIT, _SIGN = range(4)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, where text ``i`` has the words ``vocabulary[index[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes of ``text``, exceeding that by less than one row."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = utf8_bytes(batch["text"])
            split_points = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def indexed(
    data: np.ndarray, word_offsets: np.ndarray, text_offsets: np.ndarray
) -> TokenizedTexts:
    """Dictionary-encode the concatenated UTF-8 bytes of all words into ``TokenizedTexts``."""
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)


def split_words(texts: pa.Array, letters_only: bool = False) -> TokenizedTexts:
    """Split texts into maximal runs of letters (with combining marks), digits or other symbols, dropping whitespace."""
    data, offsets = utf8_bytes(texts)
    char_classes = _byte_char_classes(data)
    token_mask = char_classes == _LETTER if letters_only else char_classes != _SPACE
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1] & token_mask)
    ends = np.flatnonzero(is_start[1:] & token_mask) + 1
    return indexed(
        data[token_mask],
        sizes_to_offsets(ends - starts),
        np.searchsorted(starts, offsets),
    )


def _char_class(code_point: int) -> int:
    character = chr(code_point)
    if character.isspace():
        return _SPACE
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SIGN
    )


def _byte_char_classes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(bytes(map(_char_class, range(256)))), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    unique_code_points, inverse = np.unique(
        code_points(data[non_ascii].tobytes().decode()), return_inverse=True
    )
    char_index = np.cumsum(data[non_ascii] >= 0xC0) - 1
    char_classes[non_ascii] = np.fromiter(
        map(_char_class, unique_code_points.tolist()), np.uint8
    )[inverse][char_index]
    return char_classes
