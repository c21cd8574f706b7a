"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from broadsheet.llm.frames import to_valid_utf8
from broadsheet.llm.words import (
    sizes_to_offsets,
    iter_chunks,
    indexed,
    concat_ranges,
    utf8_bytes,
)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Lookup table covering the leading UTF-8 bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_CALL = 64


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Only longer documents are split, and only their first piece can be short. Output columns are ``doc_id``, ``piece``
    (zero-based), ``start`` (offset within the document), ``length`` and ``ids`` (little-endian uint32 values).
    A null or empty text produces only ``end_id``. Duplicate rows each produce their own pieces.

    The tokenizer file is read only on the driver and must define a byte-level BPE tokenizer.
    """
    definition = Path(tokenizer_path or default_tokenizer()).read_text(encoding="utf-8")
    _require_plain_byte_level(json.loads(definition))
    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(
        partial(_tokenize_and_split, definition, capacity, end_id), schema
    )


class WordwiseEncoder:
    """Encoder that matches a byte-level tokenizer's output but caches the token ids of each distinct word.

    A byte-level tokenizer never merges across the boundary before a space followed by a non-whitespace character,
    so texts can be split into words at those boundaries and the words concatenated in any order.
    """

    def __init__(self, definition: str, remembered_words: int = 2**19):
        self._tokenizer = Tokenizer.from_str(definition)
        self._remembered_words = remembered_words
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text's start and the final end."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.append(_word_start_mask(data), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        vocabulary, word_indices, text_offsets = indexed(
            data, word_offsets, np.searchsorted(word_offsets, offsets)
        )
        cache_indices = self._learn(vocabulary)
        ids = self._ids.take(cache_indices[word_indices])
        # Keep the earliest entries when trimming the cache, since words seen first tend to be the most frequent.
        self._words, self._ids = (
            self._words[: self._remembered_words],
            self._ids[: self._remembered_words],
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of each word in ``vocabulary``."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(words)
        is_chunk_start = ~_word_start_mask(data)[offsets[:-1]] | (np.diff(offsets) < 2)
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = (
            data[start:end].tobytes().decode()
            for start, end in pairwise([*offsets[:-1][is_chunk_start], None])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_word_start = data == ord(" ")
    space_indices = np.flatnonzero(is_word_start[:-1])
    is_word_start[space_indices[_MAY_START_SPACE[data[space_indices + 1]]]] = False
    is_word_start[-1:] = False
    return is_word_start


def _require_plain_byte_level(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    splits_at_spaces = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = pre_tokenizer.get("add_prefix_space") or any(
        map(definition.get, ("normalizer", "truncation", "padding"))
    )
    added_tokens_supported = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in definition.get("added_tokens", ())
    )
    if alters_text or not (splits_at_spaces and added_tokens_supported):
        raise ValueError(
            "only byte-level tokenizers that keep the text as it is are supported"
        )


def _tokenize_and_split(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = None
    for chunk in iter_chunks(batches):
        encoder = encoder or WordwiseEncoder(definition)
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer((4 * sizes_to_offsets(lengths)).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
            }
        )
