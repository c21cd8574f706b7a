"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    greatest,
    length,
    struct,
    xxhash64,
)

from broadsheet.llm.frames import stored, to_valid_utf8
from broadsheet.llm.words import (
    code_points,
    iter_chunks,
    split_words,
    concat_ranges,
    segment_sums,
)
from broadsheet.operators.ranking import top_k
from broadsheet.operators.skew import lookup_join

UNDETERMINED = "und"

# Feature kinds in backoff order: the whole word, then character n-grams of these lengths.
_WHOLE_WORD = 0
_BACKOFF = (_WHOLE_WORD, 5, 4, 3, 2, 1)

# Log probability a language assigns to a feature that was only seen in other languages.
_UNSEEN_LOG_PROB = math.log(1e-8)

_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _FrequencyTable:
    """Sparse (CSR) table for one feature kind, with the entries of feature ``i`` at ``bounds[i]:bounds[i + 1]``."""

    features: pd.Index
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, lang_ids: np.ndarray, counts: np.ndarray
    ) -> _FrequencyTable:
        order = np.lexsort([lang_ids, features])
        distinct, starts = np.unique(features[order], return_index=True)
        gain = np.maximum(
            np.log(counts / np.bincount(lang_ids, counts)[lang_ids]) - _UNSEEN_LOG_PROB,
            0,
        )
        return cls(
            pd.Index(distinct),
            np.append(starts, len(order)),
            lang_ids[order],
            gain[order].astype(np.float32),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model holding the ``languages`` in alphabetical order and a log-frequency table per feature kind."""

    languages: list[str]
    tables: dict[int, _FrequencyTable]

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct with the text's most likely language, ``lang_pred``, and a ``score`` from 0 to 1.

        The score is the language's normalized likelihood times the fraction of words with a known feature.
        Ties are broken alphabetically. Returns ``und`` with score 0 if the text is null or has no letters,
        or if the model has no languages.
        """

        @arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._identify(chunk["text"]) for chunk in chunks])

        return identify(to_valid_utf8(text))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        vocabulary, index, bounds = split_words(texts, letters_only=True)
        is_word = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )
        word_counts = segment_sums(is_word[index], bounds)
        label_ids = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        if self.languages:
            gains, is_known = self._word_gains(vocabulary)
            totals = np.array([segment_sums(gain[index], bounds) for gain in gains])
            # Words are highly correlated, so scale the log odds by the square root of the word count.
            odds = np.exp(
                (totals - totals.max(axis=0)) / np.sqrt(np.maximum(word_counts, 1))
            )
            coverage = segment_sums((is_known & is_word)[index], bounds) / np.maximum(
                word_counts, 1
            )
            label_ids = np.where(word_counts > 0, totals.argmax(axis=0) + 1, 0)
            score = coverage / odds.sum(axis=0)
        labels = pa.array([UNDETERMINED, *self.languages]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )

    def _word_gains(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean gain per language and word at the first matching backoff level, and a known-word mask."""
        words = pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False)
        gains = np.zeros((len(self.languages), len(words)), np.float32)
        match_counts = np.zeros(len(words), np.float32)
        for kind, table in self.tables.items():
            unmatched = np.flatnonzero(match_counts == 0)
            word_ids, features = _extract_features(words[unmatched], kind)
            rows = table.features.get_indexer(features)
            word_ids = unmatched[word_ids[rows >= 0]]
            rows = rows[rows >= 0]
            sizes = table.bounds[rows + 1] - table.bounds[rows]
            entries = concat_ranges(table.bounds[rows], sizes)
            flat_indices = table.language[entries].astype(np.int64) * len(
                words
            ) + np.repeat(word_ids, sizes)
            np.add.at(gains.reshape(-1), flat_indices, table.gain[entries])
            match_counts += np.bincount(word_ids, minlength=len(words))
        return gains / np.maximum(match_counts, 1), match_counts > 0


def fit_languages(
    labelled: DataFrame, texts_per_language: int = 1000, max_chars: int = 16_000_000
) -> LanguageModel:
    """Fit a model on a bounded sample of ``text`` and ``lang``, without pruning any words or n-grams.

    Whole texts are sampled in pseudo-random order until a language reaches ``texts_per_language`` or its equal
    share of ``max_chars``, which also bounds the model size. Rows with no language or text are ignored, and
    duplicates count once.
    """
    texts = labelled.select("lang", to_valid_utf8().alias("text")).where(
        col("lang").isNotNull() & (col("text") != "")
    )
    texts = texts.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    # Prefilter to about twice the sample size during the scan, so no single task receives an entire language.
    cutoff = greatest(
        F.min("draw"), 2 * texts_per_language / approx_count_distinct("draw")
    )
    cutoffs = stored(
        texts.groupBy("lang").agg(cutoff.alias("cut"), count("*").alias("rows"))
    )
    candidates = stored(
        lookup_join(texts, cutoffs, ["lang"], size="rows")
        .where("draw <= cut")
        .distinct()
    )

    sizes = candidates.select("lang", "draw", length("text").alias("chars"))
    sizes = top_k(sizes, ["lang"], ["draw"], texts_per_language, "place")
    chars_before = F.sum("chars").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - col("chars")
    selected = sizes.withColumn("before", chars_before).where(
        col("before") < max_chars / max(cutoffs.count(), 1)
    )
    sample = candidates.join(selected, ["lang", "draw"], "left_semi").select(
        "lang", "text"
    )

    partial_counts = sample.mapInArrow(
        _count_features, "lang string, kind int, feature bigint, count bigint"
    )
    counts = (
        partial_counts.groupBy("lang", "kind", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    lang_ids = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    kinds, *columns = (
        counts["kind"].to_numpy(),
        counts["feature"].to_numpy(),
        lang_ids,
        counts["count"].to_numpy(),
    )
    tables = {
        kind: _FrequencyTable.of(*(column[kinds == kind] for column in columns))
        for kind in _BACKOFF
    }
    return LanguageModel(languages, tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.predict`` fields for each row of ``docs``, including duplicates."""
    return docs.select("doc_id", model.predict().alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose ``text`` is in one of the model's languages with a score of at least ``min_score``."""
    predictions = docs.select(struct("*").alias("row"), model.predict().alias("guess"))
    is_accepted = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return predictions.where(is_accepted).select("row.*")


def _extract_features(words: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature of one kind. N-grams include word boundaries when n > 1."""
    if kind == _WHOLE_WORD:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        return np.arange(len(words)), hashes.view(np.int64)
    characters = code_points(f" {' '.join(words)} ")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    padding = int(kind > 1)
    ngram_counts = np.maximum(lengths + 2 * padding - kind + 1, 0)
    starts = concat_ranges(np.cumsum(lengths + 1) - lengths - padding, ngram_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(kind):
        hashes *= _NGRAM_HASH_BASE
        hashes += characters[offset:][starts]
    return np.repeat(np.arange(len(words)), ngram_counts), hashes.view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for language in pc.unique(chunk["lang"]):
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            vocabulary, index, _ = split_words(texts, letters_only=True)
            words = pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False)
            word_counts = np.bincount(index)
            for kind in _BACKOFF:
                word_ids, features = _extract_features(words, kind)
                distinct, inverse = np.unique(features, return_inverse=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(distinct)),
                        "kind": np.full(len(distinct), kind, np.int32),
                        "feature": distinct,
                        "count": np.bincount(inverse, word_counts[word_ids]).astype(
                            np.int64
                        ),
                    }
                )
