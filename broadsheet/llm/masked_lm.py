"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020), using a model fitted on the whole corpus.

Each token is masked in turn and predicted from its left and right context, with a class-based factorization
(Goodman, 2001):

    P(token | context) = P(token class | context) * P(token | token class)

A ``WindowNetwork`` predicts the first factor. The second comes from exact counts of the full vocabulary, which
stay in a DataFrame. Tokens are case-sensitive runs of letters, digits or other symbols.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from broadsheet.llm.frames import stored, to_valid_utf8
from broadsheet.llm.window_network import NetworkConfig, WindowNetwork
from broadsheet.llm.words import (
    TokenizedTexts,
    iter_chunks,
    split_words,
    segment_sums,
    utf8_bytes,
)

_BATCH_TOKENS = 2048
_PADDING_ID = 0


@dataclass(frozen=True)
class _TokenEncoder:
    """Maps tokens to network input ids and class ids, given the ``common`` tokens by descending ``counts``.

    Half of the input ids and class ids are reserved for the most frequent tokens, one each. Other tokens are
    hashed into the remaining ids by suffix, which is a strong signal of language and morphology.
    """

    layout: NetworkConfig
    common: pa.Array
    counts: np.ndarray

    def ranks(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each token's rank among the common tokens, or -1 if it is not one of them."""
        return pc.index_in(vocabulary, self.common).fill_null(-1).to_numpy()

    def examples(
        self, tokens: TokenizedTexts, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context window and target class of every token. Windows are padded at text boundaries."""
        suffix_hashes = _suffix_hashes(tokens.vocabulary)
        radius = self.layout.radius
        padding_before = radius * np.repeat(
            np.arange(1, len(tokens.bounds)), np.diff(tokens.bounds)
        )
        positions = np.arange(len(tokens.index)) + padding_before
        padded = np.full(
            len(tokens.index) + radius * len(tokens.bounds), _PADDING_ID, np.int32
        )
        padded[positions] = (
            1 + _bucket_ids(ranks, suffix_hashes, self.layout.inputs - 1)
        )[tokens.index]
        context = np.stack(
            [
                padded[positions + offset]
                for offset in range(-radius, radius + 1)
                if offset
            ],
            axis=1,
        )
        return (
            context,
            _bucket_ids(ranks, suffix_hashes, self.layout.classes)[tokens.index],
        )


@dataclass(frozen=True)
class MaskedModel:
    """Fitted network ``weights``, add-one smoothed token counts per class, and a ``token``/``count`` vocabulary."""

    coding: _TokenEncoder
    weights: np.ndarray
    class_sizes: np.ndarray
    vocabulary: DataFrame


def fit_masked_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    phases: Sequence[int] = (1, 3, 12),
    learning_rate: float = 0.01,
    common_tokens: int = 2**17,
    seed: int = 0,
) -> MaskedModel:
    """Count all tokens in ``text`` and train for one epoch. Null texts are empty; duplicate rows each count.

    Texts are split into ``phases`` of the given relative sizes. In each phase, every task trains its own replica
    of the network and the weights are then averaged (McDonald et al., 2010); the short early phases align the
    replicas. Counts of the top ``common_tokens`` tokens are sent to tasks; the rest are looked up with a join.
    """
    texts = docs.select(to_valid_utf8().alias("text"))
    partial_counts = texts.mapInArrow(
        _count_tokens, "token string, ending int, count bigint"
    )
    vocabulary = stored(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    top = _most_frequent_tokens(vocabulary, max(common_tokens, config.inputs))
    encoder = _TokenEncoder(
        config,
        top["token"].combine_chunks().cast(pa.large_string()),
        top["count"].to_numpy(),
    )

    class_sizes = np.ones(config.classes)
    class_counts = vocabulary.mapInArrow(
        partial(_count_classes, encoder), "class bigint, count double"
    )
    for class_id, count in class_counts.groupBy("class").sum("count").collect():
        class_sizes[class_id] += count

    weights = config.initial_weights(class_sizes / class_sizes.sum(), seed)
    bucket = pmod(xxhash64("text", lit(seed)), sum(phases))
    for start, end in pairwise([0, *accumulate(phases)]):
        train = partial(_train_partition, encoder, weights, learning_rate, seed)
        replicas = texts.filter(bucket.between(start, end - 1)).mapInArrow(
            train, "place int, weight float, tokens bigint"
        )
        weighted_mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum(
            "tokens"
        )
        averaged = (
            replicas.groupBy("place").agg(weighted_mean.alias("weight")).toArrow()
        )
        weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
    return MaskedModel(encoder, weights, class_sizes, vocabulary.drop("ending"))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_words``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    The log-likelihood is the sum of the natural logs of all tokens' conditional probabilities. The perplexity
    is ``exp(-log_likelihood / n_words)``, so lower means more typical. Only runs of letters count as words;
    otherwise predictable symbols would artificially improve a text's score.

    Out-of-vocabulary tokens get a count of 1. A text that is null or has no tokens has log-likelihood 0, and
    one without words has null perplexity. Duplicate rows are preserved.
    """
    score = partial(_score_partition, model.coding, model.weights, model.class_sizes)
    schema = "doc_id bigint, n_tokens bigint, n_words bigint, known_part double, rare array<string>"
    scored = docs.select(
        col("doc_id").cast("long"), to_valid_utf8().alias("text")
    ).mapInArrow(score, schema)
    scored = stored(scored.withColumn("row", monotonically_increasing_id()))
    # This join has no hot keys: a rare token is less frequent than each of the many common tokens.
    rare_tokens = scored.select("row", explode("rare").alias("token")).join(
        model.vocabulary, "token"
    )
    rare_log_counts = rare_tokens.groupBy("row").agg(
        F.sum(log("count")).alias("rare_part")
    )
    log_likelihood = col("known_part") + zeroifnull("rare_part")
    return scored.join(rare_log_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        "n_words",
        log_likelihood.alias("log_likelihood"),
        exp(try_divide(-log_likelihood, "n_words")).alias("pseudo_perplexity"),
    )


def _most_frequent_tokens(vocabulary: DataFrame, k: int) -> pa.Table:
    """Return the top ``k`` tokens by count. A histogram gives a cutoff first, so tasks send few extra rows."""
    level = floor(8 * log2("count"))
    histogram = dict(sorted(vocabulary.groupBy(level).count().collect(), reverse=True))
    min_level = next(
        (
            cutoff
            for cutoff, n_tokens in zip(histogram, accumulate(histogram.values()))
            if n_tokens >= k
        ),
        0,
    )
    return (
        vocabulary.filter(level >= min_level)
        .orderBy(desc("count"), "token")
        .limit(k)
        .toArrow()
    )


def _suffix_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each token."""
    data, offsets = utf8_bytes(vocabulary)
    last = offsets[1:] - 1
    suffixes = (
        data[np.maximum(last - 1, offsets[:-1])].astype(np.uint32) << 8 | data[last]
    )
    return (suffixes * np.uint32(0x9E3779B1) >> 12).astype(np.int32)


def _bucket_ids(
    ranks: np.ndarray, suffix_hashes: np.ndarray, n_buckets: int
) -> np.ndarray:
    n_reserved = n_buckets // 2
    return np.where(
        (ranks >= 0) & (ranks < n_reserved),
        ranks,
        n_reserved + suffix_hashes % (n_buckets - n_reserved),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens, index, _ = split_words(chunk["text"])
        yield pa.record_batch(
            {
                "token": tokens.cast("string"),
                "ending": _suffix_hashes(tokens),
                "count": np.bincount(index),
            }
        )


def _count_classes(
    coding: _TokenEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        classes = _bucket_ids(
            coding.ranks(batch["token"]),
            batch["ending"].to_numpy(),
            coding.layout.classes,
        )
        counts = np.bincount(classes, batch["count"].to_numpy())
        yield pa.record_batch({"class": np.arange(len(counts)), "count": counts})


def _train_partition(
    coding: _TokenEncoder,
    weights: np.ndarray,
    rate: float,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(coding.layout, weights)
    rng = np.random.default_rng(seed)
    n_tokens = 0
    for chunk in iter_chunks(batches):
        tokens = split_words(chunk["text"])
        context, target = coding.examples(tokens, coding.ranks(tokens.vocabulary))
        order = rng.permutation(len(target))
        for start in range(0, len(order), _BATCH_TOKENS):
            minibatch = order[start : start + _BATCH_TOKENS]
            network.learn(
                context.take(minibatch, axis=0).astype(np.intp), target[minibatch], rate
            )
        n_tokens += len(target)
    if n_tokens:
        indices = np.arange(len(weights), dtype=np.int32)
        yield pa.record_batch(
            {
                "place": indices,
                "weight": network.weights,
                "tokens": np.full(len(weights), n_tokens),
            }
        )


def _score_partition(
    coding: _TokenEncoder,
    weights: np.ndarray,
    class_sizes: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each text's log-likelihood, excluding the log counts of its ``rare`` tokens."""
    network = WindowNetwork(coding.layout, weights)
    log_counts = np.append(np.log(coding.counts), 0)
    for chunk in iter_chunks(batches):
        tokens = split_words(chunk["text"])
        ranks = coding.ranks(tokens.vocabulary)
        context, target = coding.examples(tokens, ranks)
        log_probs = log_counts[ranks][tokens.index] - np.log(class_sizes)[target]
        for start in range(0, len(target), _BATCH_TOKENS):
            minibatch = slice(start, start + _BATCH_TOKENS)
            log_probs[minibatch] += network.log_probabilities(
                context[minibatch], target[minibatch]
            )
        is_word = pc.match_substring_regex(tokens.vocabulary, r"^\pL").to_numpy(
            zero_copy_only=False
        )
        rare_positions = np.flatnonzero((ranks < 0)[tokens.index])
        rare_tokens = tokens.vocabulary.take(tokens.index[rare_positions]).cast(
            "string"
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_words": segment_sums(is_word[tokens.index], tokens.bounds).astype(
                    np.int64
                ),
                "known_part": segment_sums(log_probs, tokens.bounds),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, tokens.bounds), rare_tokens
                ),
            }
        )
