"""Corpus-wide line deduplication using an exact set-similarity join (Xiao et al., 2008).

Each line's words are sorted by ascending frequency. Similar lines must share a word in their prefixes, so only
the prefixes are joined. Length, positional and bitmap filters (Sandes et al., 2020) prune most candidate pairs,
and the rest are verified against the actual words. The implementation uses only Spark SQL expressions.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    inline,
    lag,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sha1,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from broadsheet.functions.binding import let
from broadsheet.functions.numbers import ceil_div, floor_div
from broadsheet.llm.frames import document_key, stored
from broadsheet.operators.rows import union_all, with_column_evaluated_once
from broadsheet.operators.skew import broadcast_if_small, lookup_join, salted_join
from broadsheet.session import session_settings, shuffle_partitions

SIMILARITY_THRESHOLD = 0.8

# Number of hash buckets for word counts. Collisions can add work but never lose a match, because the filters
# are exact under any consistent global token order.
_COUNTERS = 2**18

# Word counts are quantized to a one-byte log scale with this many levels per doubling.
_LEVELS_PER_DOUBLING = 3
_MAX_LEVEL = 127

# Words in more than 2 ** _HOT_DOUBLINGS lines are hot keys and only go through skew-aware joins.
_HOT_DOUBLINGS = 19

# Spark generates code for plain expressions but interprets lambdas, so per-word expressions are unrolled for
# this many leading words of a line.
_UNROLL_LIMIT = 64

# A token's candidates are split into ordered buckets of about _QUEUE lines if there are more than _CROWD.
_CROWD, _QUEUE = 8, 256

_SUBQUERIES_IN_LAMBDAS = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)
_BITMAP_COLUMNS = ("bitmap_0", "bitmap_1")
_SUMMARY_COLUMNS = ("size", *_BITMAP_COLUMNS)


def find_duplicate_lines(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``removed_lines`` for each row of ``docs``.

    Lines are split on line feeds, numbered from 0 and ordered by ``doc_id`` (nulls first), then line number.
    Words are lowercased and split on spaces, tabs and carriage returns. A line is removed if its word set has a
    Jaccard similarity of at least ``threshold`` with any earlier line, even one that was itself removed.

    Lines without words are kept. A null text stays null and has no lines. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are ordered by hash.
    """
    deduplicated = _deduplicate_lines(docs.select("doc_id", "text"), threshold)
    return deduplicated.select("row.doc_id", "text", "n_lines", "removed_lines")


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_duplicate_lines`` and drop rows that lose all their words."""
    deduplicated = _deduplicate_lines(docs, threshold)
    remaining = deduplicated.filter(
        (F.size("removed_lines") == 0) | col("kept").isNotNull()
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _has_words(line: Column) -> Column:
    return line.rlike("[^ \t\r]")


def _split_tokens(line: Column) -> Column:
    """Split a line into words, keeping duplicates and empty strings. A single-character split avoids a regex."""
    normalized = when(
        line.contains("\t") | line.contains("\r"), regexp_replace(line, "[\t\r]", " ")
    ).otherwise(line)
    return split(lower(normalized), " ")


def _deduplicate_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each ``row`` with its new ``text``, ``n_lines``, ``removed_lines`` and ``kept`` non-blank line numbers."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(document_key().alias("key"), "text")
    # The frequency table is an uncorrelated subquery inside a lambda, which Spark rejects by default.
    with session_settings(docs.sparkSession, {_SUBQUERIES_IN_LAMBDAS: "true"}):
        signatures = _signatures(texts, similarity)
    duplicate_ids = _find_near_duplicate_ids(texts, signatures, similarity)
    originals = lookup_join(
        signatures.select("id", "place"), duplicate_ids, ["id"], "left_anti"
    )
    # Sorting with a leading numeric key is much cheaper than sorting by a struct alone.
    retained = originals.groupBy("place.key.text_hash", "place.key").agg(
        collect_list("place.number").alias("kept")
    )

    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    rows = rows.select("key.text_hash", "*").join(
        retained, ["text_hash", "key"], "left"
    )
    rows = with_column_evaluated_once(
        rows, "lines", coalesce(_split_lines("row.text"), array())
    )
    non_blank = array_compact(
        transform("lines", lambda line, index: when(_has_words(line), index))
    )
    rows = with_column_evaluated_once(
        rows, "removed_lines", array_except(non_blank, coalesce("kept", array()))
    )
    output_indices = array_except(
        transform("lines", lambda _, index: index), "removed_lines"
    )
    text = array_join(
        transform(output_indices, lambda index: col("lines")[index]), "\n"
    )
    return rows.withColumns(
        {"text": when(col("row.text").isNotNull(), text), "n_lines": F.size("lines")}
    )


def _frequency_levels(lines: DataFrame) -> Column:
    """Return an array indexed by hash bucket, with the quantized line frequency in each element's top byte."""
    observed = (
        lines.select(explode("hashes").alias("hash"))
        .groupBy(col("hash").bitwiseAND(_COUNTERS - 1))
        .count()
    )
    all_buckets = lines.sparkSession.range(_COUNTERS).withColumn("count", lit(1))
    counts = (
        all_buckets.union(observed).groupBy("id").agg(F.sum("count").alias("count"))
    )
    level = least(log2("count") * _LEVELS_PER_DOUBLING, lit(_MAX_LEVEL)).cast("long")
    entries = sort_array(collect_list(shiftleft("id", 8) + level))
    return counts.select(
        transform(entries, lambda entry: shiftleft(entry, 56))
    ).scalar()


def _sql_transform(items: str, expression: str) -> Column:
    """Build a partially unrolled SQL ``transform``, with ``{0}`` as the element placeholder."""
    head = ", ".join(
        expression.format(f"get({items}, {index})") for index in range(_UNROLL_LIMIT)
    )
    tail = f"transform(slice({items}, {_UNROLL_LIMIT + 1}, size({items})), item -> {expression.format('item')})"
    return expr(f"concat(slice(array({head}), 1, size({items})), {tail})")


def _xor_aggregate(items: str, expression: str) -> Column:
    """XOR a 64-bit expression over an array, with ``{0}`` as the element placeholder."""
    terms = [
        f"nvl({expression.format(f'get({items}, {index})')}, 0L)"
        for index in range(_UNROLL_LIMIT)
    ]
    head = " ^ ".join(f"({' ^ '.join(terms[start::8])})" for start in range(8))
    tail = f"slice({items}, {_UNROLL_LIMIT + 1}, size({items}))"
    return expr(
        f"{head} ^ aggregate({tail}, 0L, (bits, item) -> bits ^ {expression.format('item')})"
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line's first occurrence (``place``) and its distinct 56-bit word ``hashes``."""
    lines = texts.select(
        "key", posexplode(_split_lines("text")).alias("number", "line")
    ).filter(_has_words(col("line")))
    tokenized = lines.withColumns(
        {"digest": unhex(sha1("line")), "words": _split_tokens(col("line"))}
    )
    hash_sql = "shiftrightunsigned(xxhash64({0}), 8)"
    hashes = array_remove(
        array_distinct(_sql_transform("words", hash_sql)), expr(hash_sql.format("''"))
    )
    record = struct(struct("key", "number").alias("place"), hashes.alias("hashes"))
    return (
        tokenized.withColumn("line", record)
        .groupBy("digest")
        .agg(F.min("line").alias("line"))
        .select("line.*")
    )


def _signatures(texts: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each distinct line's ``id``, first ``place``, summary columns and ``prefix`` of rarest tokens.

    A token is a word hash with the word's frequency level in the top byte, so tokens sort rarest first.
    Frequency counting and signature generation reuse the same shuffle of hashed lines.
    """
    lines = _distinct_lines(texts)
    levels = _frequency_levels(lines)
    # Spark sorts an array much faster when its elements are non-nullable.
    tokens = transform(
        "hashes",
        lambda x: coalesce(levels[x.bitwiseAND(_COUNTERS - 1)].bitwiseOR(x), lit(0)),
    )
    size = F.size("hashes")
    max_missing = floor_div(
        size.cast("long") * (1 - similarity).numerator, (1 - similarity).denominator
    ).cast("int")
    prefix = F.slice(sort_array(tokens), 1, max_missing + 1).alias("prefix")
    bitmaps = (
        _xor_aggregate(
            "hashes", f"shiftleft(shiftright({{0}}, 55) ^ {index}, int({{0}} & 63))"
        ).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    )
    signatures = lines.select("place", size.alias("size"), *bitmaps, prefix)
    return stored(signatures.withColumn("id", monotonically_increasing_id()))


def _is_enough(
    overlap: Column, size: Column, other_size: Column, similarity: Fraction
) -> Column:
    """Check whether two sets with this overlap meet the Jaccard threshold, using exact integer arithmetic."""
    union = size.cast("long") + other_size - overlap
    return overlap.cast("long") * similarity.denominator >= union * similarity.numerator


def _may_match(this: str, other: str, similarity: Fraction) -> Column:
    """Build a filter that is false only if two lines cannot match with the joined token as their first in common.

    The positional filter bounds the overlap by the number of remaining words; at position 0 it is the length
    filter. Each word unique to one line flips one bit between the bitmaps, so their Hamming distance is a lower
    bound on the size of the symmetric difference.
    """
    size = col(f"{this}.size")
    other_size = col(f"{other}.size")
    position_bound = least(
        size - col(f"{this}.position"), other_size - col(f"{other}.position")
    )
    hamming = sum(
        bit_count(col(f"{this}.{name}").bitwiseXOR(col(f"{other}.{name}")))
        for name in _BITMAP_COLUMNS
    )
    bitmap_bound = shiftright(size + other_size - hamming, 1)
    # The first check is implied by the second, but it is cheaper and rejects almost every pair.
    is_near = hamming <= size * float((1 - similarity) / similarity) + 0.5
    return is_near & _is_enough(
        least(position_bound, bitmap_bound), size, other_size, similarity
    )


def _in_index_prefix(size: Column, position: Column, similarity: Fraction) -> Column:
    """Check whether a token can be the first one shared with a matching line of equal or greater length.

    This holds for at least one line of every match. Templated lines, which differ in their rarest words and
    share the rest, are therefore never paired.
    """
    return _is_enough(size - position, size, size, similarity)


def _candidate_postings(signatures: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each prefix ``token`` that may yield a match, with its ``position``, line id and summary columns.

    One semi-join finds the longer line of each candidate pair, and a second finds the shorter. Semi-joins stop
    at the first possible match, so large groups of near-duplicates are not expanded into pairs.
    """
    postings = signatures.select(
        "id", *_SUMMARY_COLUMNS, posexplode("prefix").alias("position", "token")
    )
    is_hot = shiftright("token", 56) > _HOT_DOUBLINGS * _LEVELS_PER_DOUBLING
    is_indexed = _in_index_prefix(col("size"), col("position"), similarity)
    is_longer = struct("long.size", "long.id") > struct("short.size", "short.id")
    condition = (
        (col("long.token") == col("short.token"))
        & _may_match("long", "short", similarity)
        & is_longer
    )

    # Filter to index-prefix postings after the shuffle, so both sides of the join reuse the same exchange.
    shuffled = with_column_evaluated_once(
        postings.filter(~is_hot).repartition("token"), "is_early", is_indexed
    )
    longer = shuffled.alias("long").join(
        shuffled.filter("is_early").alias("short").hint("merge"), condition, "left_semi"
    )
    longer = stored(longer.drop("is_early"))
    indexed = postings.filter(~is_hot & is_indexed).alias("short")
    shorter = indexed.join(
        broadcast_if_small(longer).alias("long"), condition, "left_semi"
    )
    return stored(union_all([longer, shorter, postings.filter(is_hot)]).distinct())


def _candidate_lines(
    texts: DataFrame, signatures: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the ``id``, ``place`` and text (``line``) of each line that has candidate postings."""
    candidates = lookup_join(
        signatures, postings.select("id").distinct(), ["id"], "left_semi"
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda x: x.withField("line", lines[x["place"]["number"]])
        )

    per_document = candidates.groupBy("place.key").agg(
        collect_list(struct("id", "place")).alias("wanted")
    )
    with_text = lookup_join(texts, per_document, ["key"]).select(
        inline(let(_split_lines("text"), attach_line_text))
    )
    return stored(with_text.dropDuplicates(["id"]))


def _find_near_duplicate_ids(
    texts: DataFrame, signatures: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the ``id`` of each distinct line that is a near-duplicate of an earlier one.

    A single match is sufficient. For tokens with many candidates, each line is first compared with the first
    and previous lines in its bucket, which resolves groups of near-duplicates. Only unresolved lines are then
    compared with all earlier lines that share their tokens.
    """
    candidate_postings = _candidate_postings(signatures, similarity)
    candidates = _candidate_lines(texts, signatures, candidate_postings)
    posting = struct("id", "place", "position", *_SUMMARY_COLUMNS)
    postings = candidate_postings.join(candidates.select("id", "place"), "id").select(
        "token", posting.alias("later")
    )

    def verify_pairs(candidate_pairs: DataFrame) -> DataFrame:
        def is_similar(sets: Column) -> Column:
            overlap = F.size(array_intersect(sets[0], sets[1]))
            return let(
                overlap,
                lambda n_shared: _is_enough(
                    n_shared, F.size(sets[0]), F.size(sets[1]), similarity
                ),
            )

        may_match = _may_match("later", "earlier", similarity) & (
            col("earlier.place") < col("later.place")
        )
        pairs = (
            candidate_pairs.filter(may_match)
            .select("later.id", col("earlier.id").alias("other"))
            .distinct()
        )
        lines = candidates.select("id", "line")
        pairs = pairs.join(lines.toDF("other", "other_line"), "other").join(lines, "id")
        sets = array(
            *(
                array_remove(array_distinct(_split_tokens(col(name))), "")
                for name in ("line", "other_line")
            )
        )
        return pairs.filter(let(sets, is_similar)).select("id").distinct()

    frequent_tokens = postings.groupBy("token").count().filter(col("count") > _CROWD)
    n_buckets = least(
        ceil_div(col("count"), _QUEUE), lit(shuffle_partitions(texts.sparkSession))
    )
    window = Window.partitionBy(
        "token", pmod(F.hash("later.place", "token"), n_buckets)
    ).orderBy("later.place")
    predecessors = array(first("later").over(window), lag("later").over(window))
    neighbours = lookup_join(
        postings, frequent_tokens, ["token"], size="count"
    ).withColumn("earlier", predecessors)
    resolved_ids = stored(
        verify_pairs(neighbours.withColumn("earlier", explode("earlier")))
    )

    is_indexed = _in_index_prefix(col("later.size"), col("later.position"), similarity)
    earlier = postings.withColumn("is_early", is_indexed).withColumnRenamed(
        "later", "earlier"
    )
    unresolved = postings.join(resolved_ids, col("later.id") == col("id"), "left_anti")
    probes = unresolved.withColumn(
        "is_early", explode(array_distinct(array(lit(True), ~is_indexed)))
    )
    return resolved_ids.union(
        verify_pairs(salted_join(earlier, probes, ["token", "is_early"]))
    )
