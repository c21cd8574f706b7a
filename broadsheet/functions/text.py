"""Headline text processing: case folding, whitespace normalisation, tokenisation and word filtering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    trim,
    when,
)

# Indonesian and English function words that carry no topic information.
STOPWORDS = tuple("""
    dan yang di ke dari untuk dengan dalam adalah ini itu ada tidak akan telah dapat atau juga lebih
    pada saat hari jam
    the a an as at by for of or to in on it be is are was were been
    """.split())


def fold_case(text: Column | str) -> Column:
    """Lowercase text consistently across executors, even in locales with a dotless i."""
    return lower(replace(text, lit("I"), lit("i")))


def pieces(text: Column | str) -> Column:
    """Lowercase the text and split it on single spaces, keeping empty tokens."""
    return split(fold_case(text), " ")


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return coalesce(octet_length(text) > 0, lit(False))


def first_non_empty(*cols: Column, default: str) -> Column:
    """Return the first value that is neither null nor empty, falling back to ``default``."""
    return coalesce(*(when(col != "", col) for col in cols), lit(default))


@dataclass(frozen=True)
class WordFilter:
    """Filter that keeps headline tokens that meet ``min_length``, contain only a-z and 0-9, and are not stopwords.

    Tokens containing punctuation or accents are dropped rather than cleaned.
    """

    stopwords: tuple[str, ...] = STOPWORDS
    min_length: int = 4

    def accepts(self, token: Column) -> Column:
        """Return whether a lowercased token passes the filter."""
        meets_min_length = octet_length(token) >= self.min_length
        stopwords = [word for word in self.stopwords if len(word) >= self.min_length]
        return (
            meets_min_length & ~token.isin(stopwords) & token.rlike(r"\A[a-z0-9]++\z")
        )

    def words(self, text: Column | str) -> Column:
        """Return the accepted tokens in their original order, including duplicates."""
        return F.filter(pieces(text), self.accepts)

    def word_set(self, text: Column | str) -> Column:
        """Return the distinct accepted tokens as a sorted array."""
        return sort_array(array_distinct(self.words(text)))


TREND_WORD_FILTER = WordFilter()
