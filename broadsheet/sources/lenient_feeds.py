"""Lenient feed parsing that supports Atom and recovers entries from malformed or truncated documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    col,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from broadsheet.functions.markup import decode_references, rewrite_tokens, sanitise
from broadsheet.functions.urls import is_web_url
from broadsheet.sources.feeds import decode_fetches, listed_entries

_CDATA_COMMENT_OR_REST = (
    r"(?s)<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)|(?:[^<]++|<(?!!\[CDATA\[|!--))++"
)
_ENTRY_START = r"(?i)<(?:item|entry)(?:\s[^<>]*)?/?>"
_NON_ENTRY_MARKUP = (
    r"(?is)</(?:item|entry|channel|feed)\s*>.*|<source\b.*?</source\s*>|</?[^\s<>]*\z"
)
_ATOM_LINK = r"""(?i)<link\b(?![^<>]*\brel\s*=\s*["'](?!alternate))[^<>]*\bhref\s*=\s*["']([^"'<>]*)["']"""

# Candidate elements for each field in RSS 2.0, RSS 1.0 and Atom, in priority order.
_ELEMENTS = {
    "title": ("title",),
    "link": ("link",),
    "url": ("url", "guid"),
    "description": ("description", "summary", "content:encoded", "content"),
    "pubDate": ("pubDate", "published", "updated", "dc:date"),
}
_ANY_FIELD = "|".join(name for names in _ELEMENTS.values() for name in names)

# Truncated text is still useful, but a truncated URL or date would be incorrect.
_TRUNCATABLE_FIELDS = ("title", "description")


def recover_entries(fetches: DataFrame) -> DataFrame:
    """Return ``listed_entries`` for any document containing feed entries, with unsafe markup and links removed.

    ``document`` is the source document type: ``rss``, ``atom``, ``rdf``, ``cut_off`` or ``ill_formed`` RSS.
    Well-formed RSS uses the XML parser; all other documents fall back to regex-based extraction.
    """
    body = col("body")
    document_type = (
        when(col("problem").isNull(), "rss")
        .when(~body.rlike(r"(?i)</(?:rss|feed|rdf:RDF)\s*>"), "cut_off")
        .when(body.rlike(r"(?i)</feed\s*>"), "atom")
        .when(body.rlike(r"(?i)</rdf:RDF\s*>"), "rdf")
        .otherwise("ill_formed")
    )
    items = when(col("problem").isNull(), col("items")).otherwise(
        _parse_items_leniently(body)
    )
    decoded = decode_fetches(fetches).withColumns(
        {"items": items, "document": document_type}
    )
    return listed_entries(decoded, keep=["document"]).withColumns(
        {
            "url": when(is_web_url(col("url")), col("url")).otherwise(""),
            "title": sanitise(col("title"), safe_tags=()),
            "summary": sanitise(col("summary")),
        }
    )


def _parse_items_leniently(body: Column) -> Column:
    fragments = split(
        rewrite_tokens(body, _CDATA_COMMENT_OR_REST, _normalize_xml_token), _ENTRY_START
    )
    entries = transform(
        F.filter(fragments, lambda _, index: index > 0),
        lambda fragment: regexp_replace(fragment, _NON_ENTRY_MARKUP, ""),
    )
    return transform(
        entries,
        lambda entry: struct(
            *(_extract_field(entry, name).alias(name) for name in _ELEMENTS)
        ),
    )


def _normalize_xml_token(token: Column) -> Column:
    """Drop comments and escape CDATA content so that neither is parsed as markup."""
    content = regexp_extract(token, r"(?s)\A<!\[CDATA\[(.*?)(?:\]\]>|\]{0,2}\z)", 1)
    escaped = regexp_replace(regexp_replace(content, "&", "&amp;"), "<", "&lt;")
    return when(token.startswith("<![CDATA["), escaped).when(
        ~token.startswith("<!--"), token
    )


def _extract_field(entry: Column, field: str) -> Column:
    def extract_text(element: str) -> Column:
        end_pattern = rf"</{element}\s*>|<(?:{_ANY_FIELD})[\s/>]" + (
            r"|\z" if field in _TRUNCATABLE_FIELDS else ""
        )
        return regexp_extract(
            entry, rf"(?is)<{element}(?:\s[^<>]*)?(?<!/)>(.*?)(?:{end_pattern})", 1
        )

    candidates = [extract_text(element) for element in _ELEMENTS[field]]
    if field == "link":
        candidates.append(regexp_extract(entry, _ATOM_LINK, 1))
    first_match = get(array_remove(array(*candidates), ""), 0)
    return btrim(decode_references(first_match), lit(" \t\r\n"))
