"""Character reference decoding and HTML sanitisation for untrusted feed content."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    find_in_set,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    unhex,
    when,
)

# Allowlist of formatting tags. Other tags are removed, and the only attribute kept is an HTTP(S) href or src.
SAFE_TAGS = (
    "a",
    "b",
    "blockquote",
    "br",
    "em",
    "i",
    "img",
    "li",
    "ol",
    "p",
    "strong",
    "u",
    "ul",
)

_CODE_POINTS = {**name2codepoint, "apos": ord("'")}
_ENTITY_OR_TEXT_PATTERN = r"&#?\w{1,8};|&?[^&]*"
_NON_TEXT_BLOCK_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|iframe|object|svg|template)\b.*?(?:</\1\s*>|\z)"
_TAG_PATTERN = r"""</?[a-zA-Z](?:"[^"<]*+"|'[^'<]*+'|[^<>])*+(?:>|\z)"""
_LINK_PATTERN = r"""(?i)\s(?:href|src)\s*=\s*["']?(https?://[^\s"'<>]+)"""


def rewrite_tokens(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply ``rewrite`` to each match of ``pattern`` and concatenate the results. Unmatched text is dropped."""
    return array_join(transform(regexp_extract_all(text, lit(pattern), 0), rewrite), "")


def decode_references(text: Column) -> Column:
    """Decode HTML and XML character references in one pass, leaving unknown references and bare ``&`` unchanged."""

    def decode(token: Column) -> Column:
        entity_index = find_in_set(
            regexp_extract(token, r"\A&(\w+);\z", 1), lit(",".join(_CODE_POINTS))
        )
        decoded_named = substr(
            lit("".join(map(chr, _CODE_POINTS.values()))), entity_index, lit(1)
        )
        code_point = coalesce(
            regexp_extract(token, r"\A&#(\d+);\z", 1).try_cast("int"),
            conv(
                regexp_extract(token, r"\A&#[xX](\p{XDigit}{1,6});\z", 1), 16, 10
            ).try_cast("int"),
        )
        decoded_numeric = F.decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
        return (
            when(~token.startswith("&"), token)
            .when(entity_index > 0, decoded_named)
            .when(
                code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF),
                decoded_numeric,
            )
            .otherwise(token)
        )

    return rewrite_tokens(text, _ENTITY_OR_TEXT_PATTERN, decode)


def sanitise(html: Column, safe_tags: Sequence[str] = SAFE_TAGS) -> Column:
    """Strip scripts, styles, event handlers and non-HTTP(S) links from HTML.

    Allowed tags are rebuilt rather than edited in place, and any stray ``<`` that could open a tag is escaped,
    so removing one tag can never create another.
    """

    def sanitise_token(token: Column) -> Column:
        tag_name = lower(regexp_extract(token, r"\A</?([a-zA-Z][^\s/>]*)", 1))
        url = regexp_extract(token, _LINK_PATTERN, 1)
        attribute_prefix = when(tag_name == "a", lit(' href="')).when(
            tag_name == "img", lit(' src="')
        )
        attributes = when(url != "", concat(attribute_prefix, url, lit('"')))
        return (
            when(token == "<", "&lt;")
            .when(tag_name == "", token)
            .when(~tag_name.isin(*safe_tags) | ~token.endswith(">"), "")
            .when(token.startswith("</"), concat(lit("</"), tag_name, lit(">")))
            .otherwise(concat_ws("", lit("<"), tag_name, attributes, lit(">")))
        )

    sanitised = rewrite_tokens(
        regexp_replace(html, _NON_TEXT_BLOCK_PATTERN, ""),
        rf"{_TAG_PATTERN}|<[\s\d]|<|[^<]+",
        sanitise_token,
    )
    return when(html.contains("<"), sanitised).otherwise(html)
