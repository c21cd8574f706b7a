"""Strict JSON parsing for string columns.

``from_json`` ignores content after the first value and returns partial results for malformed input. To detect
both, the input is wrapped in an array between two sentinels holding its MD5 digest, which the input cannot
feasibly contain. It is accepted only if the parser finds exactly one value between the sentinels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    map_filter,
    md5,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    trim,
    try_parse_json,
    when,
    zip_with,
)

from broadsheet.functions.binding import let

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
_SENTINEL_FIELD = "_seal"

# Matches up to the opening quote of a string array element whose content starts like a JSON object.
_OBJECT_LIKE_STRING_PATTERN = (
    r'([\[,]\s*+")(?=(?: |\\[fnrt]|\\u00(?:20|0[9a-dA-D]))*+(?:\{|\\u007[bB]))'
)


def _parse_json_strict(text: Column, struct_type: str | None) -> Column:
    """Parse ``text`` as ``struct_type``, or as an array of strings if no type is given. Return null on failure."""
    element_type = (
        f"{struct_type.removesuffix('>')}, {_SENTINEL_FIELD}: string>"
        if struct_type
        else "array<string>"
    )
    prefix, suffix = (f'{{"{_SENTINEL_FIELD}":"', '"}') if struct_type else ('["', '"]')

    def validate_and_unwrap(parsed: Column, digest: Column) -> Column:
        first, value, last = (get(parsed["three"], i) for i in range(3))
        first_matches, last_matches = (
            (sentinel[_SENTINEL_FIELD] if struct_type else get(sentinel, 0)) == digest
            for sentinel in (first, last)
        )
        # A field type mismatch also populates the corrupt record column, even though the JSON is valid.
        is_valid_json = (
            parsed["faulty"].isNull() | try_parse_json(parsed["faulty"]).isNotNull()
        )
        return when(
            first_matches & last_matches & is_valid_json,
            value.dropFields(_SENTINEL_FIELD) if struct_type else value,
        )

    def parse(digest: Column) -> Column:
        opening = lit('{"three":[' + prefix)
        closing = lit(suffix + "]}")
        wrapped = concat(
            opening, digest, lit(f"{suffix},"), text, lit(f",{prefix}"), digest, closing
        )
        parsed = from_json(
            wrapped, f"three array<{element_type}>, faulty string", _JSON_OPTIONS
        )
        return let(parsed, lambda result: validate_and_unwrap(result, digest))

    return let(md5(text), parse)


def string_struct_type(field_names: Iterable[str]) -> str:
    """Build the DDL struct type for a flat JSON object with the given string fields."""
    return "struct<" + ", ".join(f"`{name}`: string" for name in field_names) + ">"


def parse_json_object(text: Column, struct_type: str) -> Column:
    """Parse ``text`` as ``struct_type``, returning null unless it is exactly one JSON object."""
    return _parse_json_strict(when(text.rlike(r"\A\s*\{"), text), struct_type)


def json_elements(text: Column) -> Column:
    """Return each element's JSON text, with strings unquoted, or null unless ``text`` is exactly one JSON array."""
    return _parse_json_strict(when(text.rlike(r"\A\s*\["), text), None)


def nullify_object_like_strings(
    elements: Column, text: Column, parse_elements: Callable[[Column], Column]
) -> Column:
    """Replace string elements that could be mistaken for JSON objects with null.

    ``elements`` is the result of ``parse_elements(text)``. Only input containing such strings is parsed again,
    with a marker prepended to each one to distinguish it from an object.
    """
    marked_elements = parse_elements(
        regexp_replace(text, _OBJECT_LIKE_STRING_PATTERN, "$1_")
    )
    objects = zip_with(
        elements,
        marked_elements,
        lambda element, marked: when(marked.startswith("{"), element),
    )
    return when(text.rlike(_OBJECT_LIKE_STRING_PATTERN), objects).otherwise(elements)


def with_json_fields(text: Column, fields: Mapping[str, Column]) -> Column:
    """Set ``fields`` on a JSON object and return it as one line, preserving all other fields, even unknown ones.

    The fields are appended to the raw text. The object is parsed only if it may already contain one of them,
    to remove the old value. If parsing fails, e.g. on a duplicate key, the old value remains and readers use
    the last occurrence.
    """
    other_fields = map_filter(
        from_json(text, "map<string, variant>"), lambda name, _: ~name.isin(*fields)
    )
    may_conflict = reduce(or_, (text.contains(f'"{name}"') for name in fields))
    base_json = coalesce(
        when(may_conflict & try_parse_json(text).isNotNull(), to_json(other_fields)),
        text,
    )
    # In valid JSON, these characters only occur as whitespace between tokens.
    for char in "\r\n\t":
        base_json = replace(base_json, lit(char), lit(" "))
    prefix = left(trim(base_json), length(trim(base_json)) - 1)
    fields_json = to_json(
        struct(*(value.alias(name) for name, value in fields.items()))
    )
    return concat(
        prefix,
        when(base_json.contains('"'), ",").otherwise(""),
        substr(fields_json, lit(2)),
    )
