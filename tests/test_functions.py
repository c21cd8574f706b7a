"""Tests for column expressions on hand-picked values. The malformed JSON and malicious HTML are synthetic."""

import json
import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from broadsheet.functions import file_names, json_text, markup, numbers, times
from broadsheet.functions.categories import TITLE_RULES, URL_RULES, categorise
from broadsheet.functions.text import TREND_WORD_FILTER, WordFilter
from tests.support import evaluate, make_df


def assert_expression_cases(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_word_filter_keeps_only_valid_whole_tokens(spark):
    cases = {
        "DPR: harga, naik naik yang 2026 café": ["naik", "naik", "2026"],
        "Ekonomi digital tumbuh 25% tahun ini": [
            "ekonomi",
            "digital",
            "tumbuh",
            "tahun",
        ],
        " dua  spasi tab\tsatu baris\n INDONESIA é": ["spasi", "indonesia"],
        "": [],
        None: None,
    }
    assert_expression_cases(spark, TREND_WORD_FILTER.words, cases)


def test_word_filter_is_configurable(spark):
    assert_expression_cases(
        spark, WordFilter(min_length=3).words, {"DPR dan the KPK": ["dpr", "kpk"]}
    )
    assert_expression_cases(
        spark, WordFilter(stopwords=("naik",)).words, {"yang naik": ["yang"]}
    )


def test_categorise_returns_first_category_with_substring_match(spark):
    titles = {
        "Rupiah melemah": "economy",
        "Vaksin dari PEMERINTAH": "politics",
        "Pantai indah": "technology",
        "sepak bola": "sports",
        "sepak  bola": "general",
        None: "general",
    }
    assert_expression_cases(spark, lambda title: categorise(title, TITLE_RULES), titles)
    assert_expression_cases(
        spark,
        lambda url: categorise(url, URL_RULES),
        {"https://x.example/internasional/1": "politics"},
    )
    assert_expression_cases(
        spark,
        lambda title: categorise(title, {"none": [], "code": ["c++"]}),
        {"C++": "code", "ccc": "general"},
    )


def test_parse_iso_accepts_only_valid_timestamps(spark):
    cases = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00.5Z": datetime(2026, 3, 8, 2, 30, 0, 500000),
        "2026-03-01T00:00:00.000001+07:00": datetime(2026, 2, 28, 17, 0, 0, 1),
        "2024-02-29T23:00:00-01:30": datetime(2024, 3, 1, 0, 30),
    }
    invalid = [
        "2026-02-29T00:00:00",
        "2026-03-08T23:59:60",
        "2026-03-08",
        " 2026-03-08T02:30:00",
        "now",
        "",
        None,
    ]
    assert_expression_cases(
        spark,
        times.parse_iso,
        cases | dict.fromkeys([*invalid, "2026-03-08T02:30:00+0700"]),
    )


def test_rfc_2822_to_iso_preserves_utc_offset(spark):
    cases = {
        "Mon, 27 Apr 2026 10:30:00 +0700": "2026-04-27T10:30:00+07:00",
        "Sun, 1 dec 2026 09:05 -0330": "2026-12-01T09:05:00-03:30",
        "01 Jan 2026 00:00:09 UT": "2026-01-01T00:00:09+00:00",
        "27 Apr 26 10:30 GMT": None,
        "27 Apr 2026 10:30 WIB": None,
    }
    assert_expression_cases(spark, times.rfc_2822_to_iso, cases)


def test_timestamps_are_formatted_in_utc_or_requested_time_zone(spark):
    instant = datetime(2026, 3, 8, 22, 5, 9, 42, UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    cases = {
        instant: "2026-03-08T22:05:09.000042",
        pre_epoch: "1969-12-31T23:59:59.999999",
        None: None,
    }
    assert_expression_cases(spark, times.iso_text, cases, "timestamp")
    assert_expression_cases(
        spark,
        lambda ts: times.format_time_of_day(ts, ".", "Asia/Jakarta"),
        {instant: "05.05.09"},
        "timestamp",
    )
    assert_expression_cases(
        spark,
        lambda ts: times.local_date(ts, "+07:00"),
        {instant: date(2026, 3, 9)},
        "timestamp",
    )
    assert_expression_cases(
        spark, times.hour_label, {9: "09:00 - 10:00", 23: "23:00 - 24:00"}, "int"
    )


def test_flush_file_names_encode_flush_timestamp(spark):
    instant = datetime(2026, 3, 8, 22, 5, 9)
    name = "news_api_2026-03-08_22-05-09.json"
    assert_expression_cases(
        spark,
        lambda ts: file_names.flush_file_name(lit("api"), ts),
        {instant: name},
        "timestamp",
    )
    assert_expression_cases(
        spark,
        file_names.flushed_at,
        {name: instant, f"{name}.tmp": None, "2026-02-30_00-00-00.json": None},
    )
    assert_expression_cases(
        spark, file_names.file_day, {"x_2026-13-40_y": "2026-13-40", "x": "unknown"}
    )
    assert_expression_cases(
        spark,
        file_names.file_date,
        {name: instant.date(), "x_2026-13-40_y": None, "0000-01-01": None},
    )


def test_percent_rounds_half_to_even(spark):
    pairs = [
        (part, whole)
        for whole in (32, 83, 160, 4000, 10**13)
        for part in (1, 3, 7, 31, whole)
    ]
    actual = make_df(spark, "part long, whole long", pairs).select(
        numbers.percent(col("part"), col("whole"))
    )
    assert [value for (value,) in actual.collect()] == [
        float(round(100 * Fraction(*pair), 2)) for pair in pairs
    ]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**15
    pairs = [
        (big, big + 1),
        (big - 1, big),
        (1, 1),
        (big + 1, big + 2),
        (1, 3),
        (big, 3 * big + 1),
    ]
    sorted_df = make_df(spark, "a long, b long", pairs).orderBy(
        numbers.fraction_sort_key(col("a"), col("b"))
    )
    assert [tuple(row) for row in sorted_df.collect()] == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )


def generate_corrupted_copies(text, count=1500):
    rng = random.Random(1)
    yield from (text[:length] for length in range(len(text) + 1))
    for _ in range(count):
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *'{}[]",:\\\n x1']) + text[
            pos + rng.randrange(2) :
        ]


def reference_parse_json(text, expected_type):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def test_json_object_parsing_matches_python(spark):
    valid_json = '{"title": "a \\"b\\" é", "more": [1, {"x": null}], "source": {"name": "n"}, "url": "u"} '
    texts = [
        *generate_corrupted_copies(valid_json),
        "null",
        "[{}]",
        '"{}"',
        "{},{}",
        '{"source": "text", "url": "u"}',
    ]
    texts += [
        '{"title":"d"},{}]} junk',
        '{},{}],"x":[{}',
        '{}],"three":[{},{}',
        '{"x": {"k": 1, "k": 2}}',
    ]
    data_type = "struct<title: string, source: struct<name: string>, url: string>"
    for text, value in zip(
        texts,
        evaluate(
            spark, lambda text: json_text.parse_json_object(text, data_type), texts
        ),
    ):
        expected = reference_parse_json(text, dict)
        assert (value is None) == (expected is None), text
        assert value is None or (value.title, value.url) == (
            expected.get("title"),
            expected.get("url"),
        ), text


def test_json_array_parsing_matches_python(spark):
    texts = [
        *generate_corrupted_copies('[\n {"title": "a ] 🔥"}, null, 3, [{}],\n {}\n]'),
        "{}",
        "[],[]",
    ]
    for text, value in zip(texts, evaluate(spark, json_text.json_elements, texts)):
        assert (
            value and [json.loads(element or "null") for element in value]
        ) == reference_parse_json(text, list), text


@pytest.mark.parametrize(
    "fields", [{}, {"stamp": None}, {"a": "}\n", "b": [1, {"stamp": 2}]}, {"é": 1.5}]
)
def test_with_json_fields_preserves_other_fields(spark, fields):
    texts = [json.dumps(fields), f" {json.dumps(fields, indent=2)[:-1]}\r\n}} "]
    for line in evaluate(
        spark,
        lambda text: json_text.with_json_fields(text, {"stamp": lit("now")}),
        texts,
    ):
        assert "\n" not in line and line.count('"stamp":"now"') == 1
        assert json.loads(line) == fields | {"stamp": "now"}


def test_character_references_are_decoded_once(spark):
    cases = {
        "a &amp;amp; b & c &eacute;&#233;&#x1F525;&apos;": "a &amp; b & c éé🔥'",
        "&unknown; &#0; &#xD800; &#99999999; &&": "&unknown; &#0; &#xD800; &#99999999; &&",
    }
    assert_expression_cases(spark, markup.decode_references, cases)


def test_sanitise_keeps_only_safe_formatting_markup(spark):
    cases = {
        '<P onclick="x()">a <b>b</b></p><script>x("<p>")</script>': "<p>a <b>b</b></p>",
        '<a title=">" href="https://k.example/?a=1" onmouseover=x()>k</a>': '<a href="https://k.example/?a=1">k</a>',
        '<a href="javascript:x()">k</a><img src=x onerror=x()>': "<a>k</a><img>",
        "<<x>script>x()<</x>/script>": "&lt;script>x()&lt;/script>",
        "<scr<!-- -->ipt>x()": "x()",
        "1 < 2, <3 and <img src='https://k.exam": "1 < 2, <3 and ",
        None: None,
    }
    assert_expression_cases(spark, markup.sanitise, cases)
