"""Test secret scanning against Python regular expressions and injected keys. All credentials here are fake."""

import hashlib
import random
import re
from statistics import mean

import pytest

from broadsheet.functions.binding import let
from broadsheet.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from tests.support import evaluate

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def find_rule_matches(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(rng, encoding, length):
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def p_values(value):
    return let(
        infer_encoding(value), lambda encoding: run_randomness_tests(value, encoding)
    )


@pytest.mark.parametrize(
    ("encoding", "length"), [("hex", 40), ("base62", 32), ("base64", 200)]
)
def test_random_key_rejection_rate_matches_significance_level(spark, encoding, length):
    rng = random.Random(2)
    results = evaluate(
        spark, p_values, [random_key(rng, encoding, length) for _ in range(1500)]
    )
    for name in ("symbols", "kinds", "runs", "serial"):
        assert 0.05 < mean(result[name] < 0.1 for result in results) < 0.15, name


def test_detects_non_random_patterns_and_infers_encoding(spark):
    hex_key = random_key(random.Random(3), "hex", 128)
    runs_result, serial_result, symbols_result = evaluate(
        spark,
        p_values,
        [
            "".join(sorted(hex_key, key=str.isdigit)),
            "".join(sorted(hex_key)),
            re.sub("[0-8]", "9", hex_key),
        ],
    )
    assert runs_result.runs < 1e-9 < 0.01 < runs_result.symbols
    assert serial_result.serial < 1e-9
    assert symbols_result.symbols < 1e-9 < 0.01 < symbols_result.runs
    samples = ["0123", "00ff", "A2Z7", "word", "Word", "a+b", "a_b", "a+_"]
    expected_encodings = [
        "decimal",
        "hex",
        "base32",
        "base62",
        "base62",
        "base64",
        "base64url",
        None,
    ]
    assert (
        evaluate(spark, lambda value: infer_encoding(value)["name"], samples)
        == expected_encodings
    )
