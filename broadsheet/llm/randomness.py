"""Column expressions that test whether a string is consistent with uniform random sampling from an alphabet."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    cbrt,
    coalesce,
    exp,
    format_string,
    get,
    least,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from broadsheet.functions.binding import let

# Alphabets used to encode keys, smallest first, each split into character classes. The strings are
# also used in regex character classes, so a hyphen must come last.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "lower_base32": (ascii_lowercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "_-"),
}


def infer_encoding(value: Column) -> Column:
    """Return the ``name``, ``alphabet`` and ``kinds`` of the smallest encoding matching ``value``, or null if none.

    Single-case encodings require at least one digit; otherwise every long word would match.
    """
    candidates = []
    for name, char_classes in ENCODINGS.items():
        alphabet = "".join(char_classes)
        digit_lookahead = (
            "" if "a" in alphabet and "A" in alphabet else "(?=[^0-9]*[0-9])"
        )
        fields = {"name": name, "alphabet": alphabet, "kinds": list(char_classes)}
        encoding = struct(
            *(lit(field_value).alias(field) for field, field_value in fields.items())
        )
        candidates.append(
            when(value.rlike(f"^{digit_lookahead}[{alphabet}]++$"), encoding)
        )
    return coalesce(*candidates)


def run_randomness_tests(value: Column, encoding: Column) -> Column:
    """Return a struct with one p-value per test. A small one suggests ``value`` is not random in its ``encoding``."""
    return struct(
        _symbol_uniformity_test(value, encoding["alphabet"]).alias("symbols"),
        _char_class_uniformity_test(value, encoding).alias("kinds"),
        _runs_test(value, encoding).alias("runs"),
        _serial_correlation_test(value, encoding["alphabet"]).alias("serial"),
    )


def combine_p_values(p_values: Column) -> Column:
    """Combine ``run_randomness_tests`` p-values with the Bonferroni correction, which holds for dependent tests."""
    test_names = ("symbols", "kinds", "runs", "serial")
    return least(
        lit(1.0), len(test_names) * least(*(p_values[name] for name in test_names))
    )


def _size(text: Column) -> Column:
    return octet_length(text).cast("double")


def _array_sum(items: Column, term_fn) -> Column:
    return aggregate(items, lit(0.0), lambda acc, x: acc + term_fn(x))


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) with at most 0.3% relative error for any z (Börjesson and Sundberg, 1979)."""

    def survival_function(x: Column) -> Column:
        upper_tail = (
            exp(-x * x / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        )
        return when(x >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, survival_function)


def _two_sided_p_value(z: Column) -> Column:
    return least(lit(1.0), 2 * _normal_tail(F.abs(z)))


def _chi_squared_as_normal(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)


def _symbol_uniformity_test(value: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on symbol counts; two-sided, since a listing of the alphabet is too uniform.

    Keys are often shorter than their alphabet, so the degrees of freedom are fitted to the statistic's
    exact variance and skewness.
    """
    n, k = _size(value), _size(alphabet)
    statistic = (
        k
        / n
        * _array_sum(
            split(alphabet, ""), lambda symbol: (n - _size(replace(value, symbol))) ** 2
        )
        - n
    )
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 2 * variance * (2 * n + k - 6) / n

    def compute_p_value(dof: Column) -> Column:
        rescaled = dof + (statistic - (k - 1)) * sqrt(2 * dof / variance)
        return _two_sided_p_value(_chi_squared_as_normal(rescaled, dof))

    return let(8 * variance**3 / third_moment**2, compute_p_value)


def _char_class_uniformity_test(value: Column, encoding: Column) -> Column:
    """Run Pearson's chi-squared test on character class counts, which retains power on short strings."""

    def chi_squared_term(char_class: Column) -> Column:
        expected = _size(value) * _size(char_class) / _size(encoding["alphabet"])
        return (
            regexp_count(value, format_string("[%s]", char_class)) - expected
        ) ** 2 / expected

    return _normal_tail(
        _chi_squared_as_normal(
            _array_sum(encoding["kinds"], chi_squared_term), size(encoding["kinds"]) - 1
        )
    )


def _runs_test(value: Column, encoding: Column) -> Column:
    """Test the number of character class runs. Words have too few runs and alternating patterns too many."""
    n = _size(value)
    runs = regexp_count(
        value, format_string("[%s]+", array_join(encoding["kinds"], "]+|["))
    )

    def same_class_probability(num_chars: int) -> Column:
        return _array_sum(
            encoding["kinds"],
            lambda char_class: (_size(char_class) / _size(encoding["alphabet"]))
            ** num_chars,
        )

    p_pair = same_class_probability(2)
    p_triple = same_class_probability(3)
    variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (p_triple - p_pair**2)
    return _two_sided_p_value((runs - 1 - (n - 1) * (1 - p_pair)) / sqrt(variance))


def _serial_correlation_test(value: Column, alphabet: Column) -> Column:
    """Test the lag-1 autocorrelation of the symbols' positions in the alphabet."""
    n, k = _size(value), _size(alphabet)
    centred = transform(
        split(value, ""), lambda symbol: position(symbol, alphabet) - (k + 1) / 2
    )
    products = let(
        centred,
        lambda positions: transform(
            positions, lambda pos, i: pos * get(positions, i + 1)
        ),
    )
    return _two_sided_p_value(
        _array_sum(products, zeroifnull) / ((k * k - 1) / 12 * sqrt(n - 1))
    )
