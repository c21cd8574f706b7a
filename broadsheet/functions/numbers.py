"""Exact integer arithmetic for cases where floating-point error would break ties incorrectly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, struct


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding down."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def round_down(value: Column, step: int) -> Column:
    """Round an integer towards negative infinity to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` rounded half-even to two decimals, e.g. 3.12 for 1/32."""
    basis_points = floor_div(numerator * 10_000, denominator)
    doubled_remainder = numerator * 10_000 % denominator * 2
    should_round_up = doubled_remainder + basis_points % 2 > denominator
    return (basis_points + should_round_up.cast("int")) / 100


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for ``numerator / denominator``, where ``0 <= numerator <= denominator < 10**18``.

    The key holds the first 36 decimal places, enough to distinguish any two unequal fractions in this range.
    """
    scale = lit(10**18).cast("decimal(19, 0)")
    scaled = numerator.cast("decimal(18, 0)") * scale
    scaled_remainder = (scaled % denominator).cast("decimal(18, 0)") * scale
    return struct(
        floor_div(scaled, denominator).alias("high"),
        floor_div(scaled_remainder, denominator).alias("low"),
    )
