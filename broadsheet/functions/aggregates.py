"""Deterministic aggregate functions that do not depend on task completion order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, max_by, sort_array, struct


def first_by(value_col: str, *order_by: Column | str) -> Column:
    """Return the group's first ``value_col`` in ascending ``order_by`` order, breaking ties by lowest value."""
    return F.min(struct(*order_by, value_col))[value_col]


def collect_list_by(value_col: str, *order_by: Column | str) -> Column:
    """Collect ``value_col`` into an array sorted ascending by ``order_by``, then value. Intended for small groups."""
    return sort_array(collect_list(struct(*order_by, value_col)))[value_col]


def peak_hour(hour_col: str, count_col: str) -> Column:
    """Return the hour of day with the highest ``count_col``, breaking ties by earliest hour."""
    return max_by(hour_col, col(count_col) * 24 - col(hour_col))
