"""Running totals, previous values and as-of joins over groups of any size.

A window function sorts each group in a single task, so it is applied directly only to non-skewed groups.
Groups with heavy keys are range-partitioned by their sort order; each range is scanned in its own task,
starting from a one-row partial aggregate of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from broadsheet.operators.skew import build_heavy_key_predicate
from broadsheet.session import shuffle_partitions
from broadsheet.storage.scratch import materialize

_RANGE_COLUMN = "_range"


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` that can be computed by merging partial results.

    ``scan`` aggregates sorted rows in a window, ``summarise`` does the same for unsorted rows given their
    sort key, and ``merge`` combines an earlier and a later partial result, either of which may be null.
    """

    value: Column
    scan: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Build an aggregate for the sum of ``value``, or 0 if there are no rows."""
    return MergeableAggregate(
        value,
        scan=F.sum,
        summarise=lambda column, _: F.sum(column),
        merge=lambda earlier, later: coalesce(earlier, lit(0))
        + coalesce(later, lit(0)),
    )


def highest(value: Column) -> MergeableAggregate:
    """Build an aggregate for the maximum ``value``, or null if there are no rows."""
    return MergeableAggregate(
        value, scan=F.max, summarise=lambda column, _: F.max(column), merge=greatest
    )


def latest(value: Column) -> MergeableAggregate:
    """Build an aggregate for the last non-null ``value``, or null if there is none."""
    return MergeableAggregate(
        value,
        scan=lambda column: last(column, ignorenulls=True),
        summarise=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        merge=lambda earlier, later: coalesce(later, earlier),
    )


class OrderedGroups:
    """Ordered scans over ``df`` grouped by ``keys``. Heavy keys are detected once and reused across scans."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._is_heavy = build_heavy_key_predicate(df, keys)

    def scan(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        before: Mapping[str, MergeableAggregate],
        overall: Mapping[str, MergeableAggregate] | None = None,
    ) -> DataFrame:
        """Add a column per aggregate: ``before`` over the group's preceding rows, ``overall`` over all its rows.

        ``order_by`` is ascending and must have no ties within a group.
        """
        overall = overall or {}
        non_skewed = df if self._is_heavy is None else df.filter(~self._is_heavy)
        null_carry = dict.fromkeys([*before, *overall], lit(None))
        scanned = non_skewed.withColumns(
            _window_columns(self._keys, order_by, before, overall, null_carry)
        )
        if self._is_heavy is None:
            return scanned
        return scanned.unionByName(
            self._scan_in_ranges(df.filter(self._is_heavy), order_by, before, overall)
        )

    def _scan_in_ranges(self, df: DataFrame, order_by, before, overall) -> DataFrame:
        range_keys = [*self._keys, _RANGE_COLUMN]
        partitioned = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), *self._keys, *order_by
        )
        # Range boundaries are sampled, so materialize to give both downstream plans the same partitioning.
        partitioned = materialize(
            partitioned.withColumn(_RANGE_COLUMN, spark_partition_id())
        )

        aggregates = {**before, **overall}
        partials = partitioned.groupBy(*range_keys).agg(
            *(
                agg.summarise(agg.value, struct(*order_by)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        preceding_window, full_window = _window_frames(self._keys, [_RANGE_COLUMN])
        carry_cols = [
            agg.scan(col(name))
            .over(preceding_window if name in before else full_window)
            .alias(name)
            for name, agg in aggregates.items()
        ]
        # Safe to broadcast: at most one row per heavy key plus one per range. Struct equality is null-safe for keys.
        carry_df = partials.select(
            struct(*range_keys).alias("_piece"), struct(*carry_cols).alias("_carry")
        )
        joined = partitioned.join(
            broadcast(carry_df), struct(*range_keys) == col("_piece")
        )
        carry = {name: col("_carry")[name] for name in aggregates}
        scanned = joined.withColumns(
            _window_columns(range_keys, order_by, before, overall, carry)
        )
        return scanned.drop(_RANGE_COLUMN, "_piece", "_carry")


def _window_frames(keys, order_by):
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def _window_columns(keys, order_by, before, overall, carry) -> dict[str, Column]:
    preceding_window, full_window = _window_frames(keys, order_by)
    columns = {}
    for name, agg in before.items():
        columns[name] = agg.merge(
            carry[name], agg.scan(agg.value).over(preceding_window)
        )
    for name, agg in overall.items():
        columns[name] = agg.merge(
            lit(None), coalesce(carry[name], agg.scan(agg.value).over(full_window))
        )
    return columns


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Run a single ``OrderedGroups.scan``. Reads ``df`` more than once, so materialize expensive input first."""
    return OrderedGroups(df, keys).scan(df, order_by, before, overall)


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Join each probe row to the latest ``history`` row with the same keys at or before its ``time_col``.

    Ties go to the highest ``tiebreak_col``; unmatched probes get null history columns. Both sides are
    unioned and scanned in order, so the cost is linear however many rows share a key.
    """
    join_cols = [*keys, time_col]
    probe_payload = struct(*(name for name in probes.columns if name not in join_cols))
    history_payload = struct(
        *(name for name in history.columns if name not in join_cols)
    )
    events = probes.select(*join_cols, probe_payload.alias("_probe")).unionByName(
        history.select(*join_cols, history_payload.alias("_known")),
        allowMissingColumns=True,
    )
    order_by = [time_col, "_probe", col("_known")[tiebreak_col]]
    matched = with_running_aggregates(
        events, keys, order_by, {"_match": latest(col("_known"))}
    )
    return matched.filter(col("_probe").isNotNull()).select(
        *join_cols, "_probe.*", "_match.*"
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact order statistics of ``value_col`` and the ``row_count`` for each group.

    Each of ``positions`` maps the group's row count to a 1-based position in ascending order. Each of
    ``conditions`` on the value adds a count of matching rows. Duplicates are pre-aggregated before sorting.
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("_copies")))
    frequency = col("_copies")
    ranked = with_running_aggregates(
        counts,
        keys,
        [value_col],
        {"_below": total(frequency)},
        {"_size": total(frequency)},
    )

    def value_at(position: Column) -> Column:
        return F.max(
            when(
                position.between(col("_below") + 1, col("_below") + frequency),
                col(value_col),
            )
        )

    return ranked.groupBy(*keys).agg(
        F.sum(frequency).alias("row_count"),
        *(
            value_at(position_fn(col("_size"))).alias(name)
            for name, position_fn in positions.items()
        ),
        *(
            F.sum(when(condition, frequency).otherwise(0)).alias(name)
            for name, condition in (conditions or {}).items()
        ),
    )
