"""Top-k and first-row selection per group. Both operators reduce each group map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ``keys`` is empty, with a 1-based rank in ``rank_col``.

    Spark plans this as a per-task limit before the exchange, so a group of any size shuffles at most ``k``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    if not keys:
        return df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number)
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ascending ``order_by`` and adding any group ``aggregates``."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    aggregated = df.groupBy(*keys).agg(first_row, *aggregates)
    return aggregated.select(*keys, "_first.*", *aggregated.columns[len(keys) + 1 :])
