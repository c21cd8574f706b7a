"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are pruned."""
    row = lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(1).limit(0).select(row.alias("row")).select("row.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown inlines a column's expression into every filter that references it, which would
    re-parse a document or timestamp each time. A generator acts as an optimization barrier. The expression
    itself stays in a projection, because subexpression elimination only applies there.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
