"""Test helpers for building input tables and comparing results."""

import json
import math
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.schemas import TABLES
from broadsheet.sources.articles import read_articles
from broadsheet.sql import load_expected_sql

START = datetime(2026, 3, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us"),
}


def at(**offset):
    """Return a naive UTC timestamp offset from ``START``, a Monday at midnight."""
    return START + timedelta(**offset)


def make_message(offset, time, topic="news-rss", partition=0, raw=..., **fields):
    """Build a ``topic_messages`` row whose value is ``raw`` if given, otherwise ``fields`` as JSON."""
    value = json.dumps(fields, ensure_ascii=False) if raw is ... else raw
    return {
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": time,
        "msg_value": value,
    }


def write_rows(path, table, rows):
    """Write dicts to a Parquet file using an input table's schema; missing columns are null."""
    columns = (column.split() for column in TABLES[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in TABLES:
        write_rows(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples, using Arrow to avoid the cost of starting Python workers."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )


def evaluate(spark, expression, values, data_type="string"):
    """Apply ``expression``, a function of one column, to each value and return the results."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in collect_dicts(
            input_df.select(expression(input_df["value"]).alias("result"))
        )
    ]


def article(title, time=START, url="https://kabar.example/1", **fields):
    """Build an archive table row without a ``seq``."""
    return {
        "title": title,
        "fetch_timestamp": time.isoformat(),
        "url": url,
        "file_name": "flush.json",
        **fields,
    }


def make_articles_df(spark, data_dir, articles):
    """Write ``articles`` to the RSS archive with sequential ``seq`` values and read them back as a DataFrame."""
    archive_rows = [{"seq": seq, **row} for seq, row in enumerate(articles)]
    return read_articles(spark, write_tables(data_dir, rss_archive=archive_rows))


def collect_dicts(df):
    """Collect a DataFrame as dicts, with naive UTC timestamps regardless of the system time zone."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        {name: to_naive_utc(value) for name, value in row.asDict().items()}
        for row in df.collect()
    ]


def run_expected_sql(data_dir, query_name):
    """Run a query's reference SQL against ``data_dir`` in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(load_expected_sql(query_name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, with the same column order and floats within ``tolerance``."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)

    def sort_key(row):
        return repr(
            [
                (name, value)
                for name, value in row.items()
                if not isinstance(value, float)
            ]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=1e-12
                ), f"{actual_row} != {expected_row}"
            else:
                assert actual_row[name] == value, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def column(df, name):
    """Return the sorted values of one column."""
    return sorted(row[name] for row in collect_dicts(df.select(name)))


def measure_shuffle_bytes(spark, query):
    """Run ``query()`` and return its rows and the total size of the shuffle files the local session wrote."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    rows = collect_dicts(query())
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += path.stat().st_size
    return rows, shuffle_bytes
