"""Helpers for building small inputs and comparing results."""

import datetime as dt
import math
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager
from functools import cache

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peneira.sinks.parquet_table import ParquetTable
from peneira.sources.raw_tables import RAW_SCHEMAS


def create_df(spark, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_raw_df(spark, table: str, rows) -> DataFrame:
    return create_df(spark, RAW_SCHEMAS[table], rows)


def evaluate_column_function(spark, clean, texts) -> list:
    """Apply a column function to each string and return the results in input order."""
    input_df = create_df(spark, "place int, text string", enumerate(texts))
    return [
        result
        for _, result in sorted(
            input_df.select("place", clean(F.col("text"))).collect()
        )
    ]


def assert_column_results(spark, clean, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_column_function(spark, clean, expected)))
        == expected
    )


def _to_tuples(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_to_tuples, value.values()))
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return repr(
            [
                f"{value + 0.0:.5e}" if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(map(_to_tuples, rows), key=sort_key)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order, converting timezone-aware timestamps to naive UTC."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected) -> None:
    actual, expected = collect_rows(df), _sort_rows(expected)

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    if len(actual) != len(expected) or not all(
        all(map(values_match, *pair)) for pair in zip(actual, expected)
    ):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"unexpected rows: {list(unexpected)[:3]}\nmissing rows: {list(missing)[:3]}"
        )


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return database(data_dir).execute(query).fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = database(data_dir).execute(query)
    assert df.columns == [name for name, *_ in expected.description]
    assert_rows(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def track_reads(monkeypatch) -> dict[str, set[str]]:
    """Patch ``ParquetTable.read`` to record the names of the parts read, keyed by table URI."""
    parts_read = defaultdict(set)
    original_read = ParquetTable.read

    def tracked_read(table, parts=None):
        parts_read[table.location.uri].update(
            table.part_names() if parts is None else parts
        )
        return original_read(table, parts)

    monkeypatch.setattr(ParquetTable, "read", tracked_read)
    return parts_read


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_once(monkeypatch, owner, method: str, when=lambda *args: True):
    """Inject a crash into calls to ``owner.method`` whose arguments satisfy ``when``, and assert the block raises."""
    original = getattr(owner, method)

    def crash_on_match(*args):
        if when(*args):
            raise SimulatedCrash("stopped on purpose")
        return original(*args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, crash_on_match)
        yield


def create_derby_database(spark, *statements: str) -> str:
    """Create an in-memory Derby database in the Spark JVM, run ``statements``, and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()
    return url
