"""Test helpers for comparing results and running the SQL definitions."""

import configparser
import math
import uuid
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from panelgauge.definitions import get_definition_sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


@cache
def defined(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against the tables in `data_dir` and cache the result."""
    return run_sql(data_dir, get_definition_sql(name))


def assert_declared_columns(name: str, df: DataFrame) -> None:
    """Assert that a named query has the column names, order and types its consumers rely on."""
    schemas = configparser.ConfigParser()
    schemas.read(Path(__file__).with_name("result_columns.ini"))
    assert df.dtypes == [
        tuple(field.split()) for field in schemas["results"][name].split(",")
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_tuples(data, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error can't change the order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits.

    If `expected` is a DataFrame or Arrow table, only its columns are compared.
    """
    columns = ()
    if not isinstance(expected, list):
        columns = (
            expected.columns
            if isinstance(expected, DataFrame)
            else expected.column_names
        )
        expected = collect_tuples(expected)
    actual_rows = sort_rows(collect_tuples(actual, *columns))
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for left, right in zip(actual_rows, expected_rows):
        if len(left) != len(right) or not all(map(_is_close, left, right)):
            pytest.fail(f"found {left}, expected {right}")


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def count_jobs(spark, action) -> int:
    """Return the number of Spark jobs an action triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def measure_shuffle_bytes(spark, action) -> int:
    """Return the number of shuffle bytes an action writes in a local session.

    Bytes are counted as tasks finish, because Spark may delete shuffle files during the action.
    """
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    bytes_written = (
        executor_sources.head().metricRegistry().counter("shuffleBytesWritten")
    )
    baseline = bytes_written.getCount()
    action()
    return bytes_written.getCount() - baseline
