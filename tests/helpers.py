"""Test helpers for comparing results, inspecting query plans and querying tables in DuckDB."""

import importlib
import itertools
import math
import re
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from stayrank.sources.catalog import table_path
from stayrank.sources.schemas import REQUIRED_FIELDS
from stayrank.sources.versions import VersionLog


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Interrupted(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def interrupted_at_commit(number):
    """Fail the enclosed job just before table commit ``number`` (1-based) takes effect."""
    original_publish = VersionLog.publish
    commit_counter = itertools.count(1)

    def publish_or_fail(log, manifest):
        if next(commit_counter) == number:
            raise Interrupted("Interrupted")
        original_publish(log, manifest)

    with patch.object(VersionLog, "publish", publish_or_fail), pytest.raises(
        Exception, match="Interrupted"
    ):
        yield


def get_reference_sql(job):
    """Return the job's DuckDB reference query from its companion ``_sql`` module, or None if undefined."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in REQUIRED_FIELDS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{table_path(data_dir, table)}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir, sql):
    return [_plain(row) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(result, data_dir, sql):
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(data_dir, sql)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == schema.simpleString()
    assert_rows(result, expected.to_pylist())


def assert_rows(result, expected, tolerance=1e-9):
    """Assert that a DataFrame has the expected rows in any order, comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(map(_plain, rows), key=_sort_key)
        for rows in (result.collect(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if row != expected_row:
            assert row == tuple(
                _approx_if_float(value, tolerance) for value in expected_row
            )


def column(df, name):
    return [row[name] for row in df.select(name).collect()]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df, *upstream_plans):
    return len(
        re.findall(
            r"(?<!Broadcast)Exchange ", "".join([*upstream_plans, physical_plan(df)])
        )
    )


def _approx_if_float(value, tolerance):
    return (
        pytest.approx(value, rel=tolerance, abs=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row):
    exact_values = ["float" if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
