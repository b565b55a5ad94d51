"""Assertions that compare Spark results with DuckDB results or hand-written rows."""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in result.types)
        spark_types = (
            _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types
        )
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that the result matches the query's schema and rows, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert result.dtypes == expected_dtypes
    assert_rows(result, expected_rows)


def assert_rows(result: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that the result has exactly these rows, in any order, with a tolerance for doubles."""
    actual = [tuple(row) for row in result.collect()]
    expected = [tuple(row) for row in expected_rows]
    if all(dtype != "double" for _, dtype in result.dtypes):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (
            not extra and not missing
        ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"
        return
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        approx_row = [
            pytest.approx(value, rel=1e-9) if type(value) is float else value
            for value in expected_row
        ]
        assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if type(value) is not float])
