"""Assertion helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from patentloom.model import SOURCE_SCHEMAS, TABLE_NAMES

TABLES = [f"bulk_{source}" for source in SOURCE_SCHEMAS] + [
    f"raw_{name}" for name in TABLE_NAMES
]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(table)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, tolerating nulls and small floating-point differences."""

    def sort_key(row: Sequence) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    _assert_row_lists_equal(sort_rows(df.collect()), sort_rows(expected))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with create_duckdb_connection(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types))
        expected = result.fetchall()
    actual = _to_naive_utc_rows(df.toArrow())
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    _assert_row_lists_equal(actual, expected)


def _to_naive_utc_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]


def _assert_row_lists_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10)
    return got == wanted
