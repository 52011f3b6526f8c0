"""Order-insensitive comparison of job output with DuckDB query results."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the source directory."""
    connection = duckdb.connect()
    for table_path in Path(source_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> list[str]:
    """Assert that ``actual`` matches the query result, including duplicates, and return the compared columns."""
    result = connection.execute(sql)
    columns = [column[0] for column in result.description]
    assert_same_rows(
        [tuple(row.values()) for row in actual.select(columns).to_pylist()],
        result.fetchall(),
    )
    return columns


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    return int(value.timestamp() * 1000) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
