"""Helpers for comparing results with expected rows or a DuckDB query over the same tables."""

from collections.abc import Iterable
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.sources import schemas


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, preserving row order."""
    return [value for (value,) in collect_rows(df, column)]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[list[str], list[float]]:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a relative ``tolerance``; all other values must match exactly.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            isclose(a, b, rel_tol=tolerance) if type(a) is type(b) is float else a == b
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def arrow_rows(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as plain tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each warehouse table."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a warehouse directory and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], set(columns[0]) ^ set(columns[1])
    assert_same_rows(arrow_rows(actual), arrow_rows(expected))
