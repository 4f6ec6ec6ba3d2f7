"""Helpers for comparing a Spark result with a DuckDB query over the same folder of tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per table in the folder."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame and the query have the same column names, types and rows, ignoring row order."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        expected_dtypes = list(
            zip(
                expected.columns,
                (SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types),
            )
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())


def collect_columns(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).collect()]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
