"""Assertions that compare Spark results with expected rows or DuckDB queries on the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for table_path in Path(source_dir).glob("*.parquet"):
        files = table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect(source_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(actual_df, expected.fetchall())


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_key(row: Sequence) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
