"""Helpers for comparing Spark results with reference SQL and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillroll import plain_sql
from tillroll.schema import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-7)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Doubles are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the result has the same columns, types and rows as the named reference SQL query."""
    with connect(data_dir) as connection:
        expected = connection.sql(plain_sql.statement(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(data_type), str(data_type))
            for data_type in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{result_df.dtypes} instead of {expected_types}"
        assert_same_rows(result_df, expected.fetchall())
