"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.specs import sql_for

INPUT_TABLES = (
    "bronze_lines",
    "csv_lines",
    "typed_lines",
    "snapshot_lines",
    "delivery_lines",
    "correction_lines",
    "regional_lines",
)

_SPARK_TYPE = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def query_silver(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against ``silver``, the cleaned order lines from ``data_dir``."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {sql_for('from_bronze')} {query}")
        .fetchall()
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_floats, [f"{cell + 0.0:.6f}" for cell in row if isinstance(cell, float)]


def _cells_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match, including duplicates, within floating-point tolerance."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query's result."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [_SPARK_TYPE[str(dtype)] for dtype in expected.types]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result.collect(), expected.fetchall(), ordered)
