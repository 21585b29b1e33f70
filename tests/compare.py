"""Helpers for comparing Spark results with expected rows as multisets."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shoptrail.sources.tables import RAW_TABLES, table_path


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan of a DataFrame that has not been executed yet."""
    return df._jdf.queryExecution().executedPlan().toString().count("- Exchange ")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for table in RAW_TABLES:
        path = Path(table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _rows_close(actual_row, expected_row)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {mismatches[:2]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert result.columns == [column[0] for column in expected.description]
    try:
        assert_same_rows(result, expected.fetchall())
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def _row_sort_key(row: tuple) -> tuple:
    float_values = [value for value in row if isinstance(value, float)]
    exact_values = [0.0 if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        math.inf if math.isnan(value) else value for value in float_values
    ]


def _rows_close(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(
        _values_close(a, b) for a, b in zip(actual, expected, strict=True)
    )


def _values_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
