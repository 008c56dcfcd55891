"""Helpers for comparing a job's output with its reference SQL."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from siltworks.retail import INPUT_SCHEMAS


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first and then by floats."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (v is not None, v) if not isinstance(v, float) else (True, 0) for v in row
        ]
        return non_float_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual, expected = (
        sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _rows_close(
            row, expected_row
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query's column names, column order and rows."""
    expected_columns, expected_rows = run_sql(query, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def _rows_close(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected)
    )
