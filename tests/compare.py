"""Helpers for comparing query results with their DuckDB reference queries."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from deedflow.plans.expected import load_expected_sql
from deedflow.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def expected_rows(
    data_dir: str, name: str, select: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run `select` against the named query's expected output, exposed as the `result` CTE."""
    return run_sql(data_dir, f"WITH result AS ({load_expected_sql(name)}) {select}")[1]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, name: str) -> None:
    columns, rows = run_sql(data_dir, load_expected_sql(name))
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[i] is None, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
