"""Helpers for comparing query results as multisets of rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, optionally selecting only the given columns."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    elif columns:
        result = result.select(columns)
    return sort_rows(zip(*(column.to_pylist() for column in result.columns)))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties because rounding may differ between engines."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual_table = actual.toArrow()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(rows(actual_table), rows(expected))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
