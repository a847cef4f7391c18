"""Helpers for running DuckDB SQL over a directory of tables and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def in_order(rows):
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def to_sorted_rows(table):
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two sorted lists of tuples are equal, comparing floats with a small tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row and not all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(f"got {actual_row}, expected {expected_row}")
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))
