"""Compare Spark results with DuckDB results computed from the same files."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cargolake.sources.schemas import STAGING_TABLES


def run_sql(statement: str, staging_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the tables in ``staging_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in STAGING_TABLES:
            path = Path(staging_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted deterministically by value."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first so that floating-point rounding does not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [str(value) for value in row if not isinstance(value, float)]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats use a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Assert that rows match in any order. Expected decimals may be numbers and dates may be strings."""
    actual_counts = _count_normalized_rows(to_sorted_rows(actual))
    expected_counts = _count_normalized_rows(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)}\nmissing: {list(expected_counts - actual_counts)}"


def _count_normalized_rows(rows: Iterable[tuple]) -> Counter:
    def normalize(value: object) -> object:
        if isinstance(value, Decimal | float):
            return round(float(value), 9)
        return str(value) if isinstance(value, date) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
