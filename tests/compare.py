"""Order-insensitive assertions that compare Spark results with reference SQL or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from subtally.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the SQL query."""
    columns, rows = run_sql(query, data_dir)
    assert result_df.columns == columns
    assert_rows(result_df, rows)


def assert_rows(result_df: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, with a tolerance for floats."""
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    actual_rows = _sort_rows(result_df.collect())
    mismatches = [
        (got, want)
        for got, want in zip(actual_rows, expected_rows)
        if not _rows_match(got, want)
    ]
    assert (len(actual_rows), mismatches[:2]) == (len(expected_rows), []), (
        len(actual_rows),
        len(expected_rows),
        mismatches[:2],
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value for value in row if isinstance(value, float)],
            [value is None for value in row],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _rows_match(got: tuple, want: tuple) -> bool:
    return len(got) == len(want) and all(map(_values_match, got, want))


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
