"""Compare Spark and DuckDB results as multisets, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str | Path):
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"create view {path.stem} as select * from read_parquet('{files}')"
        )
    return connection


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    return connect(data_dir).execute(sql).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that the DataFrame matches the DuckDB query's schema and rows, and return the row count."""
    connection = connect(data_dir)
    duckdb_schema = connection.execute(f"describe select * from ({sql})").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"got {actual_df.dtypes}, expected {expected_dtypes}"
    expected_rows = connection.execute(sql).fetchall()
    assert_same_rows(rows_of(actual_df), expected_rows)
    return len(expected_rows)


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
