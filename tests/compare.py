"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, int | float)]
    return non_numeric, [
        float(f"{value:.5f}") for value in row if isinstance(value, int | float)
    ]


def assert_same_rows(
    actual, expected, ordered: bool = False, tolerance: float = 1e-6
) -> None:
    """Assert that both inputs contain the same rows, including duplicates. Doubles may differ by `tolerance`."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows {actual[:5]} != {len(expected)} rows {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=tolerance)
            )
            assert a == b or is_close, f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    result = connect(data_dir).execute(sql)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in result.description
    ]
    assert_same_rows(df, result.fetchall(), ordered)
