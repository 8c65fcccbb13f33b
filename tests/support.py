"""Shared test helpers for sample data directories, DuckDB views and row comparison."""

import datetime
import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from barloom.sources.schemas import FEED_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each feed in `data_dir`."""
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        path = Path(data_dir) / f"{feed}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {feed} AS FROM '{file_pattern}'")
    return connection


def make_timestamp(time_of_day: str, day: int = 10) -> datetime.datetime:
    """Return a timestamp for the given time and day in March 2021."""
    return datetime.datetime.fromisoformat(f"2021-03-{day:02d}T{time_of_day}")


def read_report_lines(report_dir: str | Path) -> list[str]:
    """Read all lines from a report's part files, in file name order."""
    return [
        line
        for part in sorted(Path(report_dir).glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring row order and comparing floats within a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(actual_df, expected.fetchall())
