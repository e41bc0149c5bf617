"""Helpers for inspecting query plans and comparing results against reference SQL in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

TABLES = (
    "transfers",
    "early_transfers",
    "redelivered_transfers",
    "report_requests",
    "input_files",
    "error_codes",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sorted_rows(sql: str, data_dir: str) -> list[tuple]:
    return _sorted_rows(run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=floats_last_key
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-11, abs=1e-11)
        if isinstance(value, float)
        else value
    )
