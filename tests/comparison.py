"""Helpers for comparing tables as multisets of rows."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeflow import schemas
from spokeflow.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in schemas.TABLES:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
        )
    return connection


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(
    actual: DataFrame | pa.Table | list, expected: list, tolerance: float = 1e-9
):
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, collect_rows(expected), tolerance=1e-7)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with floats last, so rounding errors cannot override exact values."""
    exact_keys = [
        _value_sort_key(value) for value in row if not isinstance(value, float)
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_keys, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _value_sort_key(value) -> str:
    return repr(value.timestamp() if isinstance(value, datetime) else value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
