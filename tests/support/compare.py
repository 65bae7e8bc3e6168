"""Helpers for comparing Spark results with DuckDB or pure Python reference results."""

from __future__ import annotations

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marketpanel.sqltext import render_sql
from tests.support.tables import INPUT_TABLES


def run_sql(data_dir: str, sql: str, **table_overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name, arrow_table in table_overrides.items():
            connection.register(name, arrow_table)
        for name in {table.name for table in INPUT_TABLES} - set(table_overrides):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(data_dir: str, name: str, **table_overrides: pa.Table) -> pa.Table:
    """Run the library's SQL statement ``name`` in DuckDB."""
    return run_sql(data_dir, render_sql(name), **table_overrides)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual_table),
        _to_sorted_pandas(expected_table),
        rtol=1e-9,
        atol=1e-9,
    )
