"""Helpers for building small test tables and data directories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketpanel import schemas
from marketpanel.schemas import Table
from marketpanel.settings import shift_month

INPUT_TABLES = (
    schemas.MARKETS,
    schemas.MARKET_CODES,
    *schemas.RAW_TABLES.values(),
    schemas.RENT_UPDATES,
    schemas.API_PAYLOADS,
    schemas.RENT_FILES,
    schemas.SALES_FILES,
    schemas.SURVEY_REQUESTS,
    schemas.MORTGAGE_RATES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def month(offset: int, year: int = 2020) -> date:
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return shift_month(date(year, 1, 1), offset)


def make_timestamp(days: float = 0) -> datetime:
    """Return the timestamp ``days`` days after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(days=days)


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts using the declared types. Missing fields become null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_rows(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.columns, rows), path)


def write_input_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write rows by table name and return the directory. Omitted input tables are written empty."""
    for table in INPUT_TABLES:
        write_rows(data_dir / f"{table.name}.parquet", table, rows.pop(table.name, ()))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def make_dataframe(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow so that its plan needs no Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def setting(spark: SparkSession, name: str, value):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
