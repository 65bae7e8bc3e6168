"""Generic checks. Contract checks raise; assertions count failures so that all of them run."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, isnull, lit, struct


class ContractViolation(ValueError):
    """Raised when a table lacks columns, types, values or rows that its consumers rely on."""


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    """Raise :class:`ContractViolation` listing any missing required columns."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ContractViolation(f"missing required columns: {', '.join(missing)}")


def null_counts(
    columns: Iterable[str], condition: Column | bool = True
) -> dict[str, Column]:
    """Return an aggregate per column that counts nulls in rows matching ``condition``."""
    return {column: count_if(isnull(column) & condition) for column in columns}


def check_null_counts(counts: Mapping[str, int]) -> None:
    """Raise :class:`ContractViolation` listing any columns with nonzero :func:`null_counts`."""
    if columns := sorted(name for name, count in counts.items() if count):
        raise ContractViolation(f"nulls in non-null columns: {', '.join(columns)}")


def check_contract(
    df: DataFrame, required: Iterable[str], not_null: Sequence[str]
) -> None:
    """Raise if a ``required`` column is missing or a ``not_null`` column contains nulls."""
    require_columns(df.columns, [*required, *not_null])
    if counts := null_counts(not_null):
        check_null_counts(dict(zip(counts, df.agg(*counts.values()).first())))


def check_not_empty(df: DataFrame, message: str) -> None:
    """Raise :class:`ContractViolation` with ``message`` if the DataFrame is empty."""
    if df.isEmpty():
        raise ContractViolation(message)


class RowCheck(NamedTuple):
    """A row-level assertion on one column, defined by its failure condition."""

    name: str
    column: str
    fails: Column


def check_not_null(*columns: str) -> list[RowCheck]:
    """Build a not-null check for each column."""
    return [RowCheck("not_null", column, isnull(column)) for column in columns]


def check_accepted_values(column: str, values: Collection[str]) -> list[RowCheck]:
    """Build a check that every value is in ``values``. Use :func:`check_not_null` for nulls."""
    return [RowCheck("accepted_values", column, ~col(column).isin(*values))]


def _result_struct(table: str, check: str, column: str, failures: Column) -> Column:
    return struct(
        lit(table).alias("table_name"),
        lit(check).alias("check_name"),
        lit(column).alias("column_name"),
        failures.alias("failures"),
        (failures == 0).alias("passed"),
    )


def run_row_checks(table: str, df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Run all checks in a single table scan and return one result row per check.

    The predicates are pushed down, so Parquet can skip row groups based on their statistics.
    """
    failing_rows = df.filter(reduce(operator.or_, (check.fails for check in checks)))
    results = (
        _result_struct(table, check.name, check.column, count_if(check.fails))
        for check in checks
    )
    return failing_rows.agg(array(*results).alias("results")).select(inline("results"))


def check_unique(table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one result row counting duplicated keys, reported under the last key column."""
    result = _result_struct(table, "unique", keys[-1], count_if(col("count") > 1))
    return df.groupBy(*keys).count().agg(result.alias("result")).select("result.*")
