"""Helpers for rollups by state and year, with subtotals and a grand total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

ROLLUP_KEYS = ("level", "state_code", "year")


def with_state(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Inner join to ``markets`` to add ``state_code``, replacing null with ``unknown``."""
    state = coalesce("state_code", lit("unknown")).alias("state_code")
    return df.join(markets.select("market_id", state), "market_id")


def expand_rollup_levels(df: DataFrame) -> DataFrame:
    """Emit each row once per rollup level, with ``all`` for a rolled-up state and 0 for a year."""
    other_columns = (column for column in df.columns if column not in ROLLUP_KEYS)
    stack_expr = """stack(4,
        'state_year', state_code, year,
        'state', state_code, 0,
        'year', 'all', year,
        'total', 'all', 0
    )"""
    return df.select(expr(stack_expr).alias(*ROLLUP_KEYS), *other_columns)
