"""Latest observations per series: latest row and value, year-over-year change and trailing sum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketpanel.functions.arithmetic import pct_change, round_half_even
from marketpanel.operators.filters import filter_all_not_null
from marketpanel.operators.upsert import keep_last
from marketpanel.operators.windows import lag_months
from marketpanel.schemas import DATE


def sort_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort the whole table by series keys, then by date."""
    return df.orderBy(*keys, DATE)


def get_latest_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row of each series, even if all its measures are null."""
    return keep_last(df, keys, [DATE])


def get_latest_non_null(
    df: DataFrame, column: str, keys: Sequence[str], rows: int = 1
) -> DataFrame:
    """Return the latest ``rows`` rows of each series where ``column`` is not null."""
    return keep_last(filter_all_not_null(df, [column]), keys, [DATE], rows)


def trailing_sum(
    df: DataFrame, column: str, keys: Sequence[str], rows: int = 12
) -> DataFrame:
    """Sum the latest ``rows`` non-null values per series, which may span over ``rows`` months."""
    return (
        get_latest_non_null(df, column, keys, rows)
        .groupBy(*keys)
        .agg(F.sum(column).alias(column))
    )


def latest_yoy_change(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return each monthly series' latest value, its date and its year-over-year ``change_pct``.

    The change is rounded to one decimal place and is null if the prior-year value is missing or 0.
    """
    recent = get_latest_non_null(df.select(*keys, DATE, column), column, keys, rows=13)
    yoy_change = round_half_even(
        pct_change(col(column), lag_months(column, 12, keys)), 1
    )
    return get_latest_row(
        recent.select(*keys, DATE, column, yoy_change.alias("change_pct")), keys
    )
