"""Row filters that compare plain columns with literals to allow Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last_day, lit, trunc, year

from marketpanel.schemas import DATE
from marketpanel.settings import Calendar

MAX_LISTED_VALUES = 1_000
MAX_LISTED_YEARS = 100


def is_on_or_after(
    start: date, grain: str = "day", end_year: int | None = None
) -> Column:
    """Build a predicate for dates on or after ``start``, truncated to the given ``grain``."""
    lower_bounds = {
        "day": start,
        "month": start.replace(day=1),
        "year": date(start.year, 1, 1),
    }
    if grain not in lower_bounds:
        raise ValueError(
            f"unknown grain {grain!r}; choose from {', '.join(lower_bounds)}"
        )
    predicate = col(DATE) >= lower_bounds[grain]
    return (
        predicate
        if end_year is None
        else predicate & (col(DATE) <= date(end_year, 12, 31))
    )


def filter_since(
    df: DataFrame, start: date, grain: str = "day", end_year: int | None = None
) -> DataFrame:
    """Keep rows that satisfy :func:`is_on_or_after`."""
    return df.filter(is_on_or_after(start, grain, end_year))


def filter_years(df: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Keep rows dated from ``start_year`` through ``end_year``, inclusive."""
    return filter_since(df, date(start_year, 1, 1), end_year=end_year)


def filter_calendar(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Keep rows dated within the calendar's months."""
    return df.filter((col(DATE) >= calendar.first_month) & (col(DATE) < calendar.end))


def filter_members(
    df: DataFrame, column: str, members: Collection | DataFrame
) -> DataFrame:
    """Keep rows whose ``column`` value is in a collection or in another DataFrame's ``column``."""
    if isinstance(members, DataFrame):
        return df.join(members.select(column), column, "left_semi").select(df.columns)
    return df.filter(col(column).isin(*members))


def in_batch_range(batch: DataFrame, column: str) -> Column:
    """Build a predicate for values between the min and max of ``column`` in ``batch``."""
    return col(column).between(*batch.agg(F.min(column), F.max(column)).first())


def in_batch_months(batch: DataFrame) -> Column:
    """Build a predicate covering the range of months that ``batch`` spans within each year."""
    year_bounds = batch.groupBy(year(DATE)).agg(
        trunc(F.min(DATE), "month"), last_day(F.max(DATE))
    )
    ranges = year_bounds.take(MAX_LISTED_YEARS + 1)
    if len(ranges) > MAX_LISTED_YEARS:
        return lit(True)
    return reduce(
        or_, (col(DATE).between(start, end) for _, start, end in ranges), lit(False)
    )


def join_pruning_filter(batch: DataFrame, column: str = "market_id") -> Column:
    """Build a predicate on an integer join key that keeps every row with a match in ``batch``.

    Apply it to a large table before joining with a small batch so the Parquet scan can skip data
    that can't match. Uses an IN list if the batch has few distinct keys, otherwise a min/max range.
    """
    distinct_keys = filter_all_not_null(batch, [column]).select(column).distinct()
    literals = [str(value) for (value,) in distinct_keys.take(MAX_LISTED_VALUES + 1)]
    if len(literals) > MAX_LISTED_VALUES:
        return in_batch_range(batch, column)
    return expr(f"`{column}` IN ({', '.join(literals)})" if literals else "false")


def filter_all_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all of ``columns`` are non-null."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_any_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``columns`` is non-null."""
    return df.filter(" OR ".join(f"`{column}` IS NOT NULL" for column in columns))
