"""Reshaping operators: date spines, annual-to-monthly expansion, pivot and unpivot."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, lit, sequence, when

from marketpanel.functions.dates import period_start
from marketpanel.schemas import DATE
from marketpanel.settings import Calendar


def normalize_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(column.lower() for column in df.columns))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def build_month_spine(entities: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per entity and calendar month, dated the first of the month."""
    months = sequence(
        lit(calendar.first_month), lit(calendar.end), expr("INTERVAL 1 MONTH")
    )
    return entities.withColumn(DATE, explode(F.slice(months, 1, calendar.months)))


def expand_annual(df: DataFrame) -> DataFrame:
    """Expand each annual row to twelve monthly rows, flagging all but January as forward-filled."""
    monthly_df = df.withColumn("month_offset", explode(sequence(lit(0), lit(11))))
    return monthly_df.withColumns(
        {
            DATE: add_months(period_start(DATE, "year"), "month_offset"),
            "is_forward_filled": col("month_offset") > 0,
        }
    ).drop("month_offset")


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    metric_columns: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot ``metric_name`` into columns, taking the maximum ``metric_value`` per key and date.

    ``metric_columns`` maps metric names to column names, and ``extra_aggs`` adds more aggregates.
    Conditional aggregation needs one shuffle, whereas ``pivot()`` needs two.
    """
    metric_aggs = (
        F.max(when(col("metric_name") == metric, col("metric_value"))).alias(column)
        for metric, column in metric_columns.items()
    )
    return df.groupBy(*keys, DATE).agg(*metric_aggs, *extra_aggs)


def unpivot_series(
    df: DataFrame, keys: Sequence[str], series: Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``series`` into long-format ``(keys, date, series, value)``, dropping null values."""
    wide_df = df.select(
        *keys, DATE, *(value.alias(name) for name, value in series.items())
    )
    return wide_df.unpivot([*keys, DATE], list(series), "series", "value").filter(
        "value IS NOT NULL"
    )
