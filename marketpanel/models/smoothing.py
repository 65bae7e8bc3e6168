"""Holt's exponential smoothing of each ZIP's rent into a level and a trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from marketpanel.functions.dates import month_number
from marketpanel.schemas import DATE, ZIP_SERIES


def _state_struct(month: Column, level: Column, trend: Column) -> Column:
    return struct(month.alias("month"), level.alias("level"), trend.alias("trend"))


def smooth_rents(rents: DataFrame, alpha: float = 0.5, beta: float = 0.1) -> DataFrame:
    """Return each series' final smoothed level and its 12-month linear trend forecast.

    ``alpha`` and ``beta`` are the smoothing factors for the level and trend. Across missing months,
    the level is extrapolated along the trend. The recurrence runs in the JVM as an array aggregate,
    with the array size bounded by the number of months in the calendar.
    """

    def update_state(state: Column, point: Column) -> Column:
        trend = state["trend"]
        prev_level = state["level"] + (point["month"] - state["month"] - 1) * trend
        level = alpha * point["rent"] + (1 - alpha) * (prev_level + trend)
        new_trend = beta * (level - prev_level) + (1 - beta) * trend
        return _state_struct(point["month"], level, new_trend)

    points = collect_list(struct(month_number().alias("month"), "rent"))
    series = rents.groupBy(*ZIP_SERIES).agg(
        count("*").alias("observations"),
        F.max(DATE).alias("last_month"),
        sort_array(points).alias("points"),
    )
    first = get("points", 0)
    rest = F.slice("points", 2, size("points"))
    final_state = aggregate(
        rest, _state_struct(first["month"], first["rent"], lit(0.0)), update_state
    )
    return series.withColumn("final", final_state).select(
        *ZIP_SERIES,
        "observations",
        "last_month",
        "final.level",
        (col("final.level") + 12 * col("final.trend")).alias("forecast_12m"),
    )
