"""Seasonal adjustment using the ratio to a centred 12-month moving average."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    day,
    expr,
    get,
    lag,
    lead,
    month,
    when,
)

from marketpanel.operators.windows import date_ordered_window, full_series_window
from marketpanel.schemas import DATE


def _with_trend(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a centred 13-month moving average with half-weighted endpoints; null across a gap."""
    series_window = date_ordered_window(keys)
    is_contiguous = add_months(lag(DATE, 6).over(series_window), 12) == lead(
        DATE, 6
    ).over(series_window)
    endpoint_sum = lag("value", 6).over(series_window) + lead("value", 6).over(
        series_window
    )
    inner_sum = F.sum("value").over(series_window.rowsBetween(-5, 5))
    return df.withColumn(
        "trend", when(is_contiguous, (inner_sum + endpoint_sum / 2) / 12)
    )


def seasonally_adjust(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the trend, seasonal factor and adjusted value for each positive first-of-month value.

    The twelve factors of a series average 1. If any of them can't be estimated, all are null.
    """
    with_trend = _with_trend(series.filter((col("value") > 0) & (day(DATE) == 1)), keys)
    ratios = with_trend.withColumns(
        {"season": month(DATE), "ratio": col("value") / col("trend")}
    )
    # Twelve conditional means reuse the trend's sort; a per-season window would need another sort.
    full_window = full_series_window(keys)
    seasonal_means = {
        f"mean_{season}": expr(f"avg(IF(season = {season}, ratio, NULL))").over(
            full_window
        )
        for season in range(1, 13)
    }
    factor = get(array(*seasonal_means), col("season") - 1) / (
        expr(" + ".join(seasonal_means)) / 12
    )
    return (
        ratios.withColumns(seasonal_means)
        .select(*keys, DATE, "value", "trend", factor.alias("seasonal_factor"))
        .withColumn("adjusted", col("value") / col("seasonal_factor"))
    )
