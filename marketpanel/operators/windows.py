"""Window functions over time series ordered by date.

A series has at most one row per date, so partition size is bounded by the date range rather than
the data volume. Windows over the same keys share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lag, last, lit, try_divide

from marketpanel.functions.arithmetic import pct_change, round_half_even, safe_rate
from marketpanel.schemas import DATE


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy(DATE)


def so_far(keys: Sequence[str]) -> WindowSpec:
    """Return an expanding window from the start of the series through the current row."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window that shares its sort order with the other windows."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lag_months(column: str, months: int, keys: Sequence[str]) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or later if negative.

    Rows must be dated the first of the month. The result is null if the target month has no row.
    """
    partition_clause = (
        f"PARTITION BY {', '.join(f'`{key}`' for key in keys)}" if keys else ""
    )
    bound = (
        f"INTERVAL {abs(months)} MONTH {'PRECEDING' if months >= 0 else 'FOLLOWING'}"
    )
    return expr(
        f"max(`{column}`) OVER ({partition_clause} ORDER BY {DATE} RANGE BETWEEN {bound} AND {bound})"
    )


def growth_pct(
    df: DataFrame, columns: Mapping[str, str], offset: int, keys: Sequence[str]
) -> DataFrame:
    """Add percent growth over ``offset`` rows, rounded to 2 decimal places.

    ``columns`` maps output names to input columns. The offset counts rows, not months, so a
    missing month lengthens the comparison period.
    """
    window = date_ordered_window(keys)
    return df.withColumns(
        {
            name: pct_change(col(column), lag(column, offset).over(window), digits=2)
            for name, column in columns.items()
        }
    )


def lag_features(
    df: DataFrame, columns: Mapping[str, str], offset: int, keys: Sequence[str]
) -> DataFrame:
    """Add columns lagged by ``offset`` rows; ``columns`` maps output names to input columns."""
    window = date_ordered_window(keys)
    return df.withColumns(
        {name: lag(column, offset).over(window) for name, column in columns.items()}
    )


def last_non_null(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the latest non-null value at or before the current row."""
    return last(value, ignorenulls=True).over(so_far(keys))


def forward_fill(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls with each column's last non-null value. Leading nulls are preserved."""
    return df.withColumns({column: last_non_null(column, keys) for column in columns})


def minmax_score(
    column: str, keys: Sequence[str], fill: float | None = None, invert: bool = False
) -> Column:
    """Min-max scale a column to 0-100 within each series; return null for a constant series.

    ``fill`` replaces nulls before the min and max are computed, and ``invert`` reverses the scale.
    """
    value = col(column) if fill is None else coalesce(column, lit(fill))
    window = full_series_window(keys)
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    score = safe_rate(value - min_value, max_value - min_value)
    return 100 - score if invert else score


def yoy_pct(
    df: DataFrame, columns: Mapping[str, str], keys: Sequence[str], nulls: str
) -> DataFrame:
    """Add year-over-year percent growth using a 12-row lag, rounded to 2 decimal places.

    ``columns`` maps output names to input columns. With ``nulls="drop"`` the lag skips nulls, and
    a null value yields null growth. With ``nulls="pad"`` nulls are forward-filled first.
    """
    if nulls not in ("drop", "pad"):
        raise ValueError(f"nulls must be 'drop' or 'pad', not {nulls!r}")
    levels = df.withColumns({name: col(column) for name, column in columns.items()})
    if nulls == "pad":
        levels = forward_fill(levels, list(columns), keys)

    def compute_growth(name: str) -> Column:
        lagged = expr(f"lag(`{name}`, 12) IGNORE NULLS").over(date_ordered_window(keys))
        return round_half_even((try_divide(col(name), lagged) - 1) * 100, 2)

    return levels.withColumns({name: compute_growth(name) for name in columns})


def rebase_index(column: str, keys: Sequence[str]) -> Column:
    """Rebase each series to 100 at its first non-null value; return null if that value is zero."""
    return safe_rate(col(column), first(column, ignorenulls=True).over(so_far(keys)))
