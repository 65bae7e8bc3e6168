"""Model features derived from the base mart. Features have no lookahead and are never null."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lag, log, zeroifnull

from marketpanel.functions.arithmetic import clip, positive_or_null
from marketpanel.operators.windows import last_non_null, date_ordered_window
from marketpanel.schemas import MARKET


class Momentum(NamedTuple):
    """Feature spec for a column's log-percent change over ``months``, clipped to +/- ``limit``."""

    column: str
    months: int
    limit: float


def log_percent(column: str) -> Column:
    """Return 100 times the log of a positive value, so differences approximate percent changes."""
    return 100 * log(positive_or_null(col(column)))


def with_momentum(
    monthly_df: DataFrame, features: Mapping[str, Momentum], delay: int = 0
) -> DataFrame:
    """Add each momentum feature, lagged by ``delay`` months and defaulting to 0 if unavailable.

    Missing monthly values are forward-filled.
    """
    window = date_ordered_window(MARKET)
    log_levels = {
        f"log_{column}": last_non_null(log_percent(column), MARKET)
        for column, _, _ in features.values()
    }

    def compute_change(column: str, months: int, limit: float) -> Column:
        end, start = (
            lag(f"log_{column}", offset).over(window)
            for offset in (delay, delay + months)
        )
        return clip(zeroifnull(end - start), limit)

    changes = {name: compute_change(*feature) for name, feature in features.items()}
    return monthly_df.withColumns(log_levels).withColumns(changes).drop(*log_levels)
