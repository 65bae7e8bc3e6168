"""Constant-quality rent index from a least-squares fit of log rent on ZIP and month fixed effects.

Demeaning each series leaves one normal equation per month. The matrix is built by summing ``1 / n``
over every pair of months observed in each series. Runs of consecutive months fill rectangular
blocks of that matrix, so each series only emits the block corners, as a 2D difference array. Spark
aggregates these deltas, so the size of each market's linear system is bounded by the number of
months, regardless of the number of ZIPs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, inline, lag, lead, log

from marketpanel.functions.dates import month_from_number, month_number
from marketpanel.operators.skew import partition_by_rows
from marketpanel.operators.windows import date_ordered_window, full_series_window
from marketpanel.schemas import DATE, ZIP_SERIES
from marketpanel.session import task_function


def _month_totals(log_rents: DataFrame) -> DataFrame:
    series_mean = avg("log").over(full_series_window(ZIP_SERIES))
    demeaned = log_rents.withColumn("deviation", col("log") - series_mean)
    return demeaned.groupBy("market_id", "month").agg(
        count("*").alias("series_count"), F.sum("deviation").alias("deviation")
    )


def _pair_total_deltas(log_rents: DataFrame) -> DataFrame:
    """Return per-market deltas whose 2D prefix sums give the total for each pair of months."""
    month = col("month")
    window = date_ordered_window(ZIP_SERIES)
    flagged = log_rents.withColumns(
        {
            "opens": ~lag(month).over(window).eqNullSafe(month - 1),
            "closes": ~lead(month).over(window).eqNullSafe(month + 1),
        }
    )
    run_boundaries = expr(
        "collect_list(named_struct('month', month, 'sign', 1)) FILTER (WHERE opens)"
        " || collect_list(named_struct('month', month + 1, 'sign', -1)) FILTER (WHERE closes)"
    )
    sign = col("row_sign") * col("column_sign")
    return (
        flagged.groupBy(*ZIP_SERIES)
        .agg(count("log").alias("months"), run_boundaries.alias("edges"))
        .select("*", inline("edges").alias("row", "row_sign"))
        .select("*", inline("edges").alias("column", "column_sign"))
        .groupBy(col("market_id").alias("market"), "row", "column")
        .agg(F.sum(sign).alias("shared"), F.sum(sign / col("months")).alias("weight"))
    )


def _connected_to_first_month(adjacency: np.ndarray) -> np.ndarray:
    """Return a mask of the months reachable from the first month through shared series."""
    connected = adjacency[0]
    while not np.array_equal(expanded := adjacency[connected].any(axis=0), connected):
        connected = expanded
    return connected


@task_function
def _solve_market(months: pa.Table, corners: pa.Table) -> pa.Table:
    months = months.sort_by("month")
    num_months = months.num_rows
    indices = tuple(
        np.searchsorted(months["month"], corners[axis]) for axis in ("row", "column")
    )

    def compute_pair_totals(column: str) -> np.ndarray:
        deltas = np.zeros((num_months + 1, num_months + 1))
        np.add.at(deltas, indices, corners[column].to_numpy())
        return deltas.cumsum(axis=0).cumsum(axis=1)[:num_months, :num_months]

    normal_matrix = np.diag(months["series_count"].to_numpy()) - compute_pair_totals(
        "weight"
    )
    connected = _connected_to_first_month(compute_pair_totals("shared") > 0)
    free_idx = np.flatnonzero(connected)[1:]
    effects = np.zeros(num_months)
    deviations = months["deviation"].to_numpy()
    effects[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)], deviations[free_idx]
    )
    rent_index = pa.array(100 * np.exp(effects), mask=~connected)
    return months.drop_columns("deviation").append_column("rent_index", rent_index)


def repeat_rent_index(rents: DataFrame, row_count: int | None = None) -> DataFrame:
    """Compute each market's rent index, with its first month as the base of 100.

    The index is null for months not connected to the base month through shared ZIPs.
    ``row_count`` is the approximate number of rows in ``rents``, if already known.
    """
    row_count = rents.count() if row_count is None else row_count
    log_rents = rents.withColumns({"month": month_number(), "log": log("rent")})
    months = partition_by_rows(_month_totals(log_rents), ["market_id"], row_count)
    corners = partition_by_rows(_pair_total_deltas(log_rents), ["market"], row_count)
    cogrouped = months.groupBy("market_id").cogroup(corners.groupBy("market"))
    solved = cogrouped.applyInArrow(
        _solve_market,
        "market_id bigint, month int, series_count bigint, rent_index double",
    )
    month = month_from_number(col("month")).alias(DATE)
    return solved.select("market_id", month, "series_count", "rent_index")
