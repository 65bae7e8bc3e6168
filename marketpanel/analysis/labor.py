"""Labor market totals, and lead-lag correlations of labor and housing supply with rent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lag,
    left,
    length,
    posexplode,
    when,
)

from marketpanel.functions.arithmetic import safe_rate
from marketpanel.functions.statistics import pair_count, pearson
from marketpanel.marts.derived import LAGGED_GROWTH
from marketpanel.operators.reshape import pivot_max
from marketpanel.operators.windows import date_ordered_window
from marketpanel.schemas import MARKET, MARKET_MONTH

# Smaller differences between correlations are floating-point noise from summation order.
TIE_TOLERANCE = 1e-9


def aggregate_labor_totals(labor: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Sum staged county metrics per market and month, and count counties with inconsistent rates."""
    counties = labor.withColumn("county", left("series_id", length("series_id") - 2))
    metric_columns = {
        "labor_force": "force",
        "unemployment_count": "unemployed",
        "unemployment_rate": "rate",
    }
    county_metrics = pivot_max(counties, ["market_id", "county"], metric_columns)
    is_inconsistent = (
        F.abs(col("rate") - safe_rate(col("unemployed"), col("force"))) > tolerance
    )
    return (
        county_metrics.filter("force > 0 AND unemployed IS NOT NULL")
        .groupBy(*MARKET_MONTH)
        .agg(
            count("*").alias("county_count"),
            F.sum("force").alias("labor_force"),
            F.sum("unemployed").alias("unemployment_count"),
            safe_rate(F.sum("unemployed"), F.sum("force")).alias("unemployment_rate"),
            count_if(is_inconsistent).alias("inconsistent_counties"),
        )
    )


def compute_lead_lag_correlation(supply: DataFrame, min_pairs: int = 12) -> DataFrame:
    """Correlate each lagged growth rate with current rent growth, per market."""
    lagged = supply.unpivot(
        ["market_id", "rent_growth_3m_pct"], list(LAGGED_GROWTH), "driver", "x"
    )
    pair = (col("x"), col("rent_growth_3m_pct"))
    return lagged.groupBy("market_id", "driver").agg(
        pair_count(*pair).alias("pair_count"),
        when(pair_count(*pair) >= min_pairs, pearson(*pair)).alias("correlation"),
    )


def compute_employment_lead_correlation(
    growth: DataFrame, max_lead: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Correlate ``rent_yoy`` with ``labor_yoy`` lagged by ``lead_months``, per market and lead.

    ``growth`` must have a row for every month, so a single window yields all leads without a join.
    """
    series_window = date_ordered_window(MARKET)
    lagged_labor = (
        lag("labor_yoy", lead).over(series_window)
        for lead in range(-max_lead, max_lead + 1)
    )
    pairs = (
        growth.select("market_id", "rent_yoy", array(*lagged_labor).alias("labor"))
        .filter("rent_yoy IS NOT NULL")
        .select(
            "market_id", "rent_yoy", posexplode("labor").alias("place", "labor_yoy")
        )
    )
    pair = (col("labor_yoy"), col("rent_yoy"))
    correlation = col("correlation")
    lead_correlations = (
        pairs.groupBy("market_id", (col("place") - max_lead).alias("lead_months"))
        .agg(pair_count(*pair).alias("pair_count"), pearson(*pair).alias("correlation"))
        .filter((col("pair_count") >= min_pairs) & correlation.isNotNull())
    )
    market_window = Window.partitionBy("market_id")
    best_lead = F.min(when(col("is_best"), col("lead_months"))).over(market_window)
    flagged = lead_correlations.withColumn(
        "is_best", correlation >= F.max(correlation).over(market_window) - TIE_TOLERANCE
    )
    return flagged.withColumn("is_best", col("lead_months") == best_lead)
