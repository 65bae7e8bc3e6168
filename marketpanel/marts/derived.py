"""Marts derived from the base mart: rent burden, supply and demand, and affordability index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketpanel.functions.arithmetic import exceeds_ratio, safe_rate, weighted_score
from marketpanel.operators.filters import filter_all_not_null, filter_any_not_null
from marketpanel.operators.windows import growth_pct, lag_features, minmax_score
from marketpanel.schemas import (
    CPI,
    DATE,
    INCOME,
    LABOR_FORCE,
    MARKET,
    PERMITS,
    RENT,
    UNEMPLOYMENT,
)
from marketpanel.settings import BURDEN_LIMIT, STANDARD_WEIGHTS, IndexWeights

SHORT_TERM_GROWTH = {
    "rent_growth_3m_pct": RENT,
    "labor_force_growth_3m_pct": LABOR_FORCE,
    "permit_growth_3m_pct": PERMITS,
}
LAGGED_GROWTH = {
    "rent_growth_lag_3m": "rent_growth_3m_pct",
    "employment_growth_lag_3m": "labor_force_growth_3m_pct",
    "permit_growth_lag_3m": "permit_growth_3m_pct",
}

# Source column for each index component. Higher income growth and higher supply make a
# market more affordable, so their scores are inverted.
COMPONENTS = {
    "burden": "rent_burden_pct",
    "cpi": "cpi_yoy_growth_pct",
    "income": "income_growth_yoy_pct",
    "supply": "supply_response_rate",
}
INVERTED_COMPONENTS = ("income", "supply")


def burden_pct(rent: Column, income: Column, digits: int | None = None) -> Column:
    """Return annualized monthly rent as a percentage of annual income."""
    return safe_rate(rent * 12, income, 100, digits)


def is_burdened(rent: Column, income: Column, limit: float = BURDEN_LIMIT) -> Column:
    """Return whether the unrounded annual rent-to-income ratio strictly exceeds ``limit``."""
    return exceeds_ratio(rent * 12, income, limit)


def with_burden(monthly: DataFrame, limit: float = BURDEN_LIMIT) -> DataFrame:
    """Filter the base mart to rows with non-null rent and income, and add the burden columns.

    The burden is computed row by row, so callers can use it with other measures without a join.
    """
    rent, income = col(RENT), col(INCOME)
    return filter_all_not_null(monthly, [RENT, INCOME]).withColumns(
        {
            "income_is_forward_filled": col("county_acs_is_forward_filled"),
            "rent_burden_pct": burden_pct(rent, income, digits=2),
            "is_above_30_pct_threshold": is_burdened(rent, income, limit),
        }
    )


def rent_burden(
    monthly: DataFrame, keys: Sequence[str] = MARKET, limit: float = BURDEN_LIMIT
) -> DataFrame:
    """Compute rent as a share of household income. Zero-income rows are kept with a null burden."""
    return with_burden(monthly, limit).select(
        *keys,
        DATE,
        RENT,
        INCOME,
        "income_is_forward_filled",
        "rent_burden_pct",
        "is_above_30_pct_threshold",
    )


def with_short_term_growth(
    monthly: DataFrame, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Filter to rows with permits, labor force or rent, and add growth and lagged growth."""
    filtered = filter_any_not_null(monthly, [PERMITS, LABOR_FORCE, RENT])
    return lag_features(
        growth_pct(filtered, SHORT_TERM_GROWTH, 3, keys), LAGGED_GROWTH, 3, keys
    )


def supply_demand(monthly: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Compute three-row growth in rent, labor force and permits, plus a three-row lag of each."""
    return with_short_term_growth(monthly, keys).select(
        *keys,
        DATE,
        PERMITS,
        UNEMPLOYMENT,
        LABOR_FORCE,
        RENT,
        *SHORT_TERM_GROWTH,
        *LAGGED_GROWTH,
    )


def compute_index_components(
    monthly: DataFrame, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Compute the four index components for every month with a non-null rent burden."""
    burden_df = filter_all_not_null(with_burden(monthly), ["rent_burden_pct"])
    yoy_columns = {"cpi_yoy_growth_pct": CPI, "income_growth_yoy_pct": INCOME}
    permits_per_1k_workers = safe_rate(col(PERMITS), col(LABOR_FORCE), 1000, digits=4)
    return (
        growth_pct(burden_df, yoy_columns, 12, keys)
        .withColumn("supply_response_rate", permits_per_1k_workers)
        .select(*keys, DATE, *COMPONENTS.values(), "income_is_forward_filled")
    )


def with_scores(components: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Add each component's 0-100 min-max score over the market's own history; higher is worse.

    Nulls are treated as 0, which can widen the range. Score column names match the weight names.
    """
    return components.withColumns(
        {
            name: minmax_score(
                measure, keys, fill=0.0, invert=name in INVERTED_COMPONENTS
            )
            for name, measure in COMPONENTS.items()
        }
    )


def affordability_index(
    monthly: DataFrame,
    keys: Sequence[str] = MARKET,
    weights: IndexWeights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Compute a 0-100 index per market and month; higher is less affordable.

    Scores are scaled over a market's whole history, so a new month can restate all earlier ones.
    A constant component cannot be min-max scaled and makes the market's index null.
    """
    scored = with_scores(compute_index_components(monthly, keys), keys)
    index = weighted_score(weights._asdict(), digits=1)
    return scored.withColumn("affordability_index", index).drop(*COMPONENTS)
