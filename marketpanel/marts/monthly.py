"""The base mart: every feed aggregated to one row per market and month on a shared calendar.

When several series, counties or regions report the same metric, the maximum is used. Only rent
dates are truncated to the month; other feeds' rows are dropped unless dated the first of a month.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from marketpanel.functions.dates import period_start
from marketpanel.operators.filters import filter_calendar
from marketpanel.operators.joins import align_to_spine
from marketpanel.operators.ranks import aggregate_ranked, median
from marketpanel.operators.reshape import pivot_max, union_by_name
from marketpanel.operators.skew import fits_task, partition_by_rows, split_hot_keys
from marketpanel.schemas import (
    CPI,
    DATE,
    INCOME,
    LABOR_FORCE,
    MARKET,
    MONTHLY_METRICS,
    PERMITS,
    RENT,
    UNEMPLOYMENT,
)
from marketpanel.settings import Calendar

log = logging.getLogger(__name__)

# Metrics read from each long-format feed, mapped to their output column names.
LABOR_COLUMNS = {
    "unemployment_rate": UNEMPLOYMENT,
    "unemployment_count": "county_unemployment_count",
    "labor_force": LABOR_FORCE,
}
SURVEY_COLUMNS = {
    "median_household_income": INCOME,
    "median_gross_rent": "county_median_gross_rent",
    "gross_rent_pct_of_income": "county_gross_rent_pct_of_income",
}
SALES_COLUMNS = {
    "median_sale_price": "metro_median_sale_price",
    "median_list_price": "metro_median_list_price",
    "homes_sold": "metro_homes_sold",
    "inventory": "metro_inventory",
    "median_dom": "metro_median_days_on_market",
    "avg_sale_to_list": "metro_avg_sale_to_list_ratio",
}


def monthly_cpi(cpi: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Return the maximum CPI per date. The feed is national, so missing key columns are ignored."""
    available_keys = (key for key in keys if key in cpi.columns)
    return cpi.groupBy(*available_keys, DATE).agg(F.max("cpi_index").alias(CPI))


def monthly_permits(permits: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Return the maximum housing permit count per key and date."""
    return permits.groupBy(*keys, DATE).agg(F.max("permit_count").alias(PERMITS))


def pivot_labor(labor: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Pivot the unemployment and labor force metrics to one row per key and date."""
    return pivot_max(labor, keys, LABOR_COLUMNS)


def pivot_survey(survey: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Pivot income and gross rent per month, flagging rows forward-filled from January."""
    is_forward_filled = bool_or("is_forward_filled").alias(
        "county_acs_is_forward_filled"
    )
    return pivot_max(survey, keys, SURVEY_COLUMNS, is_forward_filled)


def pivot_sales(sales: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Pivot the six home-sales metrics to one row per key and date."""
    return pivot_max(sales, keys, SALES_COLUMNS)


def monthly_median(rent: DataFrame, keys: Sequence[str] = MARKET) -> DataFrame:
    """Compute the exact median ZIP-level rent and exact distinct ZIP count per key and month."""
    return aggregate_ranked(
        rent.withColumn(DATE, period_start()),
        [*keys, DATE],
        "asking_rent_usd",
        ranked=[median("asking_rent_usd").alias(RENT)],
        plain=[],
        distinct={"zip_count": "zip_code"},
    ).select(*keys, DATE, RENT, "zip_count")


_MONTHLY_TRANSFORMS = {
    "cpi": monthly_cpi,
    "permits": monthly_permits,
    "labor": pivot_labor,
    "survey": pivot_survey,
    "rent": monthly_median,
    "sales": pivot_sales,
}
# Excludes CPI, which doesn't grow with market count, and rent, whose median partitions its input.
_MARKET_LEVEL_FEEDS = ("permits", "labor", "survey", "sales")


def monthly_metrics(
    staged: Mapping[str, DataFrame],
    markets: DataFrame,
    calendar: Calendar,
    keys: Sequence[str] = MARKET,
) -> DataFrame:
    """Build the base mart from staged feeds, with one row per ``markets`` row and calendar month.

    Feeds missing from ``staged`` are not read, and their columns are omitted.
    """
    if truncated_months := calendar.uncut.months - calendar.months:
        log.warning(
            "the marts stop %d months short of %s: raise max_months",
            truncated_months,
            calendar.as_of,
        )
    # For each market and month, a task holds one spine row plus one row per keyed feed.
    num_keyed_feeds = sum(set(keys) <= set(view.columns) for view in staged.values())
    estimated_rows = markets.count() * calendar.months * (1 + num_keyed_feeds)

    def aggregate_feed(feed: str) -> DataFrame:
        view = filter_calendar(staged[feed], calendar)
        if (
            feed not in _MARKET_LEVEL_FEEDS
            or not keys
            or fits_task(view, estimated_rows)
        ):
            return _MONTHLY_TRANSFORMS[feed](view, keys)
        # Aggregate hot keys to monthly rows before partitioning by market, to avoid skew.
        regular_df, hot_df = split_hot_keys(view, view.select(*keys))
        regular_df = (
            None
            if regular_df is None
            else partition_by_rows(regular_df, keys, estimated_rows)
        )
        return union_by_name(
            _MONTHLY_TRANSFORMS[feed](df, keys)
            for df in (regular_df, hot_df)
            if df is not None
        )

    aligned = align_to_spine(
        markets.select(*keys), calendar, map(aggregate_feed, staged), estimated_rows
    )
    available_measures = set(aligned.columns) - {*keys, DATE}
    measures = (
        column for column in MONTHLY_METRICS.columns if column in available_measures
    )
    return aligned.select(*keys, DATE, *measures)
