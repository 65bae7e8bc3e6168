"""Entry points that load inputs from a data directory and run each model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketpanel.marts.access import (
    BURDEN_FEEDS,
    INDEX_FEEDS,
    SUPPLY_FEEDS,
    get_mart_calendar,
    load_mart,
    load_marts,
    load_monthly,
)
from marketpanel.marts.series import build_rent_calendar, rent_months, zip_rents
from marketpanel.models import rent_growth, repeat_rent, similarity
from marketpanel.models.backcast import backcast_rents, compute_balanced_medians
from marketpanel.models.crossing import predict_crossing_risk
from marketpanel.models.income import nowcast_income
from marketpanel.models.outlook import project_affordability
from marketpanel.models.smoothing import smooth_rents
from marketpanel.schemas import (
    AFFORDABILITY_INDEX,
    MARKETS,
    RAW_RENT,
    RENT_BURDEN,
    SUPPLY_DEMAND,
)
from marketpanel.settings import HISTORY_START, LAST_SURVEY_YEAR, Calendar
from marketpanel.storage.warehouse import TableReader, Warehouse, scan_table


def repeat_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a constant-quality rent index for each market on its unbalanced panel of ZIPs."""
    raw = scan_table(spark, data_dir, RAW_RENT)
    return repeat_rent.repeat_rent_index(zip_rents(raw), raw.count())


def smoothed_rent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's smoothed rent level and 12-month forecast."""
    return smooth_rents(zip_rents(scan_table(spark, data_dir, RAW_RENT)))


def backcast_zip_rent(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Backcast each ZIP's rent before its first observation, giving each market a balanced panel.

    If ``calendar`` is omitted, all rents are used and history starts at the earliest date.
    """
    raw = scan_table(spark, data_dir, RAW_RENT)
    calendar = (calendar or build_rent_calendar(raw)).uncut
    markets = scan_table(spark, data_dir, MARKETS)
    return backcast_rents(zip_rents(raw), markets, calendar, sized_by=rent_months(raw))


def balanced_market_rent(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Compute each market's monthly median over observed, interpolated and backcast ZIP rents."""
    raw = scan_table(spark, data_dir, RAW_RENT)
    calendar = (calendar or build_rent_calendar(raw)).uncut
    return compute_balanced_medians(
        zip_rents(raw), backcast_zip_rent(spark, data_dir, calendar), calendar
    )


def rent_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each market's rent growth on lagged rent, labor force and permit growth."""
    return rent_growth.fit_growth_regression(load_mart(spark, data_dir, SUPPLY_DEMAND))


def rent_growth_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = date(2023, 1, 1),
) -> DataFrame:
    """Forecast rent growth three months ahead and save the model and baseline losses."""
    monthly = load_monthly(spark, data_dir, ["cpi", *SUPPLY_FEEDS])
    forecast = rent_growth.forecast_growth(monthly, test_from)
    return forecast.report(
        Warehouse(spark, data_dir, output_dir), "rent_growth_forecast"
    )


def burden_crossing_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = date(2022, 1, 1),
) -> DataFrame:
    """Predict the probability that a market with a rent burden under 30% exceeds it a year later.

    Also saves the model's evaluation score.
    """
    risk = predict_crossing_risk(
        load_monthly(spark, data_dir, ["survey", *SUPPLY_FEEDS]), test_from
    )
    return risk.report(Warehouse(spark, data_dir, output_dir), "burden_crossing_risk")


def income_nowcast(
    spark: SparkSession,
    data_dir: str,
    target_years: Sequence[int] = (LAST_SURVEY_YEAR, LAST_SURVEY_YEAR + 1),
) -> DataFrame:
    """Nowcast household income for the first unpublished year; backtest on the last published."""
    monthly = load_monthly(spark, data_dir, ["cpi", "labor", *BURDEN_FEEDS])
    return nowcast_income(monthly, target_years)


def affordability_outlook(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Forecast each market's rent burden and index for two years, with 90% prediction intervals.

    The forecast starts after the marts' last month. Pass an earlier ``calendar`` to backtest.
    """
    calendar = calendar or get_mart_calendar(TableReader(spark, data_dir))
    return project_affordability(load_monthly(spark, data_dir, INDEX_FEEDS), calendar)


def approx_peer_markets(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = (HISTORY_START.year, LAST_SURVEY_YEAR),
) -> DataFrame:
    """Find each market's five approximate nearest neighbours by rent burden history."""
    return similarity.find_peer_markets(load_mart(spark, data_dir, RENT_BURDEN), years)


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into five segments by burden, supply, rent/labor growth and unemployment."""
    marts = load_marts(spark, data_dir)
    return similarity.market_segments(marts[AFFORDABILITY_INDEX], marts[SUPPLY_DEMAND])


def index_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the four index components as a check on their manually chosen weights."""
    return similarity.principal_components(
        load_mart(spark, data_dir, AFFORDABILITY_INDEX)
    )
