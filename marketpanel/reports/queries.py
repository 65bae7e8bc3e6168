"""Entry points for the dashboard reports, covering every market in a data directory.

``years`` is an inclusive range. It defaults to the marts' date range, through their as-of month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from marketpanel.marts.access import (
    get_mart_calendar,
    load_mart,
    load_marts,
    load_monthly,
)
from marketpanel.reports import charts, headlines
from marketpanel.reports.charts import YearRange
from marketpanel.reports.dashboard import publish_pages
from marketpanel.schemas import AFFORDABILITY_INDEX, SUPPLY_DEMAND
from marketpanel.settings import REFRESH_CALENDAR, Calendar
from marketpanel.storage.json_export import export_json
from marketpanel.storage.warehouse import TableReader, Warehouse


def _resolve_year_range(
    spark: SparkSession, data_dir: str, years: YearRange | None
) -> YearRange:
    return years or get_mart_calendar(TableReader(spark, data_dir)).years


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest metrics and as-of date from each mart."""
    return headlines.summary(load_marts(spark, data_dir))


def export_summary_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export summaries as JSON Lines to a new ``market_summary_json`` version and read it back."""
    table = headlines.SUMMARY
    export_dir = Warehouse(spark, data_dir, output_dir).next_version(
        f"{table.name}_json"
    )
    json_lines = export_json(market_summary(spark, data_dir), table, export_dir)
    market_id = from_json("record", "market_id bigint")["market_id"]
    return json_lines.select(market_id.alias("market_id"), "record")


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest rent, its YoY change, burden, index and trailing permits."""
    return headlines.overview_kpis(load_marts(spark, data_dir))


def rent_vs_cpi(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> DataFrame:
    """Return each market's rent and the national CPI, both rebased to 100."""
    monthly = load_monthly(spark, data_dir, ["cpi", "rent"])
    return charts.rent_vs_cpi(monthly, _resolve_year_range(spark, data_dir, years))


def rent_trends(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> DataFrame:
    """Return each market's rent level and year-over-year growth in rent and national CPI."""
    monthly = load_monthly(spark, data_dir, ["cpi", "rent"])
    return charts.rent_trends(monthly, _resolve_year_range(spark, data_dir, years))


def supply_report(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> DataFrame:
    """Return each market's permits, labor force and short-term growth series."""
    supply = load_mart(spark, data_dir, SUPPLY_DEMAND)
    return charts.supply_report(supply, _resolve_year_range(spark, data_dir, years))


def affordability_report(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> DataFrame:
    """Return each market's rent burden, affordability index, income growth and CPI growth."""
    affordability = load_mart(spark, data_dir, AFFORDABILITY_INDEX)
    return charts.affordability_report(
        affordability, _resolve_year_range(spark, data_dir, years)
    )


def labor_report(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> DataFrame:
    """Return each market's unemployment, labor force, and year-over-year labor and rent growth."""
    monthly = load_monthly(spark, data_dir, ["labor", "rent"])
    return charts.labor_report(monthly, _resolve_year_range(spark, data_dir, years))
