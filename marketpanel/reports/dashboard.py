"""Publish the tables for all five dashboard pages from a single snapshot of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.skew import repartition_if_large
from marketpanel.reports import charts
from marketpanel.schemas import (
    AFFORDABILITY_INDEX,
    DATE,
    MARKET,
    MONTHLY_METRICS,
    SUPPLY_DEMAND,
    Table,
)
from marketpanel.session import run_concurrently
from marketpanel.storage.warehouse import Warehouse

# Maps each page to its report function and source mart.
PAGES = {
    "rent_vs_cpi": (charts.rent_vs_cpi, MONTHLY_METRICS),
    "rent_trends": (charts.rent_trends, MONTHLY_METRICS),
    "supply_report": (charts.supply_report, SUPPLY_DEMAND),
    "affordability_report": (charts.affordability_report, AFFORDABILITY_INDEX),
    "labor_report": (charts.labor_report, MONTHLY_METRICS),
}


def page_table(page: str) -> Table:
    """Return the table definition for a page's chart series."""
    columns = {
        "market_id": "bigint",
        DATE: "date",
        "series": "string",
        "value": "double",
    }
    return Table(f"dashboard_{page}", columns, ("market_id", DATE, "series"))


def publish_pages(warehouse: Warehouse, years: charts.YearRange) -> DataFrame:
    """Rebuild each page's table from the stored marts and return the union, tagged by ``report``."""
    marts = {
        mart: warehouse.read(mart) for mart in {mart for _, mart in PAGES.values()}
    }
    # Only pages built from the base mart sort within markets. Keep its tasks small to avoid spills.
    monthly = marts[MONTHLY_METRICS]
    marts[MONTHLY_METRICS] = repartition_if_large(monthly, MARKET, monthly.count())

    def publish_page(page: str) -> DataFrame:
        build_report, mart = PAGES[page]
        published = warehouse.replace(
            page_table(page), build_report(marts[mart], years)
        )
        return published.select(lit(page).alias("report"), "*")

    return union_by_name(run_concurrently(warehouse.spark, publish_page, PAGES))
