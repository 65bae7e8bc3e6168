"""Staging views that cast and rename raw table columns. The views are never materialized."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from marketpanel.operators.reshape import expand_annual
from marketpanel.schemas import DATE, RAW_TABLES
from marketpanel.storage.warehouse import TableReader

_COLUMN_TYPES = {
    DATE: "date",
    "value": "double",
    "survey_year": "int",
    "is_seasonally_adjusted": "boolean",
}


def _stage(raw: DataFrame, **aliases: str) -> DataFrame:
    def build_expr(column: str) -> str:
        expr = (
            f"CAST(`{column}` AS {_COLUMN_TYPES[column]})"
            if column in _COLUMN_TYPES
            else f"`{column}`"
        )
        return f"{expr} AS `{aliases.get(column, column)}`"

    return raw.selectExpr(
        *(build_expr(column) for column in raw.columns if column != "source")
    )


def stage_cpi(raw: DataFrame) -> DataFrame:
    """Stage the national rent price index."""
    return _stage(raw, value="cpi_index")


def stage_permits(raw: DataFrame) -> DataFrame:
    """Stage monthly counts of permitted homes, regardless of the feed's ``unit`` label."""
    return _stage(raw, value="permit_count")


def stage_labor(raw: DataFrame) -> DataFrame:
    """Stage county labor metrics. The raw ``unit`` column actually holds the metric name."""
    return _stage(raw, unit="metric_name", value="metric_value")


def stage_survey(raw: DataFrame) -> DataFrame:
    """Stage survey data, expanding each annual estimate to twelve monthly rows."""
    return expand_annual(_stage(raw, variable_name="metric_name", value="metric_value"))


def stage_rent(raw: DataFrame) -> DataFrame:
    """Stage asking rents by ZIP, preserving the source dates."""
    return _stage(raw, region_name="zip_code", value="asking_rent_usd")


def stage_sales(raw: DataFrame) -> DataFrame:
    """Stage metro home-sales metrics."""
    return _stage(raw, value="metric_value")


STAGES = {
    "cpi": stage_cpi,
    "permits": stage_permits,
    "labor": stage_labor,
    "survey": stage_survey,
    "rent": stage_rent,
    "sales": stage_sales,
}


def stage_feeds(
    reader: TableReader, feeds: Iterable[str] = tuple(STAGES)
) -> dict[str, DataFrame]:
    """Return the staging views for ``feeds``, keyed by feed name."""
    return {feed: STAGES[feed](reader.read(RAW_TABLES[feed])) for feed in feeds}


def view_name(feed: str) -> str:
    """Return the feed's staging view name, as used in SQL and the quality report."""
    return f"stg_{feed}"


def publish_views(views: Mapping[str, DataFrame]) -> None:
    """Register each staging DataFrame as a temp view named ``stg_<feed>``."""
    for feed, view in views.items():
        view.createOrReplaceTempView(view_name(feed))
