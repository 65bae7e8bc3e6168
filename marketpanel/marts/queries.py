"""Build the staging views and individual marts from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketpanel import schemas
from marketpanel.marts import monthly
from marketpanel.marts.access import derive_mart, load_mart, load_marts
from marketpanel.marts.staging import publish_views, stage_feeds, view_name
from marketpanel.operators import latest
from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.skew import fits_task
from marketpanel.schemas import DATE, Table
from marketpanel.session import run_concurrently
from marketpanel.settings import STORED_CALENDAR, Calendar
from marketpanel.storage.json_export import export_json, numbered_records
from marketpanel.storage.warehouse import TableReader, Warehouse

# SQL expressions that map each view's columns to the common schema returned by publish_staging.
_COMMON_SCHEMA_EXPRS = {
    "cpi": (
        "series_id AS code",
        "'cpi_index' AS metric_name",
        "cpi_index AS metric_value",
    ),
    "permits": (
        "market_id",
        "series_id AS code",
        "'permit_count' AS metric_name",
        "permit_count AS metric_value",
    ),
    "labor": ("market_id", "series_id AS code", "metric_name", "metric_value"),
    "survey": (
        "market_id",
        "geography AS code",
        "metric_name",
        "metric_value",
        "is_forward_filled",
    ),
    "rent": (
        "market_id",
        "region_id AS code",
        "zip_code",
        "'asking_rent_usd' AS metric_name",
        "asking_rent_usd AS metric_value",
    ),
    "sales": ("market_id", "region_id AS code", "metric_name", "metric_value"),
}


def publish_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six staging temp views and return their union in a common schema."""
    publish_views(stage_feeds(TableReader(spark, data_dir)))
    views = (
        spark.table(view_name(feed))
        .selectExpr(*select_exprs, DATE, "loaded_at")
        .withColumn("view_name", lit(view_name(feed)))
        for feed, select_exprs in _COMMON_SCHEMA_EXPRS.items()
    )
    return union_by_name(views).select(
        "view_name",
        "market_id",
        "code",
        "zip_code",
        "metric_name",
        DATE,
        "metric_value",
        "is_forward_filled",
        "loaded_at",
    )


def _load_staging_view(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return stage_feeds(TableReader(spark, data_dir), [feed])[feed]


def stage_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPI staging view, with ``value`` renamed to ``cpi_index``."""
    return _load_staging_view(spark, data_dir, "cpi")


def stage_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permits staging view, with ``value`` renamed to ``permit_count``."""
    return _load_staging_view(spark, data_dir, "permits")


def stage_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labor staging view, with ``metric_name`` and ``metric_value`` columns."""
    return _load_staging_view(spark, data_dir, "labor")


def stage_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county survey staging view, with each annual row expanded to twelve months."""
    return _load_staging_view(spark, data_dir, "survey")


def stage_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rent staging view, with ``zip_code`` and ``asking_rent_usd`` columns."""
    return _load_staging_view(spark, data_dir, "rent")


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home-sales staging view, with ``value`` renamed to ``metric_value``."""
    return _load_staging_view(spark, data_dir, "sales")


def pivot_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each market's labor metrics into columns for all stored dates."""
    return monthly.pivot_labor(_load_staging_view(spark, data_dir, "labor"))


def pivot_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each market's county estimates into columns for all months of the stored years."""
    return monthly.pivot_survey(_load_staging_view(spark, data_dir, "survey"))


def pivot_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each market's home-sales metrics into columns for all stored dates."""
    return monthly.pivot_sales(_load_staging_view(spark, data_dir, "sales"))


def monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's exact median rent and ZIP count for all stored months."""
    return monthly.monthly_median(_load_staging_view(spark, data_dir, "rent"))


def _build_mart(warehouse: Warehouse, mart: Table, calendar: Calendar) -> DataFrame:
    return warehouse.replace(mart, derive_mart(warehouse, mart, calendar))


def monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = STORED_CALENDAR,
) -> DataFrame:
    """Write the base mart: all six feeds aligned to a monthly calendar for every market."""
    return _build_mart(
        Warehouse(spark, data_dir, output_dir), schemas.MONTHLY_METRICS, calendar
    )


def rent_burden(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = STORED_CALENDAR,
) -> DataFrame:
    """Write the rent burden mart: annual asking rent as a share of income, flagged above 30%."""
    return _build_mart(
        Warehouse(spark, data_dir, output_dir), schemas.RENT_BURDEN, calendar
    )


def supply_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = STORED_CALENDAR,
) -> DataFrame:
    """Write the supply and demand mart: short-term growth of rent, labor force and permits."""
    return _build_mart(
        Warehouse(spark, data_dir, output_dir), schemas.SUPPLY_DEMAND, calendar
    )


def affordability_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = STORED_CALENDAR,
) -> DataFrame:
    """Write the affordability mart: a 0 to 100 score per market and month; higher is worse."""
    return _build_mart(
        Warehouse(spark, data_dir, output_dir), schemas.AFFORDABILITY_INDEX, calendar
    )


def ordered_series(
    spark: SparkSession, data_dir: str, mart: Table = schemas.MONTHLY_METRICS
) -> DataFrame:
    """Return a full mart for serving, sorted by market and date."""
    return latest.sort_series(load_mart(spark, data_dir, mart), schemas.MARKET)


def export_marts_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gzipped: bool | None = None,
) -> DataFrame:
    """Export each mart as JSON Lines to a new version of ``<mart>_json`` and read it back.

    JSON repeats the field names in every record, so the files are gzipped by default when the base
    mart exceeds ``spark.marketpanel.taskRows`` rows. Set ``gzipped`` to override this.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    marts = load_marts(spark, data_dir, whole=True)
    if gzipped is None:
        base_df = marts[schemas.MONTHLY_METRICS]
        gzipped = not fits_task(base_df, base_df.count())

    def export_mart(mart: Table) -> DataFrame:
        lines = export_json(
            marts[mart], mart, warehouse.next_version(f"{mart.name}_json"), gzipped
        )
        return numbered_records(lines, gzipped).withColumn("mart", lit(mart.name))

    records = union_by_name(run_concurrently(spark, export_mart, marts))
    return records.select("mart", "market_id", DATE, "position", "record")
