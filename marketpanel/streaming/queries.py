"""Backfill the streaming jobs from the archived payloads and updates in a data directory.

Each function replays the full archive through a job and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from marketpanel.schemas import API_PAYLOADS, RENT_FILES, RENT_UPDATES, SALES_FILES
from marketpanel.settings import REFRESH_CALENDAR, Calendar
from marketpanel.storage.warehouse import Warehouse
from marketpanel.streaming import monitors, rent
from marketpanel.streaming.replay import replay


def stream_rent_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rent table after upserting late, duplicate and revised observations."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(warehouse, [RENT_UPDATES], rent.follow_rent_updates)
    return rent.read_rents_with_update_id(warehouse)


def stream_market_rent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the median rent and ZIP count for each market and month updated by the stream."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(warehouse, [RENT_UPDATES], rent.follow_market_rent)
    return warehouse.read(rent.MARKET_RENT, missing_ok=True)


def stream_burden_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each incoming rent above 30% of income where the stored rent was not."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(warehouse, [RENT_UPDATES], monitors.follow_burden_alerts)
    return warehouse.read(monitors.BURDEN_ALERTS, missing_ok=True)


def stream_revision_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rent observations whose values differ by more than 5% across loads."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(warehouse, [RENT_UPDATES], monitors.follow_disputed_rents)
    return warehouse.read(monitors.DISPUTED_RENTS, missing_ok=True)


def stream_load_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly row, load, market and null counts for the deduplicated rent feed."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(warehouse, [RENT_UPDATES], monitors.follow_load_activity)
    return monitors.aggregate_hourly_activity(warehouse)
