"""Entry points for running data quality checks and audits on a data directory."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketpanel.marts.access import load_marts
from marketpanel.marts.series import union_series
from marketpanel.marts.staging import stage_feeds
from marketpanel.operators.reshape import union_by_name
from marketpanel.quality import coverage, crosswalk, loads, observations
from marketpanel.quality.checks import require_columns
from marketpanel.quality.freshness import check_freshness
from marketpanel.schemas import (
    AFFORDABILITY_INDEX,
    MARKET_CODES,
    MARKETS,
    MONTHLY_METRICS,
    RAW_RENT,
    RAW_TABLES,
    RENT_UPDATES,
)
from marketpanel.session import run_concurrently
from marketpanel.settings import FRESHNESS_CHECK_TIME
from marketpanel.sources.feeds import FEEDS
from marketpanel.sources.intake import read_landed_deliveries
from marketpanel.storage.warehouse import TableReader, Warehouse, scan_table


def _read_raw_tables(
    reader: TableReader, feeds: Iterable[str] = tuple(RAW_TABLES)
) -> dict[str, DataFrame]:
    return {feed: reader.read(RAW_TABLES[feed]) for feed in feeds}


def source_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = FRESHNESS_CHECK_TIME
) -> DataFrame:
    """Check the freshness of all six raw tables for each market."""
    reader = TableReader(spark, data_dir)
    raw_tables = {table.name: reader.read(table) for table in RAW_TABLES.values()}
    return check_freshness(raw_tables, reader.read(MARKETS), checked_at)


def validate_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate pending rent loads and quarantine rejected ones in ``rent_updates_held``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    require_columns(warehouse.stored_columns(RENT_UPDATES), RENT_UPDATES.columns)
    updates = warehouse.read(RENT_UPDATES)
    results = warehouse.replace(loads.LOAD_VERDICTS, loads.validate_loads(updates))
    _, quarantined = loads.split_by_verdict(updates, results)
    warehouse.replace(loads.HELD_UPDATES, quarantined)
    return results


def empty_market_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each market's codes match any line in the landed rent and sales files."""
    reader = TableReader(spark, data_dir)
    codes = reader.read(MARKET_CODES)
    markets = reader.read(MARKETS)

    def check_feed(name: str) -> DataFrame:
        feed = FEEDS[name]
        return crosswalk.matched_lines(
            feed, read_landed_deliveries(reader, feed), codes, markets
        )

    return union_by_name(run_concurrently(spark, check_feed, crosswalk.FILE_FEEDS))


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the crosswalk for codes without data, unlisted codes and codes shared by markets."""
    reader = TableReader(spark, data_dir)
    raw_tables = _read_raw_tables(reader, crosswalk.EXACT_CODE_FEEDS)
    return crosswalk.crosswalk_audit(reader.read(MARKET_CODES), raw_tables)


def crosswalk_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for crosswalk codes that mismatch only in case, padding or leading zeros."""
    return crosswalk.suggest_codes(crosswalk_audit(spark, data_dir))


def repeated_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market metrics reported by multiple series, counties or regions for the same date."""
    feeds = ("permits", "labor", "survey", "sales")
    return observations.find_grain_duplicates(
        union_series(TableReader(spark, data_dir), feeds)
    )


def failing_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows that fail assertions or are not aligned to the monthly calendar."""
    return observations.failing_observations(
        _read_raw_tables(TableReader(spark, data_dir))
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each monthly series. Gaps lengthen the period of row-based growth rates."""
    return observations.series_gaps(union_series(TableReader(spark, data_dir)))


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row and the latest non-null value of each monthly series."""
    return observations.latest_observations(union_series(TableReader(spark, data_dir)))


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local outliers in ZIP rent series, such as misplaced decimal points and zeros."""
    return observations.rent_outliers(scan_table(spark, data_dir, RAW_RENT))


def rent_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a diagnosis and a corrected value for each rent outlier."""
    return observations.rent_corrections(rent_outliers(spark, data_dir))


def distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of a market's ZIPs contribute to each monthly median."""
    return coverage.distinct_coverage(scan_table(spark, data_dir, RAW_RENT))


def index_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each market has an affordability index and, if not, which input it lacks."""
    marts = load_marts(spark, data_dir)
    return coverage.index_readiness(marts[MONTHLY_METRICS], marts[AFFORDABILITY_INDEX])
