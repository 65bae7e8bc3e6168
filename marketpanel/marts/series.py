"""Time series views of the raw tables, for analysis at a finer grain than the market."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.dates import period_start
from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.skew import partition_by_rows
from marketpanel.operators.upsert import keep_last
from marketpanel.schemas import DATE, RAW_TABLES, ZIP_SERIES
from marketpanel.settings import STORED_CALENDAR, Calendar
from marketpanel.storage.warehouse import TableReader

SERIES_KEYS = ("table_name", "market_id", "code", "metric_name")
MONTHLY_FEEDS = ("permits", "rent", "labor", "sales")

# SQL expressions for each feed's series identifier within a market and its metric name.
_CODE_AND_METRIC = {
    "permits": ("series_id", "'permit_count'"),
    "rent": ("region_id", "'asking_rent_usd'"),
    "labor": ("series_id", "unit"),
    "sales": ("region_id", "metric_name"),
    "survey": ("geography", "variable_code"),
}


def union_series(
    reader: TableReader, feeds: Iterable[str] = MONTHLY_FEEDS
) -> DataFrame:
    """Union the feeds' raw tables into ``(*SERIES_KEYS, date, value)`` rows."""

    def read_series(feed: str) -> DataFrame:
        table, (code, metric) = RAW_TABLES[feed], _CODE_AND_METRIC[feed]
        key_exprs = (f"'{table.name}'", "market_id", code, metric)
        return (
            reader.read(table)
            .selectExpr(*key_exprs, DATE, "value")
            .toDF(*SERIES_KEYS, DATE, "value")
        )

    return union_by_name(read_series(feed) for feed in feeds)


def zip_rents(raw_rent: DataFrame) -> DataFrame:
    """Return the maximum positive ``rent`` per ZIP series and month, dated at the month start.

    Nearly every month has a single row, so map-side aggregation would save nothing. Partitioning
    by series instead lets downstream per-series operations run without another shuffle, and
    spreads a large market over as many tasks as it has ZIPs. Rows are counted first so that the
    partition count, rather than partition size, grows with the input. Deduplication uses the sort
    that per-series windows already need, so each task buffers its rows only once.
    """
    valid_df = raw_rent.filter("value > 0").select(
        *ZIP_SERIES, period_start().alias(DATE), "value"
    )
    by_series = partition_by_rows(valid_df, ZIP_SERIES, raw_rent.count())
    return keep_last(
        by_series.withColumnRenamed("value", "rent"), [*ZIP_SERIES, DATE], ["rent"]
    )


def rent_months(raw_rent: DataFrame) -> DataFrame:
    """Select each row's market and month, as a shuffle-free size proxy for :func:`zip_rents`."""
    return raw_rent.select("market_id", period_start().alias(DATE))


def build_rent_calendar(raw_rent: DataFrame) -> Calendar:
    """Build a calendar spanning the first through the last month in :func:`zip_rents`."""
    min_date, max_date = (
        raw_rent.filter("value > 0").agg(F.min(DATE), F.max(DATE)).first()
    )
    return Calendar(max_date, min_date).uncut if min_date else STORED_CALENDAR
