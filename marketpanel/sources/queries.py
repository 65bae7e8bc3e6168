"""Jobs that decode the landed payloads in a data folder.

Each job also writes ``receipts_<feed>``, which records the observation count or rejection reason
for every delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketpanel.operators.reshape import union_by_name
from marketpanel.schemas import DATE, SURVEY_REQUESTS
from marketpanel.session import run_concurrently
from marketpanel.sources.decoding import run_decoder
from marketpanel.sources.feeds import FEEDS, Feed
from marketpanel.sources.intake import (
    write_receipts,
    read_landed_deliveries,
    quarantine,
)
from marketpanel.sources.refetch import REFETCH_QUEUE, find_requests_to_refetch
from marketpanel.storage.warehouse import Warehouse

_COMMON_COLUMNS = (
    DATE,
    "value",
    "source",
    "unit",
    "is_seasonally_adjusted",
    "loaded_at",
)


def _decode_observations(
    warehouse: Warehouse, feed_names: Sequence[str], *feed_columns: str
) -> DataFrame:
    def decode(feed: Feed) -> DataFrame:
        decoded = write_receipts(
            warehouse, feed, feed.decode(read_landed_deliveries(warehouse, feed))
        )
        landed_id = col("landed_id").alias(feed.landing.keys[0])
        return decoded.observations.select(
            landed_id, "position", *feed_columns, *_COMMON_COLUMNS
        )

    return union_by_name(
        run_concurrently(warehouse.spark, decode, (FEEDS[name] for name in feed_names))
    )


def decode_series_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the CPI and building-permit responses into observations."""
    return _decode_observations(
        Warehouse(spark, data_dir, output_dir), ["cpi", "permits"], "series_id"
    )


def decode_labor_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the labor responses into monthly observations; ``unit`` holds the metric name."""
    return _decode_observations(
        Warehouse(spark, data_dir, output_dir), ["labor"], "series_id"
    )


def decode_survey_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the annual survey matrices into one observation per county, year and variable."""
    feed_columns = ("survey_year", "variable_code", "variable_name", "geography")
    return _decode_observations(
        Warehouse(spark, data_dir, output_dir), ["survey"], *feed_columns
    )


def decode_rent_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the wide-format rent files into one observation per line and month."""
    feed_columns = ("region_id", "region_name")
    return _decode_observations(
        Warehouse(spark, data_dir, output_dir), ["rent"], *feed_columns
    )


def decode_sales_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the sales files into one all-residential observation per region, month and metric."""
    feed_columns = ("region_id", "metric_name", "geography")
    return _decode_observations(
        Warehouse(spark, data_dir, output_dir), ["sales"], *feed_columns
    )


def rejected_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy undecodable deliveries to ``quarantine_<feed>`` and return one row for each.

    ``stage`` distinguishes failed downloads, which are worth retrying, from malformed content.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def quarantine_rejected(feed: Feed) -> DataFrame:
        deliveries = read_landed_deliveries(warehouse, feed)
        decoded = write_receipts(warehouse, feed, run_decoder(feed.decoder, deliveries))
        return quarantine(warehouse, feed, deliveries, decoded)

    rejected = union_by_name(
        run_concurrently(spark, quarantine_rejected, FEEDS.values())
    )
    return rejected.select("feed", "landed_id", "landed_at", "stage", "reason")


def refetch_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``refetch_queue`` with the failed requests that have no later accepted delivery."""
    warehouse = Warehouse(spark, data_dir, output_dir)

    def validate_feed(feed: Feed) -> DataFrame:
        records = run_decoder(feed.decoder, read_landed_deliveries(warehouse, feed))
        return write_receipts(warehouse, feed, records).receipts

    receipts = union_by_name(run_concurrently(spark, validate_feed, FEEDS.values()))
    queue = find_requests_to_refetch(
        receipts, warehouse.read(SURVEY_REQUESTS, missing_ok=True)
    )
    return warehouse.replace(REFETCH_QUEUE, queue)
