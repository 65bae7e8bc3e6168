"""Feed ingestion: read landed deliveries, store receipts and rejects, and map rows to markets."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_distinct, current_timestamp, lit

from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    apply_per_group,
)
from marketpanel.operators.upsert import keep_last, deduplicate_by_series
from marketpanel.schemas import MARKET_CODES, MARKET_MONTH, MARKETS, Table
from marketpanel.sources.crosswalk import Listings, assign_market, market_listings
from marketpanel.sources.decoding import (
    DecodeResult,
    UndecodableFeed,
    validate_deliveries,
)
from marketpanel.sources.deliveries import as_deliveries
from marketpanel.sources.feeds import Feed
from marketpanel.storage.files import exists
from marketpanel.storage.scratch import materialize
from marketpanel.storage.warehouse import TableReader, Warehouse

DOWNLOADS = "downloads"
NATIONAL = "National"


def find_download_folders(
    spark: SparkSession, roots: Iterable[str], feed: Feed
) -> list[str]:
    """Return the ``<root>/downloads/<feed>`` folders that exist."""
    folders = dict.fromkeys(f"{root}/{DOWNLOADS}/{feed.name}" for root in roots)
    return [folder for folder in folders if exists(spark, folder)]


def read_landed_deliveries(reader: TableReader, feed: Feed) -> DataFrame:
    """Read the feed's deliveries from its landing table and any ``downloads/<feed>/`` folders."""
    folders = find_download_folders(reader.spark, reader.folders, feed)
    delivery_dfs = [feed.read_files(reader.spark, path) for path in folders]
    if reader.exists(feed.landing):
        delivery_dfs.append(as_deliveries(reader.read(feed.landing), feed.name))
    if not delivery_dfs:
        raise UndecodableFeed(
            f"no table {feed.landing.name} and no folder {DOWNLOADS}/{feed.name}"
        )
    return union_by_name(delivery_dfs)


def _upsert_delivery_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    """Upsert one row per delivery, keeping the latest result if a delivery is reprocessed."""
    return warehouse.amend(
        table, rows.withColumn("noted_at", current_timestamp()), ["noted_at"]
    )


def write_receipts(
    warehouse: Warehouse, feed: Feed, records: DataFrame
) -> DecodeResult:
    """Validate each delivery in the decoded ``records`` and write its receipt."""
    return validate_deliveries(
        feed.name, records, partial(_upsert_delivery_rows, warehouse, feed.receipts)
    )


def quarantine(
    warehouse: Warehouse, feed: Feed, deliveries: DataFrame, decoded: DecodeResult
) -> DataFrame:
    """Write rejected deliveries and their raw payloads to the quarantine table and return them."""
    reasons = decoded.receipts.filter("reason IS NOT NULL").select(
        "landed_id", "stage", "reason"
    )
    rejected = deliveries.join(
        broadcast_if_small(reasons, decoded.rejected), "landed_id"
    )
    return _upsert_delivery_rows(warehouse, feed.quarantine, rejected)


def _read_listings(reader: TableReader, feed: Feed) -> Listings | None:
    if feed.code is None:
        return None
    return market_listings(reader.read(MARKET_CODES), reader.read(MARKETS), feed.name)


def _shuffles_by_code(feed: Feed, listings: Listings | None) -> bool:
    """Return whether the join needs a shuffle because the listings are too large to broadcast."""
    if listings is None or feed.assign is not assign_market:
        return False
    return not fits_broadcast(listings.rows, listings.at_most)


def _assign_and_label_markets(
    feed: Feed, listings: Listings | None, observations: DataFrame
) -> DataFrame:
    if listings is None:
        assigned, label = observations, lit(NATIONAL)
    else:
        assigned = feed.assign(observations, listings, feed.code)
        label = col("market_name")
    return (
        assigned
        if "geography" in feed.table.keys
        else assigned.withColumn("geography", label)
    )


def map_to_markets(
    reader: TableReader, feed: Feed, observations: DataFrame
) -> DataFrame:
    """Map observations to markets and set their ``geography`` label for the feed's raw table.

    ``geography`` is left unchanged if it is part of the table's key.
    """
    listings = _read_listings(reader, feed)
    if _shuffles_by_code(feed, listings):
        return apply_per_group(
            observations,
            [feed.code],
            partial(_assign_and_label_markets, feed, listings),
        )
    return _assign_and_label_markets(feed, listings, observations)


def _deduplicate_by_code(
    feed: Feed, listings: Listings, observations: DataFrame
) -> DataFrame:
    """Keep the latest row per code and key. The market join reuses the same shuffle and sort."""
    keys = [
        feed.code,
        *(key for key in feed.table.keys if key not in ("market_id", feed.code)),
    ]
    unique_listings = listings._replace(
        rows=listings.rows.dropDuplicates(["market_id", "code"])
    )

    def deduplicate_and_assign(rows: DataFrame) -> DataFrame:
        return _assign_and_label_markets(
            feed, unique_listings, keep_last(rows, keys, feed.order)
        )

    return apply_per_group(observations, [feed.code], deduplicate_and_assign)


def get_latest_market_rows(
    reader: TableReader, feed: Feed, decoded: DecodeResult
) -> DataFrame:
    """Return the latest row per raw table key, with markets mapped as in :func:`map_to_markets`."""
    keys = feed.table.keys
    rows = decoded.observations
    listings = _read_listings(reader, feed)
    if not _shuffles_by_code(feed, listings):
        return deduplicate_by_series(
            _assign_and_label_markets(feed, listings, rows),
            keys,
            feed.order,
            decoded.wanted,
        )
    if feed.code in keys:
        return _deduplicate_by_code(feed, listings, rows)

    def deduplicate_across_codes(df: DataFrame) -> DataFrame:
        return deduplicate_by_series(
            _deduplicate_by_code(feed, listings, df), keys, feed.order, df
        )

    # Only a series delivered under multiple codes can still have duplicates within a market.
    series_keys = [key for key in keys if key not in MARKET_MONTH]
    code_counts = rows.groupBy(*series_keys).agg(
        count_distinct(feed.code).alias("codes")
    )
    multi_code_series = materialize(code_counts.filter("codes > 1"))
    if not (count := multi_code_series.count()):
        return _deduplicate_by_code(feed, listings, rows)
    if not series_keys or not fits_broadcast(multi_code_series, count):
        return deduplicate_across_codes(rows)
    single_code_rows, multi_code_rows = (
        rows.join(broadcast(multi_code_series), series_keys, how)
        for how in ("anti", "semi")
    )
    return union_by_name(
        [
            _deduplicate_by_code(feed, listings, single_code_rows),
            deduplicate_across_codes(multi_code_rows),
        ]
    )
