"""Incrementally maintain the rent table and its market medians from a stream of updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, size, when

from marketpanel.functions.dates import period_start
from marketpanel.marts.monthly import monthly_median
from marketpanel.marts.staging import stage_rent
from marketpanel.operators.filters import join_pruning_filter, in_batch_months
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.upsert import REVISION
from marketpanel.schemas import (
    DATE,
    MARKET_MONTH,
    RAW_RENT,
    RENT,
    RENT_UPDATES,
    UPDATE_ORDER,
    Table,
)
from marketpanel.storage.loading import set_aside_null_keys
from marketpanel.storage.scratch import materialize
from marketpanel.storage.warehouse import TableReader, Warehouse
from marketpanel.streaming.runner import (
    run_foreach_batch,
    read_landing_stream,
    store_batch,
)

MARKET_RENT = Table(
    "market_rent",
    {
        "market_id": "bigint",
        DATE: "date",
        "median_rent": "double",
        "zip_count": "bigint",
    },
    MARKET_MONTH,
)


def upsert_rent_updates(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert a batch into ``raw_rent``. The cost scales with batch size, not table size."""
    valid_df = set_aside_null_keys(warehouse, RAW_RENT, updates_df)
    return warehouse.amend(RAW_RENT, valid_df, UPDATE_ORDER)


def follow_rent_updates(warehouse: Warehouse, landing_dir: str) -> None:
    """Apply new updates to ``raw_rent``. A late-arriving update never overwrites a newer one."""
    updates_df = read_landing_stream(warehouse.spark, landing_dir, RENT_UPDATES)
    run_foreach_batch(
        updates_df,
        warehouse,
        "rent_upsert",
        lambda batch_df, _: upsert_rent_updates(warehouse, batch_df),
    )


def read_rents_with_update_id(reader: TableReader) -> DataFrame:
    """Read the current rents, each with the ID of the update that wrote it, if any."""
    update_id = get(REVISION, UPDATE_ORDER.index("update_id"))
    update_id_or_null = when(size(REVISION) == len(UPDATE_ORDER), update_id).alias(
        "update_id"
    )
    rents_df = reader.read_with_revisions(RAW_RENT)
    return rents_df.select(
        *RAW_RENT.keys, "region_name", "value", "loaded_at", update_id_or_null
    )


def read_rents_for_updates(reader: TableReader, updates_df: DataFrame) -> DataFrame:
    """Read the current rents, pruning the scan to the markets and months in ``updates_df``."""
    return reader.read(RAW_RENT).filter(
        join_pruning_filter(updates_df) & in_batch_months(updates_df)
    )


def follow_market_rent(warehouse: Warehouse, landing_dir: str) -> None:
    """Like :func:`follow_rent_updates`, but also refresh ``market_rent`` for each affected month.

    A revision can retract any value, so each affected month's median is recomputed from its rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = upsert_rent_updates(warehouse, batch_df)
        affected_months_df = upserted_df.select(
            "market_id", period_start().alias(DATE)
        ).distinct()
        rents_df = stage_rent(read_rents_for_updates(warehouse, upserted_df)).select(
            "market_id", period_start().alias(DATE), "zip_code", "asking_rent_usd"
        )
        affected_rents_df = join_lookup(rents_df, affected_months_df, MARKET_MONTH)
        medians_df = monthly_median(materialize(affected_rents_df)).withColumnRenamed(
            RENT, "median_rent"
        )
        store_batch(warehouse, MARKET_RENT, medians_df, batch_id)

    updates_df = read_landing_stream(warehouse.spark, landing_dir, RENT_UPDATES)
    run_foreach_batch(updates_df, warehouse, MARKET_RENT.name, process_batch)
