"""Streaming monitors for rent updates: burden alerts, disputed values and hourly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, window

from marketpanel.marts.derived import burden_pct, is_burdened
from marketpanel.operators.filters import (
    join_pruning_filter,
    in_batch_range,
    filter_all_not_null,
)
from marketpanel.operators.joins import join_as_of, build_validity_periods
from marketpanel.schemas import (
    DATE,
    MARKET,
    MARKET_MONTH,
    RAW_RENT,
    RAW_SURVEY,
    RENT_UPDATES,
    ZIP_SERIES,
    Table,
)
from marketpanel.storage.scratch import materialize
from marketpanel.storage.warehouse import TableReader, Warehouse
from marketpanel.streaming.runner import (
    run_foreach_batch,
    upsert_streaming_aggregate,
    read_landing_stream,
    store_batch,
)
from marketpanel.vocabulary import SURVEY_INCOME

_OBSERVATION_KEY = {"market_id": "bigint", "region_id": "string", DATE: "date"}

BURDEN_ALERTS = Table(
    "burden_alerts",
    {
        "update_id": "bigint",
        **_OBSERVATION_KEY,
        "value": "double",
        "stored_rent": "double",
        "income": "double",
        "burden_pct": "double",
    },
    ("update_id",),
)
RENT_SIGHTINGS = Table(
    "rent_sightings",
    {
        **_OBSERVATION_KEY,
        "value": "double",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    },
    (*RAW_RENT.keys, "value"),
)
DISPUTED_RENTS = Table(
    "disputed_rents",
    {
        **_OBSERVATION_KEY,
        "versions": "bigint",
        "min_value": "double",
        "max_value": "double",
        "first_loaded_at": "timestamp",
        "last_loaded_at": "timestamp",
    },
    RAW_RENT.keys,
)
LOAD_ACTIVITY = Table(
    "load_activity",
    {
        "window_start": "timestamp",
        "load_id": "bigint",
        "market_id": "bigint",
        "row_count": "bigint",
        "null_keys": "bigint",
        "null_values": "bigint",
        "newest_observation": "date",
    },
    ("window_start", "load_id", "market_id"),
)


def burden_alerts(
    updates_df: DataFrame, raw_rent_df: DataFrame, raw_survey_df: DataFrame
) -> DataFrame:
    """Return the updates that exceed the rent burden threshold where the stored rent did not.

    Stored rent and income are the latest values as of the update's observation date.
    """
    incomes_df = (
        raw_survey_df.filter(
            (col("variable_name") == SURVEY_INCOME) & (col("value") > 0)
        )
        .groupBy(*MARKET_MONTH)
        .agg(F.max("value").alias("income"))
    )
    value, income = col("value"), col("income")
    valid_df = filter_all_not_null(updates_df, RAW_RENT.keys).select(
        "update_id", *RAW_RENT.keys, value
    )
    with_income_df = join_as_of(
        valid_df.distinct(), build_validity_periods(incomes_df, MARKET), MARKET
    )
    burdened_df = materialize(with_income_df.filter(is_burdened(value, income)))

    # Read the large rent table last, and only for the series that could raise an alert.
    rents_df = (
        filter_all_not_null(
            raw_rent_df.filter(join_pruning_filter(burdened_df)), ["value"]
        )
        .select(*RAW_RENT.keys, value.alias("stored_rent"))
        .join(burdened_df.select(*ZIP_SERIES).distinct(), list(ZIP_SERIES), "left_semi")
    )
    joined_df = join_as_of(
        burdened_df, build_validity_periods(rents_df, ZIP_SERIES), ZIP_SERIES
    )
    alerts_df = joined_df.filter(~is_burdened(col("stored_rent"), income))
    return BURDEN_ALERTS.conform(
        alerts_df.withColumn("burden_pct", burden_pct(value, income))
    )


def follow_burden_alerts(warehouse: Warehouse, landing_dir: str) -> None:
    """Append new alerts to ``burden_alerts``, deduplicating redelivered updates."""

    def append_new_alerts(batch_df: DataFrame, _: int) -> None:
        alerts_df = burden_alerts(
            batch_df, warehouse.read(RAW_RENT), warehouse.read(RAW_SURVEY)
        )
        existing_df = warehouse.read(BURDEN_ALERTS, missing_ok=True).filter(
            in_batch_range(batch_df, "update_id")
        )
        warehouse.amend(
            BURDEN_ALERTS, alerts_df.join(existing_df, "update_id", "left_anti")
        )

    updates_df = read_landing_stream(warehouse.spark, landing_dir, RENT_UPDATES)
    run_foreach_batch(updates_df, warehouse, BURDEN_ALERTS.name, append_new_alerts)


def follow_disputed_rents(
    warehouse: Warehouse, landing_dir: str, spread: float = 1.05
) -> None:
    """Maintain ``disputed_rents``: observations whose max value exceeds ``spread`` times the min.

    The streaming state holds one row per observation and distinct value, and duplicates are
    pre-aggregated before the shuffle. Each batch re-evaluates only the observations it affects.
    """
    keys = list(RAW_RENT.keys)
    updates_df = filter_all_not_null(
        read_landing_stream(warehouse.spark, landing_dir, RENT_UPDATES), keys
    )
    distinct_values_df = (
        updates_df.filter("value > 0")
        .groupBy(*RENT_SIGHTINGS.keys)
        .agg(
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
        )
    )

    def upsert_disputed_rents(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = store_batch(warehouse, RENT_SIGHTINGS, batch_df, batch_id)
        value_stats_df = (
            warehouse.read(RENT_SIGHTINGS)
            .filter(join_pruning_filter(upserted_df))
            .join(upserted_df.select(keys), keys, "left_semi")
            .groupBy(keys)
            .agg(
                count("*").alias("versions"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.min("first_seen").alias("first_loaded_at"),
                F.max("last_seen").alias("last_loaded_at"),
            )
        )
        disputed_df = value_stats_df.filter(
            col("max_value") > col("min_value") * spread
        )
        store_batch(warehouse, DISPUTED_RENTS, disputed_df, batch_id)

    run_foreach_batch(
        distinct_values_df, warehouse, RENT_SIGHTINGS.name, upsert_disputed_rents
    )


def follow_load_activity(warehouse: Warehouse, landing_dir: str) -> None:
    """Maintain ``load_activity``: deduplicated row and null counts by UTC hour, load and market."""
    updates_df = read_landing_stream(warehouse.spark, landing_dir, RENT_UPDATES)
    flagged_df = updates_df.select(
        "update_id",
        window("loaded_at", "1 hour")["start"].alias("window_start"),
        "load_id",
        "market_id",
        DATE,
        (isnull("region_id") | isnull(DATE)).alias("null_key"),
        isnull("value").alias("null_value"),
    )
    activity_df = (
        flagged_df.dropDuplicates(["update_id"])
        .groupBy(*LOAD_ACTIVITY.keys)
        .agg(
            count("*").alias("row_count"),
            count_if("null_key").alias("null_keys"),
            count_if("null_value").alias("null_values"),
            F.max(DATE).alias("newest_observation"),
        )
    )
    upsert_streaming_aggregate(activity_df, warehouse, LOAD_ACTIVITY)


def aggregate_hourly_activity(reader: TableReader) -> DataFrame:
    """Roll up ``load_activity`` by hour. Its finer grain keeps the distinct counts exact."""
    by_hour = reader.read(LOAD_ACTIVITY, missing_ok=True).groupBy("window_start")
    return by_hour.agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("load_id").alias("load_count"),
        count_distinct("market_id").alias("market_count"),
        F.sum("null_keys").alias("null_keys"),
        F.sum("null_values").alias("null_values"),
        F.max("newest_observation").alias("newest_observation"),
    )
