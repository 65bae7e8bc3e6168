"""Replay pending rent updates on top of the stored table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    unix_date,
    unix_seconds,
    when,
)

from marketpanel.functions.dates import period_start
from marketpanel.operators.filters import filter_all_not_null
from marketpanel.operators.ranks import aggregate_split, median
from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.sequences import Sequencer, apply_with_sequencer
from marketpanel.operators.skew import split_hot_keys
from marketpanel.operators.upsert import keep_last
from marketpanel.schemas import DATE, RAW_RENT, UPDATE_ORDER

KEY = list(RAW_RENT.keys)

# The stored row sorts before all updates, regardless of its load time.
_VERSION_ORDER = ("is_update", *UPDATE_ORDER)
_MONTH = ("market_id", "month")
_SECONDS_PER_DAY = 86_400


def deduplicate_per_load(updates: DataFrame) -> DataFrame:
    """Keep the last row per load and key, with the original row count in ``copies``."""
    latest = updates.groupBy("load_id", *KEY).agg(
        F.max("update_id").alias("update_id"),
        max_by("value", "update_id").alias("value"),
        max_by("loaded_at", "update_id").alias("loaded_at"),
        count("*").alias("copies"),
    )
    return latest.select("update_id", "load_id", *KEY, "value", "loaded_at", "copies")


def _union_with_stored(
    stored: DataFrame, updates: DataFrame, versions: DataFrame
) -> DataFrame:
    """Union ``versions`` with the stored rows whose keys appear in ``updates``."""
    updated_keys = updates.select(KEY).distinct()
    matched = stored.select(*KEY, "value", "loaded_at").join(
        updated_keys, KEY, "left_semi"
    )
    return union_by_name([versions, matched]).withColumn(
        "is_update", isnotnull("update_id")
    )


def build_version_history(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each updated observation's values and validity intervals."""

    def build_validity_intervals(
        versions: DataFrame, sequencer: Sequencer
    ) -> DataFrame:
        with_previous = sequencer(versions, {"previous": ("value", -1)})
        changes = with_previous.filter("sequence = 1 OR NOT value <=> previous")
        return sequencer(changes, {"valid_to": ("loaded_at", 1)}).select(
            *KEY,
            col("sequence").cast("int").alias("version"),
            "value",
            col("loaded_at").alias("valid_from"),
            "valid_to",
        )

    valid_updates = filter_all_not_null(updates, KEY)
    versions = _union_with_stored(
        stored,
        valid_updates,
        valid_updates.select(*KEY, "value", *UPDATE_ORDER).distinct(),
    )
    return apply_with_sequencer(
        versions, KEY, _VERSION_ORDER, build_validity_intervals, valid_updates
    )


def summarize_load_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the inserted, changed and unchanged observations in each load.

    Also reports the oldest changed observation date and the largest absolute change.
    """

    def add_previous_value(versions: DataFrame, sequencer: Sequencer) -> DataFrame:
        return sequencer(versions, {"previous": ("value", -1)}).filter("is_update")

    valid_updates = filter_all_not_null(updates, KEY)
    versions = _union_with_stored(
        stored, valid_updates, deduplicate_per_load(valid_updates).drop("copies")
    )
    with_previous = apply_with_sequencer(
        versions, KEY, _VERSION_ORDER, add_previous_value, valid_updates
    )
    key_exists = col("sequence") > 1
    is_unchanged = col("value").eqNullSafe(col("previous"))
    return with_previous.groupBy("load_id").agg(
        count_if(~key_exists).alias("inserted"),
        count_if(key_exists & ~is_unchanged).alias("changed"),
        count_if(key_exists & is_unchanged).alias("unchanged"),
        F.min(when(key_exists & ~is_unchanged, col(DATE))).alias("oldest_changed"),
        F.max(when(~is_unchanged, F.abs(col("value") - col("previous")))).alias(
            "max_abs_change"
        ),
    )


def _versions_as_of_days(
    versions: DataFrame, snapshot_dates: Column, has_updates: Column
) -> DataFrame:
    """Explode each non-null value into one row per snapshot date on which it was valid.

    In months without updates, each value is emitted once, with a null snapshot date.
    """
    version_window = Window.partitionBy(*_MONTH, "region_id", DATE).orderBy(
        "known_from"
    )
    intervals = versions.withColumns(
        {"known_until": lead("known_from").over(version_window), "touched": has_updates}
    )
    start = col("known_from")
    end = col("known_until")
    valid_dates = F.filter(
        snapshot_dates, lambda day: ~((day < start) | (day >= end)).eqNullSafe(True)
    )
    output_dates = when(col("touched"), valid_dates).otherwise(
        array(lit(None).cast("date"))
    )
    non_null = intervals.filter("value IS NOT NULL")
    return non_null.select(*_MONTH, explode(output_dates).alias("known_on"), "value")


def rent_as_known(
    stored: DataFrame, updates: DataFrame, known_on: Sequence[date]
) -> DataFrame:
    """Compute each market's monthly median rent as of the start (UTC) of each given date.

    The stored rents are shuffled once, by market and month; updates are resolved and medians
    computed within those partitions. A month without updates has the same median in every
    snapshot, so its rows are ranked once, under a null snapshot date. Hot market-month keys are
    resolved per observation instead, to avoid skew.
    """
    snapshot_dates = lit(sorted(set(known_on))).cast("array<date>")
    load_epoch_day = floor(unix_seconds("loaded_at") / _SECONDS_PER_DAY)
    first_snapshot = get(
        F.filter(snapshot_dates, lambda day: unix_date(day) > load_epoch_day), 0
    )
    visible_updates = filter_all_not_null(
        updates.withColumn("known_from", first_snapshot), [*KEY, "known_from"]
    )
    month = period_start().alias("month")
    versions = union_by_name(
        [stored, keep_last(visible_updates, [*KEY, "known_from"], UPDATE_ORDER)]
    )
    regular_rows, hot_rows = split_hot_keys(
        versions.select(*KEY, month, "known_from", "value"),
        union_by_name([stored, visible_updates]).select("market_id", month),
    )
    if regular_rows is not None:
        has_updates = count("known_from").over(Window.partitionBy(*_MONTH)) > 0
        regular_rows = _versions_as_of_days(
            regular_rows.repartition(*_MONTH), snapshot_dates, has_updates
        )
    if hot_rows is not None:
        hot_rows = _versions_as_of_days(hot_rows, snapshot_dates, lit(True))
    medians = aggregate_split(
        regular_rows,
        hot_rows,
        [*_MONTH, "known_on"],
        "value",
        ranked=[median("value").alias("median_rent")],
        plain=[count("*").alias("value_count")],
    ).withColumnRenamed("month", DATE)
    output_dates = when(isnull("known_on"), snapshot_dates).otherwise(array("known_on"))
    return medians.select(
        explode(output_dates).alias("known_on"),
        "market_id",
        DATE,
        "median_rent",
        "value_count",
    )
