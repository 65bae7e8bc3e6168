"""Deduplication by key and batch upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    unix_date,
    unix_micros,
    when,
)

from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.skew import (
    fits_broadcast,
    repartition_if_large,
    partition_by_rows,
    split_hot_keys,
)
from marketpanel.schemas import DATE, Table

ACTION = "action"
REVISION = "revision"

_INTEGER_CONVERTERS = {
    "timestamp": unix_micros,
    "date": unix_date,
    "int": col,
    "bigint": col,
}


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows: int = 1
) -> DataFrame:
    """Return the last ``rows`` rows per key, ordered by ``order``. Null keys are treated as equal.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``rows`` rows
    per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*(desc(column) for column in order))
    ranked = df.withColumn("recency", row_number().over(window))
    return ranked.filter(col("recency") <= rows).drop("recency")


def _series_keys(keys: Sequence[str]) -> list[str]:
    return [key for key in keys if key != DATE] or list(keys)


def deduplicate_hot_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame,
    rows: int,
) -> DataFrame:
    """Deduplicate only the series too large for one task, keeping the last row per key."""
    series_keys = [key for key in _series_keys(keys) if key in sized_by.columns]
    normal_df, hot_df = split_hot_keys(df, sized_by.select(series_keys), rows)
    parts = [] if normal_df is None else [normal_df]
    return union_by_name(
        parts if hot_df is None else [*parts, keep_last(hot_df, keys, order)]
    )


def deduplicate_by_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sized_by: DataFrame
) -> DataFrame:
    """Apply :func:`keep_last` to mostly unique keys, using one sort and co-locating each series.

    ``sized_by`` is a cheaper table with a similar row count and some of the series key columns.
    """
    row_count = sized_by.count()
    partially_deduped = deduplicate_hot_series(df, keys, order, sized_by, row_count)
    return keep_last(
        partition_by_rows(partially_deduped, _series_keys(keys), row_count), keys, order
    )


def _union_keep_last(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    total_rows: int,
) -> DataFrame:
    """Union both tables and keep the last row per key by ``order``.

    ``contested`` flags keys with a stored row ordered at or before the surviving row.

    This shuffles by series (the key without its date), whereas a join would shuffle by the full
    key. Each series therefore stays co-located and in date order, which keeps the stored table
    small and lets later aggregations combine most of their rows map-side.
    """
    sort_key = col(DATE if DATE in keys else keys[-1])
    window = Window.partitionBy(*_series_keys(keys)).orderBy(sort_key, *order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_stored = F.max(when(isnull("incoming"), sort_key)).over(running_window)
    unioned = union_by_name([stored, batch.withColumn("incoming", lit(True))])
    flagged = partition_by_rows(unioned, _series_keys(keys), total_rows).withColumns(
        {
            "contested": last_stored.eqNullSafe(sort_key),
            "beaten": lead(sort_key).over(window).eqNullSafe(sort_key),
        }
    )
    return flagged.filter("NOT beaten").drop("beaten")


def _merge_large(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows: int,
    for_sorting: bool = False,
) -> DataFrame:
    """Upsert with :func:`_union_keep_last`. Where possible, unaffected series skip the shuffle."""
    series_keys = _series_keys(keys)
    total_rows = stored.count() + rows
    batch_series = batch.select(*series_keys).distinct()
    if not fits_broadcast(batch_series, batch_series.count()):
        return _union_keep_last(stored, batch, keys, order, total_rows)
    matched_df, unmatched_df = (
        stored.join(broadcast(batch_series), series_keys, how)
        for how in ("semi", "anti")
    )
    if for_sorting:
        unmatched_df = repartition_if_large(unmatched_df, series_keys, total_rows)
    return union_by_name(
        [_union_keep_last(matched_df, batch, keys, order, total_rows), unmatched_df]
    )


def merge_with_actions(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    rows: int,
    for_sorting: bool = False,
) -> DataFrame:
    """Upsert ``batch`` into ``stored`` and add each row's ``action``: kept, updated or inserted.

    If the batch row count ``rows`` is small enough to broadcast, ``stored`` is not shuffled. With
    a larger batch, unaffected series stay in their scan partitions, which can hold tens of millions
    of rows each. Set ``for_sorting`` to repartition those to a bounded size as well.

    Both inputs must have at most one row per key, except that a large batch with revisions may
    contain duplicate keys, in which case the highest revision is kept.
    """
    keys = list(keys)
    incoming = batch.withColumn("incoming", lit(True))
    if fits_broadcast(batch, rows):
        batch_keys = broadcast(batch.select(*keys))
        existing_keys = stored.join(batch_keys, keys, "semi").select(
            *keys, lit(True).alias("contested")
        )
        flagged = incoming.join(broadcast(existing_keys), keys, "left")
        merged = union_by_name([stored.join(batch_keys, keys, "anti"), flagged])
    else:
        order = [
            column for column in ("incoming", REVISION) if column in incoming.columns
        ]
        merged = _merge_large(stored, batch, keys, order, rows, for_sorting)
    action = when(isnull("incoming"), "kept").when(col("contested"), "updated")
    return merged.select(*stored.columns, action.otherwise("inserted").alias(ACTION))


def merge_batch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Upsert ``batch`` without tracking actions, saving a scan of ``stored`` for small batches."""
    if not fits_broadcast(batch, rows):
        return merge_with_actions(stored, batch, keys, rows).drop(ACTION)
    unmatched_df = stored.join(broadcast(batch.select(*keys)), list(keys), "anti")
    return union_by_name([unmatched_df, batch]).select(stored.columns)


def add_revision_to_schema(table: Table) -> Table:
    """Return a copy of the table definition with a ``revision`` column."""
    return replace(table, columns={**table.columns, REVISION: "array<bigint>"})


def add_action_to_schema(table: Table) -> Table:
    """Return a copy of the table definition with an ``action`` column."""
    return replace(table, columns={**table.columns, ACTION: "string"})


def with_revision(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``revision``, a sortable array of the integer, date or timestamp columns in ``order``."""
    parts = []
    for column, dtype in df.select(*order).dtypes:
        if dtype not in _INTEGER_CONVERTERS:
            raise TypeError(f"can't order revisions by {column}, which is a {dtype}")
        parts.append(_INTEGER_CONVERTERS[dtype](column))
    return df.withColumn(REVISION, array(*parts).cast("array<bigint>"))


def get_latest_revisions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest revision for each key."""
    return keep_last(changes, keys, [REVISION])


def merge_revisions(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, except where the stored row has a later revision.

    If the change count ``rows`` is small enough to broadcast, only the stored rows that could
    supersede a change are shuffled.
    """
    if not fits_broadcast(changes, rows):
        partially_deduped = deduplicate_hot_series(
            changes, keys, [REVISION], changes, rows
        )
        return _merge_large(stored, partially_deduped, keys, [REVISION], rows).select(
            stored.columns
        )
    changed_keys = broadcast(changes.select(*keys))
    matched_df = stored.filter(isnotnull(REVISION)).join(
        changed_keys, list(keys), "left_semi"
    )
    latest_df = get_latest_revisions(union_by_name([changes, matched_df]), keys)
    return union_by_name(
        [latest_df, stored.join(changed_keys, list(keys), "left_anti")]
    )
