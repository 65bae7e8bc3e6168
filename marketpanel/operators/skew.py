"""Skew handling and size-based partitioning: hot-key detection and broadcast thresholds."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from marketpanel.operators.reshape import union_by_name

HOT_KEY_SETTING = "spark.marketpanel.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

# Only keys and short labels are broadcast, so this many rows take tens of megabytes.
BROADCAST_SETTING = "spark.marketpanel.broadcastRows"
DEFAULT_BROADCAST_ROWS = 400_000

# Sorting or grouping this many observations takes a few hundred megabytes.
TASK_ROWS_SETTING = "spark.marketpanel.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Map tasks stream their shuffle output up to this many partitions; above it, they buffer all rows.
BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
DEFAULT_BYPASS_MERGE_THRESHOLD = 200
# To stay within that threshold, a task may receive up to this multiple of its target row count.
MAX_TASK_ROWS_FACTOR = 4

# Sub-partition column that separates the groups of a leading key too large for one task.
PORTION = "group_portion"


def _get_int_setting(df: DataFrame, setting: str, default: int) -> int:
    return int(df.sparkSession.conf.get(setting, str(default)))


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether the keys of a table with ``row_count`` rows are small enough to broadcast."""
    return row_count <= _get_int_setting(df, BROADCAST_SETTING, DEFAULT_BROADCAST_ROWS)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is within the limit, otherwise a sort-merge join.

    Spark decides by file size, and sorted keys compress so well that it would broadcast millions
    of rows.
    """
    return broadcast(df) if fits_broadcast(df, row_count) else df.hint("merge")


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a table that may have hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which is not the case after an aggregate or window on the join keys.
    """
    return lookup.hint("rebalance")


def _collect_keys_above(keys_df: DataFrame, threshold: int, limit: int) -> pa.Table:
    key_counts = keys_df.groupBy(*keys_df.columns).count()
    return key_counts.filter(col("count") > threshold).limit(limit).toArrow()


def _join_collected_keys(
    df: DataFrame, collected_keys: pa.Table, how: str
) -> DataFrame:
    keys_df = df.sparkSession.createDataFrame(collected_keys).drop("count")
    # Struct equality treats null fields as equal, so null hot keys match too.
    join_key = struct(*keys_df.columns)
    return df.join(
        broadcast(keys_df.select(join_key.alias("listed"))),
        join_key == col("listed"),
        how,
    )


def split_hot_keys(
    df: DataFrame, keys_df: DataFrame, row_count: int | None = None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split ``df`` into normal-key rows and hot-key rows, using None for a side known to be empty.

    ``keys_df`` holds only the key columns, from ``df`` or a cheaper table with the same row count
    per key. A key is hot above ``spark.marketpanel.hotKeyRows`` rows. Counting by the first column
    alone shuffles very little and usually rules out skew; full keys are counted only where it
    doesn't. If there are too many hot keys to broadcast, all rows are treated as hot. Counting is
    skipped if the total ``row_count`` is given and is too small for any key to be hot.
    """
    threshold = _get_int_setting(df, HOT_KEY_SETTING, DEFAULT_HOT_KEY_ROWS)
    if row_count is not None and row_count <= threshold:
        return df, None
    collect_limit = _get_int_setting(df, BROADCAST_SETTING, DEFAULT_BROADCAST_ROWS) + 1
    hot_keys = _collect_keys_above(
        keys_df.select(keys_df.columns[:1]), threshold, collect_limit
    )
    if len(hot_keys) and len(keys_df.columns) > 1:
        candidates = (
            keys_df
            if len(hot_keys) == collect_limit
            else _join_collected_keys(keys_df, hot_keys, "left_semi")
        )
        hot_keys = _collect_keys_above(candidates, threshold, collect_limit)
    if not len(hot_keys):
        return df, None
    if not keys_df.columns or len(hot_keys) == collect_limit:
        return None, df
    return _join_collected_keys(df, hot_keys, "left_anti"), _join_collected_keys(
        df, hot_keys, "left_semi"
    )


def row_salt(df: DataFrame) -> Column:
    """Return a salt in ``[0, shuffle partitions)`` that is deterministic across task retries."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64("*"), lit(num_partitions))


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition rows that are small but expensive to process.

    An explicit partition count prevents AQE from coalescing the partitions by byte size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def fits_task(df: DataFrame, row_count: int) -> bool:
    """Return whether a single task can sort or group ``row_count`` rows."""
    return row_count <= _get_int_setting(df, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)


def partition_by_rows(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys``, targeting ``spark.marketpanel.taskRows`` rows per partition.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition count, so
    its tasks grow with the table. Here the partition count scales with ``row_count`` (which may be
    an estimate), in multiples of the core count. A scan task can read tens of millions of rows, so
    to avoid buffering them the count is capped at the bypass-merge threshold until partitions
    reach ``MAX_TASK_ROWS_FACTOR`` times their target size.
    """
    if fits_task(df, row_count):
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(
        row_count / _get_int_setting(df, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS) / cores
    )
    max_bypass_waves = (
        _get_int_setting(
            df, BYPASS_MERGE_THRESHOLD_SETTING, DEFAULT_BYPASS_MERGE_THRESHOLD
        )
        // cores
    )
    if max_bypass_waves < waves <= MAX_TASK_ROWS_FACTOR * max_bypass_waves:
        waves = max_bypass_waves
    return df.repartition(waves * cores, *keys)


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Apply :func:`partition_by_rows` only if ``row_count`` is too large for a single task."""
    return df if fits_task(df, row_count) else partition_by_rows(df, keys, row_count)


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split ``df`` into normal groups, in partitions of bounded size, and hot groups.

    A side known to be empty is None. ``sized_by`` can replace the key columns of an expensive
    ``df``; see :func:`split_hot_keys`.
    """
    sized_by = df.select(*keys) if sized_by is None else sized_by
    row_count = sized_by.count()
    normal_df, hot_df = split_hot_keys(df, sized_by, row_count)
    if normal_df is not None and keys:
        normal_df = repartition_if_large(normal_df, keys, row_count)
    return normal_df, hot_df


def split_nested_hot_groups(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split like :func:`split_hot_groups`, but co-locate groups that share a leading key.

    For example, a market's months stay in one partition. Scattered rows compress worse as the
    partition count grows, so shuffle size would grow faster than the table. Only leading keys above
    a quarter of the per-task row target are spread across partitions. The normal groups then gain
    a ``PORTION`` column; include it in the grouping keys to avoid a second shuffle.
    """
    sized_by = df.select(*keys) if sized_by is None else sized_by
    row_count = sized_by.count()
    normal_df, hot_df = split_hot_keys(df, sized_by, row_count)
    if normal_df is None or not keys or fits_task(df, row_count):
        return normal_df, hot_df
    collect_limit = _get_int_setting(df, BROADCAST_SETTING, DEFAULT_BROADCAST_ROWS) + 1
    threshold = _get_int_setting(df, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS) // 4
    large_keys = _collect_keys_above(sized_by.select(keys[0]), threshold, collect_limit)
    if not len(large_keys):
        return partition_by_rows(normal_df, keys[:1], row_count), hot_df
    if len(large_keys) == collect_limit:
        return partition_by_rows(normal_df, keys, row_count), hot_df
    subpartition = when(isnotnull("listed"), F.hash(*keys))
    with_subpartition = (
        _join_collected_keys(normal_df, large_keys, "left")
        .withColumn(PORTION, subpartition)
        .drop("listed")
    )
    return partition_by_rows(with_subpartition, [keys[0], PORTION], row_count), hot_df


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply a per-group ``transform`` to both outputs of :func:`split_hot_groups` and union them.

    ``transform`` must treat each group independently. Hot groups aren't repartitioned first, so it
    can partially aggregate them before the shuffle.
    """
    return union_by_name(
        transform(part)
        for part in split_hot_groups(df, keys, sized_by)
        if part is not None
    )


def is_balanced(scan: DataFrame, weight: Column) -> bool:
    """Return whether every scan partition holds at most 1.5 times a core's share of ``weight``."""
    max_share = 1.5 / scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() * max_share < 1:
        return False
    partition_weights = scan.groupBy(spark_partition_id()).agg(
        F.sum(weight).alias("weight")
    )
    max_weight, total_weight = partition_weights.agg(
        F.max("weight"), F.sum("weight")
    ).first()
    return bool(total_weight) and max_weight <= max_share * total_weight


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` for expensive per-row work, unless partitions outnumber cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > cores else df.repartition(cores, key)


def rebalance_if_skewed(scan: DataFrame, key: str) -> DataFrame:
    """Apply :func:`ensure_parallelism` only if unbalanced, since large rows are costly to shuffle."""
    return scan if is_balanced(scan, lit(1)) else ensure_parallelism(scan, key)


def target_parallelism(spark: SparkSession) -> int:
    """Return the larger of the core and shuffle partition counts, to keep the cluster busy."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files into fewer partitions, without a shuffle.

    Spark counts each file as at least 4 MB, so it would launch a task for every few dozen files,
    and each task would write small files of its own.
    """
    return scan.coalesce(target_parallelism(scan.sparkSession))
