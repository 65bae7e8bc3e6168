"""Exact ranks, medians and quantiles for groups of any size.

Spark's ``median`` and ``rank`` process a whole group in one task, which fails when one market holds
a third of the rows. This module derives every statistic from count columns added to each row:

* ``smaller`` and ``larger``: the number of values in the group strictly below and above the row's;
* ``peers``: the number of non-null values in the group;
* ``weight``: the number of those values that the row represents.

Groups within the hot-key threshold compute these with a window. Hot groups are aggregated to counts
per distinct value, range partitioned, ranked in parallel, and offset by the preceding partitions'
totals. The counts are undefined for rows with a null value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    lag,
    lit,
    rank,
    spark_partition_id,
    try_divide,
    when,
)

from marketpanel.operators.joins import join_null_safe, join_skewed
from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.skew import (
    PORTION,
    split_hot_groups,
    split_nested_hot_groups,
)
from marketpanel.storage.scratch import materialize


def quantile(value_col: str, q: float, window: WindowSpec | None = None) -> Column:
    """Return the exact, linearly interpolated quantile as an aggregate over ranked rows.

    It tracks three maxima instead of buffering the values, which allows map-side aggregation.
    """

    def max_of(column: Column) -> Column:
        return F.max(column) if window is None else F.max(column).over(window)

    position = (col("peers") - 1) * q
    lower = max_of(when(col("smaller") <= floor(position), col(value_col)))
    upper = max_of(when(col("smaller") <= ceil(position), col(value_col)))
    fraction = max_of(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def median(value_col: str, window: WindowSpec | None = None) -> Column:
    """Return the exact median of ranked rows, averaging the middle two values for an even count."""
    return quantile(value_col, 0.5, window)


def gini(value_col: str) -> Column:
    """Return the Gini coefficient of ranked rows without computing pairwise differences."""
    weighted_value = col(value_col) * col("weight")
    pairwise_diff_sum = F.sum(weighted_value * (col("smaller") - col("larger")))
    return try_divide(pairwise_diff_sum, F.max("peers") * F.sum(weighted_value))


def rank_value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one ranked row per group and distinct non-null value. Large groups span tasks."""
    if not keys:
        return rank_value_counts(
            df.withColumn("whole", lit(True)), ["whole"], value_col
        ).drop("whole")
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("weight"))
    )
    # Range bounds are sampled, so materialize to give both consumers the same partitions.
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, value_col).withColumn(
            "slice", spark_partition_id()
        )
    )
    # This window holds one row per range partition of a group, not one per value.
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(F.sum("weight").alias("size"))
        .select(
            *keys,
            "slice",
            (F.sum("size").over(group_window.orderBy("slice")) - col("size")).alias(
                "offset"
            ),
            F.sum("size").over(group_window).alias("peers"),
        )
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(value_col)
    cumulative_count = col("offset") + col("running")
    running_counts = partitioned.withColumn(
        "running", F.sum("weight").over(slice_window)
    )
    return join_null_safe(running_counts, offsets, [*keys, "slice"]).select(
        *keys,
        value_col,
        (cumulative_count - col("weight")).alias("smaller"),
        (col("peers") - cumulative_count).alias("larger"),
        "peers",
        "weight",
    )


def rank_large_groups(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank the rows of groups that may be as large as the table, such as all markets in a month.

    Handles any number of ties. ``df`` is read several times, so materialize it first if it is
    expensive to compute.
    """
    value_ranks = rank_value_counts(df, keys, value_col).drop("weight")
    return join_skewed(df, value_ranks, [*keys, value_col], "left", null_safe=True)


def _rank_with_window(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(asc_nulls_last(value_col))
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = count(value_col).over(group_window)
    return df.withColumns(
        {
            "smaller": rank().over(ordered_window).cast("bigint") - 1,
            "larger": non_null_count - count(value_col).over(ordered_window),
            "peers": non_null_count,
            "weight": lit(1),
        }
    )


def _is_first_occurrence(column: str, keys: Sequence[str]) -> Column:
    """Flag one row per group for each distinct non-null value of ``column``."""
    previous = lag(column).over(Window.partitionBy(*keys).orderBy(column))
    return ~previous.eqNullSafe(col(column))


def aggregate_ranked(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranked: Sequence[Column],
    plain: Sequence[Column],
    sized_by: DataFrame | None = None,
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute each group's ``plain`` aggregates, then its ``ranked`` ones, such as :func:`median`.

    ``sized_by`` can replace an expensive ``df`` for hot-key detection; see
    :func:`marketpanel.operators.skew.split_hot_keys`. ``distinct`` maps output names to columns
    whose distinct values are counted; these counts follow the ``plain`` columns. Using
    ``count_distinct`` in ``plain`` instead would keep every aggregation buffer per distinct value.
    """
    normal_df, hot_df = split_nested_hot_groups(df, keys, sized_by)
    return aggregate_split(normal_df, hot_df, keys, value_col, ranked, plain, distinct)


def aggregate_split(
    normal_df: DataFrame | None,
    hot_df: DataFrame | None,
    keys: Sequence[str],
    value_col: str,
    ranked: Sequence[Column],
    plain: Sequence[Column],
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate like :func:`aggregate_ranked`, for rows already split into normal and hot groups."""
    parts, distinct = [], distinct or {}
    if normal_df is not None:
        group_keys = [*keys, PORTION] if PORTION in normal_df.columns else keys
        for name, column in distinct.items():
            normal_df = normal_df.withColumn(
                name, _is_first_occurrence(column, group_keys)
            )
        distinct_counts = (count_if(name).alias(name) for name in distinct)
        grouped = _rank_with_window(normal_df, group_keys, value_col).groupBy(
            *group_keys
        )
        parts.append(grouped.agg(*plain, *distinct_counts, *ranked).drop(PORTION))
    if hot_df is not None:
        hot_df = materialize(hot_df)
        ranked_stats = (
            rank_value_counts(hot_df, keys, value_col).groupBy(*keys).agg(*ranked)
        )
        distinct_counts = (
            count_distinct(column).alias(name) for name, column in distinct.items()
        )
        plain_stats = hot_df.groupBy(*keys).agg(*plain, *distinct_counts)
        parts.append(join_null_safe(plain_stats, ranked_stats, keys, "left"))
    return union_by_name(parts)


def with_rank_and_median(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the rank columns and ``group_median``, dropping rows where ``value_col`` is null."""
    normal_df, hot_df = split_hot_groups(
        df.filter(isnotnull(value_col)), keys, df.select(*keys)
    )
    parts = []
    if normal_df is not None:
        group_median = median(value_col, Window.partitionBy(*keys))
        parts.append(
            _rank_with_window(normal_df, keys, value_col).withColumn(
                "group_median", group_median
            )
        )
    if hot_df is not None:
        value_ranks = rank_value_counts(hot_df, keys, value_col)
        medians = value_ranks.groupBy(*keys).agg(
            median(value_col).alias("group_median")
        )
        ranks_with_median = join_skewed(value_ranks, medians, keys, null_safe=True)
        parts.append(
            join_skewed(hot_df, ranks_with_median, [*keys, value_col], null_safe=True)
        )
    return union_by_name(parts).drop("weight")
