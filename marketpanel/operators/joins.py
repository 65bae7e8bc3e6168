"""Specialized joins. Each is planned as an equi-join, never as a cross join."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lead,
    length,
    lit,
    sequence,
    transform,
)

from marketpanel.operators.filters import filter_calendar, filter_all_not_null
from marketpanel.operators.reshape import build_month_spine, union_by_name
from marketpanel.operators.skew import (
    fits_broadcast,
    fits_task,
    partition_by_rows,
    row_salt,
    split_hot_keys,
)
from marketpanel.schemas import DATE
from marketpanel.settings import Calendar
from marketpanel.storage.scratch import materialize, store_with_metrics


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    sized_by: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Perform an inner or left join that tolerates arbitrary key skew in ``rows``.

    Hot keys are detected by counting ``rows``, or ``sized_by`` if given, which is a cheaper table
    with the same row count per key. Hot-key rows are salted, and ``lookup`` is replicated only for
    the salts that occur. This does not rely on adaptive query execution (AQE) and reduces to a
    regular join when there are no hot keys. If ``row_count``, the total for both sides, is given,
    the remaining keys are joined in partitions of bounded size.
    """
    join: Callable[..., DataFrame] = join_null_safe if null_safe else type(rows).join
    keys, salted_keys = list(keys), [*keys, "join_salt"]
    normal_df, hot_df = split_hot_keys(
        rows, (rows if sized_by is None else sized_by).select(keys)
    )
    if normal_df is not None and row_count is not None:
        normal_df = partition_by_rows(normal_df, keys, row_count)
    parts = [] if normal_df is None else [join(normal_df, lookup, keys, how)]
    if hot_df is not None:
        salted = hot_df.withColumn("join_salt", row_salt(hot_df))
        salted_lookup = join(
            salted.select(salted_keys).distinct(), lookup, keys, "inner"
        )
        parts.append(join(salted, salted_lookup, salted_keys, how).drop("join_salt"))
    return union_by_name(parts)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a narrow ``lookup`` with one row per key, at any size or skew.

    The lookup table is materialized and counted. If it is small enough, it is broadcast to avoid
    shuffling ``rows``. Otherwise this falls back to :func:`join_skewed`.
    """
    lookup, metrics = store_with_metrics(materialize, lookup, rows=count("*"))
    if fits_broadcast(lookup, metrics["rows"]):
        return rows.join(broadcast(lookup), list(keys), how)
    return join_skewed(rows, lookup.hint("merge"), keys, how)


def _align_by_aggregation(
    entities: DataFrame, calendar: Calendar, frames: Sequence[DataFrame], rows: int
) -> DataFrame:
    """Left join ``frames`` to the month spine using one aggregation partitioned by entity.

    Joins would spread an entity's months across partitions, which hurts compression in this and
    every later shuffle.
    """
    entity_keys = entities.columns
    entity_counts = (
        partition_by_rows(entities, entity_keys, rows)
        .groupBy(*entity_keys)
        .agg(count("*").alias("copies"))
    )
    partitioned = (
        partition_by_rows(filter_all_not_null(frame, entity_keys), entity_keys, rows)
        for frame in frames
    )
    combined = combine_by_key(
        [build_month_spine(entity_counts, calendar), *partitioned], [*entity_keys, DATE]
    )
    # Rows outside the spine have a null "copies" value, so explode drops them.
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return combined.withColumn("copies", exploded_copies).drop("copies")


def align_to_spine(
    entities: DataFrame, calendar: Calendar, frames: Iterable[DataFrame], rows: int = 0
) -> DataFrame:
    """Return one row per entity and month with every frame's columns, null where unmatched.

    An entity-level frame has one row per entity and date. It grows with the number of entities and
    is never broadcast; if it is aggregated on those columns, the join reuses its partitioning. A
    frame without the entity columns is national: it has at most one row per calendar day and is
    broadcast. If the row count ``rows`` is too large for one task, the frames are combined in
    partitions of bounded size, and frames already partitioned that way by entity aren't reshuffled.
    """
    keys, frames = [*entities.columns, DATE], list(frames)
    entity_frames = [frame for frame in frames if set(keys) <= set(frame.columns)]
    if fits_task(entities, rows) or not entities.columns:
        aligned = build_month_spine(entities, calendar)
        for frame in entity_frames:
            aligned = aligned.join(frame.hint("merge"), keys, "left")
    else:
        aligned = _align_by_aggregation(entities, calendar, entity_frames, rows)
    for frame in frames:
        if not set(keys) <= set(frame.columns):
            aligned = aligned.join(
                broadcast(filter_calendar(frame, calendar)), DATE, "left"
            )
    measures = (
        column for frame in frames for column in frame.columns if column not in keys
    )
    return aligned.select(*keys, *measures)


def combine_by_key(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine frames that have one row per key, like a full outer join but in a single shuffle.

    With no keys, the result is exactly one row, even if all frames are empty.
    """
    unioned = union_by_name(frames)
    measures = (column for column in unioned.columns if column not in keys)
    return unioned.groupBy(*keys).agg(
        *(F.max(column).alias(column) for column in measures)
    )


def build_validity_periods(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rename the date to ``valid_from`` and add ``valid_to``, the key's next date or null."""
    next_date = lead(DATE).over(Window.partitionBy(*keys).orderBy(DATE))
    return history.withColumn("valid_to", next_date).withColumnRenamed(
        DATE, "valid_from"
    )


def join_as_of(rows: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to the period that is valid on its date, dropping unmatched rows.

    ``periods`` comes from :func:`build_validity_periods`. Each row is compared only with the
    periods of its own series.
    """
    row_date = col(DATE)
    valid_to = col("valid_to")
    in_period = (col("valid_from") <= row_date) & (
        valid_to.isNull() | (row_date < valid_to)
    )
    return (
        join_skewed(rows, periods, keys)
        .filter(in_period)
        .drop("valid_from", "valid_to")
    )


def join_on_substring(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Join each text to every non-empty term it contains, using literal, case-sensitive matching.

    Each text is exploded into substrings of only the lengths found in ``terms``, which are then
    equi-joined. The cost scales with texts plus terms, whereas ``contains`` needs a cross join.
    """
    terms = terms.filter(length(term_col) > 0)
    term_lengths = terms.agg(collect_set(length(term_col))).scalar()
    substring_length = col("piece_length")
    substrings = transform(
        sequence(lit(1), length(text_col) - substring_length + 1),
        lambda start: col(text_col).substr(start, substring_length),
    )
    return (
        texts.withColumn("piece_lengths", term_lengths)
        .select(*texts.columns, explode("piece_lengths").alias("piece_length"))
        .filter(substring_length <= length(text_col))
        .select(*texts.columns, explode(array_distinct(substrings)).alias(term_col))
        .join(terms, term_col)
    )
