"""Row numbering and lag/lead columns for keys with any number of rows.

Intended for logs whose length is not bounded by a calendar, such as an observation's update history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, row_number, struct

from marketpanel.operators.joins import join_null_safe
from marketpanel.operators.ranks import rank_large_groups
from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.skew import split_hot_keys
from marketpanel.storage.scratch import materialize

# Output column name -> (source column, offset), where -1 is the previous row and 1 is the next.
OffsetColumns = Mapping[str, tuple[str, int]]
# Adds ``sequence``, a 1-based row number per key, and the requested lag/lead columns.
Sequencer = Callable[[DataFrame, OffsetColumns], DataFrame]


def _sequence_by_window(
    keys: Sequence[str], order: Sequence[str], df: DataFrame, neighbours: OffsetColumns
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    offset_cols = {name: lead(*spec).over(window) for name, spec in neighbours.items()}
    return df.withColumns(
        {"sequence": row_number().over(window).cast("bigint"), **offset_cols}
    )


def _sequence_by_rank(
    keys: Sequence[str], order: Sequence[str], df: DataFrame, neighbours: OffsetColumns
) -> DataFrame:
    ranked = rank_large_groups(
        materialize(df).withColumn("place", struct(*order)), keys, "place"
    )
    numbered = ranked.withColumn("sequence", col("smaller") + 1)
    result = base_df = materialize(numbered.drop("place", "smaller", "larger", "peers"))
    for name, (column, offset) in neighbours.items():
        sequence = (col("sequence") - offset).alias("sequence")
        shifted = base_df.select(*keys, sequence, col(column).alias(name))
        result = join_null_safe(result, shifted, [*keys, "sequence"], "left")
    return result


def apply_with_sequencer(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Sequencer], DataFrame],
    sized_by: DataFrame,
) -> DataFrame:
    """Apply ``transform``, passing it a sequencer for rows unique on ``keys`` and ``order``.

    Normal keys use a window-based sequencer. Hot keys use one that ranks across tasks and
    self-joins on the rank. Hot keys are detected in ``sized_by``, a cheaper table with a similar
    row count.
    """
    normal_df, hot_df = split_hot_keys(df, sized_by.select(*keys))
    parts = ((normal_df, _sequence_by_window), (hot_df, _sequence_by_rank))
    return union_by_name(
        transform(part, partial(sequence_fn, keys, order))
        for part, sequence_fn in parts
        if part is not None
    )
