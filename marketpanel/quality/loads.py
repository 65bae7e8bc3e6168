"""Validate pending rent batches before they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
)

from marketpanel.operators.filters import filter_members
from marketpanel.quality.checks import require_columns
from marketpanel.schemas import DATE, RENT_UPDATES, Table

NOT_NULL_COLUMNS = ("source", DATE, "geography", "unit", "region_id")

LOAD_VERDICTS = Table(
    "load_verdicts",
    {
        "load_id": "bigint",
        "row_count": "bigint",
        "region_count": "bigint",
        **{f"null_{column}": "bigint" for column in NOT_NULL_COLUMNS},
        "accepted": "boolean",
    },
    ("load_id",),
)
HELD_UPDATES = Table("rent_updates_held", RENT_UPDATES.columns, RENT_UPDATES.keys)


def validate_loads(updates: DataFrame) -> DataFrame:
    """Return one validation result per load. Any null in ``NOT_NULL_COLUMNS`` rejects the load."""
    require_columns(updates.columns, RENT_UPDATES.columns)
    null_flags = {f"null_{column}": isnull(column) for column in NOT_NULL_COLUMNS}
    flagged = (
        updates.withColumns(null_flags)
        .select("update_id", "load_id", "region_id", *null_flags)
        .distinct()
    )
    return flagged.groupBy("load_id").agg(
        count("*").alias("row_count"),
        count_distinct("region_id").alias("region_count"),
        *(count_if(flag).alias(flag) for flag in null_flags),
        (~bool_or(greatest(*null_flags))).alias("accepted"),
    )


def split_by_verdict(
    updates: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split updates into accepted and quarantined rows using the load validation results."""
    rejected_loads = results.filter("NOT accepted")
    accepted_updates = updates.join(rejected_loads, "load_id", "left_anti").select(
        updates.columns
    )
    return accepted_updates, filter_members(updates, "load_id", rejected_loads)
