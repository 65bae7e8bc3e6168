"""Source freshness checks based on the latest load time per market and feed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from marketpanel.operators.reshape import union_by_name

SECONDS_PER_DAY = 86_400


class FreshnessThresholds(NamedTuple):
    """Maximum table age, in days, before a warning or an error is reported."""

    warn: int
    error: int


MONTHLY_THRESHOLDS = FreshnessThresholds(warn=35, error=60)
THRESHOLD_OVERRIDES = {"raw_survey": FreshnessThresholds(warn=400, error=550)}


def check_freshness(
    raw_tables: Mapping[str, DataFrame],
    markets: DataFrame,
    checked_at: datetime,
    thresholds: Mapping[str, FreshnessThresholds] = THRESHOLD_OVERRIDES,
) -> DataFrame:
    """Classify each market's latest load of each raw table as ``pass``, ``warn`` or ``error``.

    A market with no rows in a table gets ``error``. National tables apply to every market.
    """

    def get_latest_loads(name: str, df: DataFrame) -> DataFrame:
        if "market_id" in df.columns:
            loads = df.groupBy("market_id").agg(F.max("loaded_at"))
        else:
            loads = markets.select("market_id", df.agg(F.max("loaded_at")).scalar())
        return loads.toDF("market_id", "max_loaded_at").withColumn(
            "table_name", lit(name)
        )

    def build_threshold_struct(name: str):
        warn, error = (
            lit(days * SECONDS_PER_DAY)
            for days in thresholds.get(name, MONTHLY_THRESHOLDS)
        )
        return struct(
            lit(name).alias("table_name"), warn.alias("warn"), error.alias("error")
        )

    expected = markets.select(
        "market_id", inline(array(*map(build_threshold_struct, raw_tables)))
    )
    latest_loads = union_by_name(
        get_latest_loads(name, df) for name, df in raw_tables.items()
    )
    age_micros = unix_micros(lit(checked_at)) - unix_micros("max_loaded_at")
    age = floor(age_micros / 1_000_000)
    status = when(age <= col("warn"), "pass").when(age <= col("error"), "warn")
    return expected.join(latest_loads, ["market_id", "table_name"], "left").select(
        "market_id",
        "table_name",
        "max_loaded_at",
        age.alias("age_seconds"),
        status.otherwise("error").alias("status"),
    )
