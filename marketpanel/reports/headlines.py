"""Summary and KPI reports with one row of latest metrics per market."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketpanel.marts.derived import SHORT_TERM_GROWTH
from marketpanel.operators.joins import combine_by_key
from marketpanel.operators.latest import (
    get_latest_row,
    get_latest_non_null,
    trailing_sum,
    latest_yoy_change,
)
from marketpanel.schemas import (
    AFFORDABILITY_INDEX,
    CPI,
    DATE,
    INCOME,
    MARKET,
    MONTHLY_METRICS,
    PERMITS,
    RENT,
    RENT_BURDEN,
    SUPPLY_DEMAND,
    UNEMPLOYMENT,
    Table,
)

_BURDEN = ("rent_burden_pct", "is_above_30_pct_threshold")

# Maps each mart to its as-of date alias and the metrics selected from its latest row.
_SUMMARY = {
    MONTHLY_METRICS: ("metrics_as_of", (CPI, RENT, UNEMPLOYMENT, INCOME)),
    RENT_BURDEN: ("rent_burden_as_of", _BURDEN),
    SUPPLY_DEMAND: ("supply_demand_as_of", tuple(SHORT_TERM_GROWTH)),
    AFFORDABILITY_INDEX: ("affordability_as_of", ("affordability_index",)),
}

SUMMARY = Table(
    "market_summary",
    {
        "market_id": "bigint",
        **{
            name: mart.columns.get(name, "date")
            for mart, (as_of, metrics) in _SUMMARY.items()
            for name in (as_of, *metrics)
        },
    },
    MARKET,
)


def summary(
    marts: Mapping[Table, DataFrame], keys: Sequence[str] = MARKET
) -> DataFrame:
    """Combine each mart's latest row and as-of date per key, even if its metrics are null."""
    latest_rows = [
        get_latest_row(marts[mart], keys).select(
            *keys, col(DATE).alias(as_of), *metrics
        )
        for mart, (as_of, metrics) in _SUMMARY.items()
    ]
    return combine_by_key(latest_rows, keys)


def overview_kpis(
    marts: Mapping[Table, DataFrame], keys: Sequence[str] = MARKET
) -> DataFrame:
    """Return the latest non-null rent, its YoY change, burden, index and trailing-12 permit sum."""
    monthly = marts[MONTHLY_METRICS]
    index = "affordability_index"
    rent = latest_yoy_change(monthly, RENT, keys)
    kpis = [
        monthly.select(*keys),
        rent.withColumnsRenamed(
            {DATE: "rent_month", RENT: "rent", "change_pct": "rent_yoy_pct"}
        ),
        get_latest_non_null(marts[RENT_BURDEN], "rent_burden_pct", keys).select(
            *keys, *_BURDEN
        ),
        get_latest_non_null(marts[AFFORDABILITY_INDEX], index, keys).select(
            *keys, index
        ),
        trailing_sum(monthly, PERMITS, keys).withColumnRenamed(
            PERMITS, "permits_trailing_12"
        ),
    ]
    return combine_by_key(kpis, keys)
