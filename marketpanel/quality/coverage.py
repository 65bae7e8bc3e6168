"""Feed coverage and affordability index readiness by market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from marketpanel.functions.arithmetic import safe_rate
from marketpanel.functions.dates import period_start
from marketpanel.functions.statistics import is_non_constant
from marketpanel.marts.derived import COMPONENTS
from marketpanel.operators.filters import filter_all_not_null
from marketpanel.operators.joins import combine_by_key
from marketpanel.operators.windows import full_series_window
from marketpanel.schemas import DATE, INCOME, MARKET, MARKET_MONTH, RENT


def distinct_coverage(raw_rent: DataFrame) -> DataFrame:
    """Return each market's monthly share of ZIPs reporting rent, out of all that ever reported."""
    valid_rents = filter_all_not_null(raw_rent, ["value", "region_name"])
    # Aggregate to one row per ZIP to avoid distinct counts. The date range bounds the month set.
    months_by_zip = valid_rents.groupBy("market_id", "region_name").agg(
        collect_set(period_start()).alias("months")
    )
    # Append a null sentinel month to count each ZIP towards its market's total.
    zip_months = months_by_zip.select(
        "market_id", explode(array_append("months", None)).alias(DATE)
    )
    counts = zip_months.groupBy(*MARKET_MONTH).agg(count("*").alias("zip_count"))
    return (
        counts.withColumn(
            "known_zips", F.max("zip_count").over(full_series_window(MARKET))
        )
        .withColumn("coverage_pct", safe_rate(col("zip_count"), col("known_zips")))
        .filter(isnotnull(DATE))
    )


def index_readiness(monthly: DataFrame, affordability: DataFrame) -> DataFrame:
    """Count each market's months with rent, income and burden, and report its index readiness.

    ``status`` is ``ready``, or the first of ``no_rent``, ``no_income``, ``no_burden`` (no month
    has both rent and income) and ``constant_<component>`` that applies.
    """
    input_counts = monthly.groupBy("market_id").agg(
        count(RENT).alias("rent_months"), count(INCOME).alias("income_months")
    )
    component_stats = affordability.groupBy("market_id").agg(
        count("*").alias("burden_months"),
        *(
            is_non_constant(zeroifnull(measure)).alias(name)
            for name, measure in COMPONENTS.items()
        ),
    )
    count_columns = {
        "no_rent": "rent_months",
        "no_income": "income_months",
        "no_burden": "burden_months",
    }
    status = coalesce(
        *(when(col(column) == 0, reason) for reason, column in count_columns.items()),
        *(when(~col(name), f"constant_{name}") for name in COMPONENTS),
        lit("ready"),
    )
    markets = combine_by_key([input_counts, component_stats], MARKET).fillna(
        {"burden_months": 0}
    )
    return markets.select("market_id", *count_columns.values(), status.alias("status"))
