"""Approximate aggregations using mergeable sketches: one pass, bounded memory at any group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
    year,
)

from marketpanel.analysis.states import ROLLUP_KEYS, expand_rollup_levels, with_state
from marketpanel.functions.dates import period_start
from marketpanel.operators.filters import filter_all_not_null
from marketpanel.schemas import DATE

# Merged quantile sketches have a rank error of up to about 2 / accuracy, and grow with accuracy.
# These values keep the error well within 1% for medians and 0.5% for percentiles.
MEDIAN_ACCURACY = 1_000
QUANTILE_ACCURACY = 2_000
PERCENTILES = (10, 50, 90, 99)

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_REGISTER_BITS = 14


def estimate_market_medians(raw_rent: DataFrame) -> DataFrame:
    """Estimate the median rent per market and month, with an exact value count."""
    grouped = filter_all_not_null(raw_rent, ["value"]).groupBy(
        "market_id", period_start().alias(DATE)
    )
    return grouped.agg(
        count("*").alias("value_count"),
        percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median_rent"),
    )


def estimate_area_quantiles(raw_rent: DataFrame, markets: DataFrame) -> DataFrame:
    """Estimate monthly ZIP rent percentiles per state and nationally."""
    rents = with_state(filter_all_not_null(raw_rent, ["value"]), markets)
    areas = expr("stack(2, 'state', state_code, 'nation', 'all')").alias(
        "level", "state_code"
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        rents.select(areas, period_start().alias(DATE), "value")
        .groupBy("level", "state_code", DATE)
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {
                f"p{percentile}": get("quantiles", i)
                for i, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("quantiles")
    )


def estimate_zip_coverage(raw_rent: DataFrame, markets: DataFrame) -> DataFrame:
    """Estimate the number of distinct ZIPs with rent data by state and year, with subtotals.

    One HyperLogLog sketch is built per state and year, and those are merged for the subtotals.
    """
    rents = with_state(filter_all_not_null(raw_rent, ["value", "region_name"]), markets)
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("region_name"), DISTINCT_REGISTER_BITS)
    state_year_sketches = rents.groupBy("state_code", year(DATE).alias("year")).agg(
        count("*").alias("rows"), sketch.alias("zips")
    )
    return (
        expand_rollup_levels(state_year_sketches)
        .groupBy(*ROLLUP_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("zips")).alias("zip_count"),
        )
    )
