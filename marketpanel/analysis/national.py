"""Comparisons across all markets.

Groups can span the whole country, so ranks and medians are always computed over value-range
buckets instead of a single window. This scans the input twice, so it is materialized first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    year,
    zeroifnull,
)

from marketpanel.analysis.states import ROLLUP_KEYS, expand_rollup_levels, with_state
from marketpanel.functions.arithmetic import positive_or_null, weighted_score
from marketpanel.marts.derived import (
    COMPONENTS,
    INVERTED_COMPONENTS,
    with_burden,
    with_scores,
)
from marketpanel.operators.ranks import median, rank_large_groups, rank_value_counts
from marketpanel.operators.reshape import pivot_max
from marketpanel.operators.windows import lag_months
from marketpanel.schemas import DATE, LABOR_FORCE, MARKET, MARKET_MONTH
from marketpanel.settings import STANDARD_WEIGHTS, IndexWeights
from marketpanel.storage.scratch import materialize

BURDEN_COLUMN = "rent_burden_pct"

WEIGHT_SCENARIOS = {
    "standard": STANDARD_WEIGHTS,
    "equal": IndexWeights(0.25, 0.25, 0.25, 0.25),
    "burden_heavy": IndexWeights(0.70, 0.10, 0.10, 0.10),
    "supply_heavy": IndexWeights(0.30, 0.15, 0.15, 0.40),
}


def rank_markets_by_burden(burden: DataFrame, markets: DataFrame) -> DataFrame:
    """Rank markets by monthly burden, nationally and by state, with the 12-month rank change."""
    burden_with_state = burden.filter(isnotnull(BURDEN_COLUMN)).join(
        markets, "market_id", "left"
    )
    # Rank each row once nationally (represented by a null area) and once within its state.
    areas = explode(array_distinct(array(lit(None), "state_code"))).alias("area")
    area_burden = materialize(
        burden_with_state.select(*MARKET_MONTH, BURDEN_COLUMN, "state_code")
    ).select("*", areas)
    is_national = isnull("area")
    rank = col("larger") + 1
    ranks = (
        rank_large_groups(area_burden, [DATE, "area"], BURDEN_COLUMN)
        .repartition("market_id")
        .groupBy(*MARKET_MONTH, BURDEN_COLUMN)
        .agg(
            F.max(when(is_national, rank)).alias("national_rank"),
            F.max(when(~is_national, rank)).alias("state_rank"),
            F.max(when(is_national, col("peers"))).alias("market_count"),
        )
    )
    rank_change = lag_months("national_rank", 12, MARKET) - col("national_rank")
    return ranks.withColumn("rank_change_12m", rank_change)


def rollup_burden(monthly: DataFrame, markets: DataFrame) -> DataFrame:
    """Roll up burden by state and year, with its exact median and labor-force-weighted mean."""
    burden_with_state = with_state(
        with_burden(monthly).filter(isnotnull(BURDEN_COLUMN)), markets
    )
    market_months = materialize(
        burden_with_state.select(
            "state_code",
            year(DATE).alias("year"),
            "market_id",
            BURDEN_COLUMN,
            col("is_above_30_pct_threshold").alias("above"),
            positive_or_null(col(LABOR_FORCE)).alias("workers"),
        )
    )
    market_years = market_months.groupBy("state_code", "year", "market_id").agg(
        count("*").alias("months"),
        count_if("above").alias("above"),
        F.sum(col(BURDEN_COLUMN) * col("workers")).alias("weighted"),
        F.sum("workers").alias("workers"),
    )
    totals = (
        expand_rollup_levels(market_years)
        .groupBy(*ROLLUP_KEYS)
        .agg(
            count_distinct("market_id").alias("market_count"),
            F.sum("months").alias("market_months"),
            F.sum("above").alias("months_above_30"),
            (F.sum("weighted") / F.sum("workers")).alias("weighted_burden_pct"),
        )
    )
    value_counts = rank_value_counts(
        expand_rollup_levels(market_months), ROLLUP_KEYS, BURDEN_COLUMN
    )
    medians = value_counts.groupBy(*ROLLUP_KEYS).agg(
        median(BURDEN_COLUMN).alias("median_burden_pct")
    )
    return totals.join(medians, list(ROLLUP_KEYS)).select(
        *ROLLUP_KEYS,
        "market_count",
        "market_months",
        "months_above_30",
        "median_burden_pct",
        "weighted_burden_pct",
    )


def national_index(
    affordability: DataFrame, weights: IndexWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Compute a cross-market index, scoring each component by its percentile rank over all rows."""
    measures = (zeroifnull(measure).alias(name) for name, measure in COMPONENTS.items())
    components = materialize(affordability.select(*MARKET_MONTH, *measures))
    unpivoted = components.unpivot(
        list(MARKET_MONTH), list(COMPONENTS), "metric_name", "measure"
    )
    percentiles = rank_large_groups(unpivoted, ["metric_name"], "measure").withColumn(
        "metric_value", 100.0 * col("smaller") / col("peers")
    )
    score_columns = {name: f"{name}_score" for name in COMPONENTS}
    adjusted_scores = {
        name: 100 - col(column) if name in INVERTED_COMPONENTS else col(column)
        for name, column in score_columns.items()
    }
    index = weighted_score(weights._asdict(), digits=None).alias("national_index")
    scores = pivot_max(percentiles, MARKET, score_columns).withColumns(adjusted_scores)
    return scores.select(*MARKET_MONTH, *score_columns.values(), index)


def compare_weight_scenarios(
    affordability: DataFrame, scenarios: Mapping[str, IndexWeights] = WEIGHT_SCENARIOS
) -> DataFrame:
    """Compute each market's index per weight scenario and its deviation from the standard index."""

    def weighted_index(weights: IndexWeights) -> Column:
        return weighted_score(weights._asdict(), digits=None)

    scenario_structs = (
        struct(lit(name).alias("scenario"), weighted_index(weights).alias("index"))
        for name, weights in scenarios.items()
    )
    standard_index = weighted_index(STANDARD_WEIGHTS)
    return (
        with_scores(affordability)
        .filter(standard_index.isNotNull())
        .select(
            *MARKET_MONTH,
            standard_index.alias("standard"),
            inline(array(*scenario_structs)),
        )
        .groupBy("market_id", "scenario")
        .agg(
            avg("index").alias("mean_index"),
            max_by("index", DATE).alias("latest_index"),
            F.max(F.abs(col("index") - col("standard"))).alias("max_abs_shift"),
        )
    )
