"""Cross-sectional statistics of ZIP rents within each market and month. All results are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lead,
    lit,
    product,
    sequence,
    when,
    zeroifnull,
)

from marketpanel.functions.arithmetic import pct_change
from marketpanel.functions.dates import month_number, period_start
from marketpanel.marts.series import rent_months, zip_rents
from marketpanel.operators.ranks import (
    aggregate_ranked,
    gini,
    median,
    quantile,
    with_rank_and_median,
)
from marketpanel.operators.skew import repartition_if_large
from marketpanel.operators.windows import date_ordered_window, lag_months, so_far
from marketpanel.schemas import DATE, MARKET, MARKET_MONTH, ZIP_SERIES


def compute_rent_premiums(raw_rent: DataFrame) -> DataFrame:
    """Compute each rent's descending rank and premium over the median of its market and month."""
    rents = raw_rent.select(*ZIP_SERIES, DATE, "value", period_start().alias("month"))
    return with_rank_and_median(rents, ["market_id", "month"], "value").select(
        *ZIP_SERIES,
        DATE,
        "value",
        col("group_median").alias("market_median"),
        pct_change(col("value"), col("group_median")).alias("premium_pct"),
        (col("larger") + 1).alias("rent_rank"),
        col("peers").alias("peer_count"),
    )


def compute_rent_distribution(raw_rent: DataFrame) -> DataFrame:
    """Compute p10, p50, p90 and the Gini coefficient of positive rents per market and month."""
    deciles = (
        quantile("value", percentile / 100).alias(f"p{percentile}")
        for percentile in (10, 50, 90)
    )
    return aggregate_ranked(
        raw_rent.filter("value > 0").withColumn(DATE, period_start()),
        MARKET_MONTH,
        "value",
        ranked=[*deciles, gini("value").alias("gini")],
        plain=[count("*").alias("value_count")],
        distinct={"zip_count": "region_name"},
    )


def compute_chained_index(raw_rent: DataFrame) -> DataFrame:
    """Chain a market rent index from the median change of ZIPs observed in consecutive months.

    ZIPs entering or leaving the feed don't affect the index. It is flat in months with no matched ZIPs.
    """
    ratio = col("rent") / lag_months("rent", 1, ZIP_SERIES)
    link_ratios = aggregate_ranked(
        zip_rents(raw_rent).withColumn("ratio", ratio),
        MARKET_MONTH,
        "ratio",
        ranked=[median("ratio").alias("link")],
        plain=[count("ratio").alias("matched")],
        sized_by=rent_months(raw_rent),
    ).fillna({"link": 1.0})
    gap_months = (
        month_number(lead(DATE).over(date_ordered_window(MARKET))) - month_number() - 1
    )
    chained = repartition_if_large(link_ratios, MARKET, raw_rent.count()).withColumns(
        {
            "rent_index": 100 * product("link").over(so_far(MARKET)),
            "empty_after": zeroifnull(gap_months),
        }
    )
    is_observed = col("offset") == 0
    return chained.withColumn(
        "offset", explode(sequence(lit(0), "empty_after"))
    ).select(
        "market_id",
        add_months(DATE, "offset").alias(DATE),
        when(is_observed, col("matched")).otherwise(0).alias("matched"),
        when(is_observed, col("link")).otherwise(1.0).alias("link"),
        "rent_index",
    )
