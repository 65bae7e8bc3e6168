"""Rent time series analysis by ZIP.

``rents`` is the output of :func:`marketpanel.marts.series.zip_rents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    log,
    median,
    row_number,
    sequence,
    size,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from marketpanel.functions.arithmetic import pct_change
from marketpanel.functions.dates import month_number
from marketpanel.functions.statistics import is_non_constant
from marketpanel.marts.derived import burden_pct, is_burdened
from marketpanel.operators.filters import filter_calendar
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.skew import apply_per_group
from marketpanel.operators.upsert import keep_last
from marketpanel.operators.windows import (
    date_ordered_window,
    minmax_score,
    lag_months,
    rebase_index,
)
from marketpanel.schemas import DATE, MARKET, ZIP_SERIES
from marketpanel.settings import Calendar
from marketpanel.vocabulary import SURVEY_INCOME


def fill_gaps(rents: DataFrame, calendar: Calendar) -> DataFrame:
    """Expand each series to the full calendar, with forward-filled and interpolated rents.

    Each observation is exploded into the months up to the next one; the first also covers the
    months before it. This adds rows after the only shuffle and avoids a calendar join.
    """
    series_window = date_ordered_window(ZIP_SERIES)
    month = month_number()
    next_date = coalesce(lead(DATE).over(series_window), lit(calendar.end))
    start_offset = month_number(lit(calendar.first_month)) - month
    intervals = filter_calendar(rents, calendar).withColumns(
        {
            "next_rent": lead("rent").over(series_window),
            "span": month_number(next_date) - month,
            "first_offset": when(
                lag(DATE).over(series_window).isNull(), start_offset
            ).otherwise(0),
        }
    )
    offset, rent = col("offset"), col("rent")
    interpolated = rent + (col("next_rent") - rent) * offset / col("span")
    offsets = explode(sequence("first_offset", col("span") - 1))
    return intervals.withColumn("offset", offsets).select(
        *ZIP_SERIES,
        add_months(DATE, offset).alias(DATE),
        when(offset == 0, rent).alias("rent"),
        when(offset >= 0, rent).alias("carried_rent"),
        when(offset >= 0, offset).alias("months_stale"),
        when(offset == 0, rent)
        .when(offset > 0, interpolated)
        .alias("interpolated_rent"),
    )


def compute_rent_growth(rents: DataFrame) -> DataFrame:
    """Add rent growth over 3 and 12 calendar months, a base-100 index and a min-max score."""
    rent = col("rent")
    return rents.withColumns(
        {
            "growth_3m_pct": pct_change(rent, lag_months("rent", 3, ZIP_SERIES)),
            "growth_12m_pct": pct_change(rent, lag_months("rent", 12, ZIP_SERIES)),
            "rebased": rebase_index("rent", ZIP_SERIES),
            "range_score": minmax_score("rent", ZIP_SERIES),
        }
    )


def compute_yearly_burden(rents: DataFrame, raw_survey: DataFrame) -> DataFrame:
    """Compute rent burden per series and year from the market's household income that year."""
    incomes = (
        raw_survey.filter((col("variable_name") == SURVEY_INCOME) & (col("value") > 0))
        .groupBy("market_id", year(DATE).alias("year"))
        .agg(F.max("value").alias("income"))
    )
    # A year has at most twelve rents. Collecting them first shrinks the join input up to 12x.
    yearly_rents = rents.groupBy(*ZIP_SERIES, year(DATE).alias("year")).agg(
        avg("rent").alias("mean_rent"), collect_list("rent").alias("rents")
    )
    income = col("income")
    return join_lookup(yearly_rents, incomes, ["market_id", "year"]).select(
        *ZIP_SERIES,
        "year",
        income,
        size("rents").alias("months"),
        burden_pct(col("mean_rent"), income).alias("mean_burden_pct"),
        size(F.filter("rents", lambda rent: is_burdened(rent, income))).alias(
            "months_above_30"
        ),
    )


def rank_by_rent_growth(
    december_rents: DataFrame, markets: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` series per state and year by December-to-December rent growth."""
    yoy_growth = pct_change(col("rent"), lag_months("rent", 12, ZIP_SERIES))
    growth_df = december_rents.withColumns(
        {"year": year(DATE), "growth_pct": yoy_growth}
    )
    states = markets.filter("state_code IS NOT NULL").select("market_id", "state_code")
    # The rank limit is also applied before the shuffle, so no task receives all of a state's rows.
    rank_window = Window.partitionBy("state_code", "year").orderBy(
        desc("growth_pct"), *ZIP_SERIES
    )
    return (
        growth_df.filter("growth_pct IS NOT NULL")
        .join(states, "market_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("state_code", "year", "position", *ZIP_SERIES, "rent", "growth_pct")
    )


def _compare_years(levels: DataFrame) -> DataFrame:
    baseline = struct(col("last_year").alias("first_year"), col("last").alias("first"))
    baselines = collect_list(baseline).over(
        Window.partitionBy(*ZIP_SERIES).orderBy("last_year")
    )
    log_growth = col("last") - col("first")
    span = col("last_year") - col("first_year")
    slope = try_divide(covar_pop(log_growth, "first"), var_pop("first"))
    comparisons = (
        levels.withColumn("so_far", baselines)
        .select("market_id", "last_year", "last", inline("so_far"))
        .groupBy("market_id", "first_year", "last_year")
        .agg(
            count("*").alias("zip_count"),
            (avg(log_growth) * 100).alias("mean_growth"),
            when(is_non_constant("first") & (span > 0), slope).alias("slope"),
            (stddev_pop("first") * 100).alias("first_spread"),
            (stddev_pop("last") * 100).alias("last_spread"),
        )
    )
    scored = comparisons.withColumns(
        {"evidence": (col("zip_count") - 1) * span, "span": span}
    )
    return keep_last(scored, MARKET, ["evidence", "span", "last_year"]).select(
        comparisons.columns
    )


def compute_rent_convergence(
    rents: DataFrame, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Measure rent convergence across ZIPs for each market with rent data.

    Each market uses the pair of years that maximises ``(zip_count - 1) * span``, where
    ``zip_count`` is the number of ZIPs observed in both years and ``span`` is the years between
    them. ``slope`` regresses a ZIP's log growth on its first-year log rent, so a negative value
    indicates convergence. It is null without two years or two distinct rents. Growth and spreads
    (standard deviations) are in log percent. ``size_proxy`` is a cheaper DataFrame with roughly as
    many rows per market as ``rents``, used to estimate group sizes.
    """
    levels = rents.groupBy(*ZIP_SERIES, year(DATE).alias("last_year")).agg(
        log(median("rent")).alias("last")
    )
    return apply_per_group(levels, MARKET, _compare_years, size_proxy)
