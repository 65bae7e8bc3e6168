"""Backcast each ZIP's rent for the months before it entered the feed.

A ZIP's initial log offset from the rent path of similar ZIPs is assumed to hold in earlier months.
The path accumulates the market's mean monthly change, shrunk toward the state and then the
national mean when the market has few ZIPs. Prediction intervals are empirical: every ZIP with a
history is backcast from its latest months using a leave-one-out path, and the result is compared
with its observed rents.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_repeat,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    lit,
    log,
    percentile,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from marketpanel.analysis.states import with_state
from marketpanel.analysis.zip_series import fill_gaps
from marketpanel.functions.dates import month_number
from marketpanel.operators.filters import filter_calendar
from marketpanel.operators.joins import align_to_spine, join_skewed, join_lookup
from marketpanel.operators.ranks import aggregate_ranked, median
from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.skew import (
    repartition_if_large,
    partition_by_rows,
    apply_per_group,
)
from marketpanel.operators.windows import (
    date_ordered_window,
    lag_months,
    so_far,
    full_series_window,
)
from marketpanel.schemas import DATE, MARKET, MARKET_MONTH, ZIP_SERIES
from marketpanel.settings import Calendar
from marketpanel.storage.scratch import materialize, store_with_metrics

# Larger monthly log changes are treated as decimal point errors and excluded from the path.
MAX_PLAUSIBLE_CHANGE = 0.25
# Prior weight, in ZIPs, given to the parent region when estimating a region's mean change.
PRIOR_ZIPS = 0.5
# Number of observations used to compute a ZIP's median offset from the path.
ANCHOR_RENTS = 5


def _with_changes(rents: DataFrame) -> DataFrame:
    log_change = log(col("rent") / lag_months("rent", 1, ZIP_SERIES))
    valid_change = when(F.abs("change") <= MAX_PLAUSIBLE_CHANGE, col("change"))
    return rents.withColumn("change", log_change).withColumn("change", valid_change)


def _shrink_to_prior(prior_col: str) -> Column:
    return (col("total") + PRIOR_ZIPS * col(prior_col)) / (col("changes") + PRIOR_ZIPS)


def _aggregate_monthly_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*MARKET_MONTH).agg(
        count("*").alias("zips"),
        count("change").alias("changes"),
        F.sum("change").alias("total"),
    )


def compute_market_paths(
    changes: DataFrame,
    markets: DataFrame,
    calendar: Calendar,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute the ZIP count, mean log ``step`` and cumulative ``path`` per market and month."""
    row_count = markets.count() * calendar.months
    monthly_totals = apply_per_group(
        changes, MARKET_MONTH, _aggregate_monthly_changes, sized_by
    )
    aligned_df = align_to_spine(
        markets.select(*MARKET), calendar, [monthly_totals], row_count
    ).fillna(0)
    market_totals = materialize(
        with_state(repartition_if_large(aligned_df, MARKET, row_count), markets)
    )
    sum_exprs = (F.sum("changes").alias("changes"), F.sum("total").alias("total"))
    state_totals = market_totals.groupBy("state_code", DATE).agg(*sum_exprs)
    nation_step = zeroifnull(try_divide("total", "changes")).alias("nation_step")
    # Safe to broadcast: the national aggregate has one row per calendar month.
    nation_steps = broadcast(
        state_totals.groupBy(DATE).agg(*sum_exprs).select(DATE, nation_step)
    )
    state_steps = state_totals.join(nation_steps, DATE).select(
        "state_code", DATE, _shrink_to_prior("nation_step").alias("state_step")
    )
    market_steps = join_lookup(market_totals, state_steps, ["state_code", DATE])
    market_steps = repartition_if_large(
        market_steps.withColumn("step", _shrink_to_prior("state_step")),
        MARKET,
        row_count,
    )
    path = F.sum("step").over(so_far(MARKET)).alias("path")
    return materialize(
        market_steps.select(*MARKET_MONTH, "zips", "changes", "step", path)
    )


def _compute_leave_one_out_offsets(
    changes: DataFrame, paths: DataFrame, row_count: int
) -> DataFrame:
    """Compute each rent's log offset (``distance``) from the market path excluding its own ZIP."""
    zip_influence = (col("change") - col("step")) / (col("changes") + PRIOR_ZIPS - 1)
    leave_one_out_path = col("path") - zeroifnull(
        F.sum("own_pull").over(so_far(ZIP_SERIES))
    )
    row_number = F.row_number().over(date_ordered_window(ZIP_SERIES))
    # Reuse the per-key row counts in paths to detect hot join keys without another shuffle.
    join_keys = paths.select(
        *MARKET_MONTH, explode(array_repeat(lit(0), expr("int(zips)")))
    )
    joined_df = join_skewed(
        changes,
        paths.hint("merge"),
        MARKET_MONTH,
        sized_by=join_keys,
        row_count=row_count,
    )
    # Derive these first so the following shuffle and sort carry two columns instead of four.
    influence_df = joined_df.withColumns(
        {"own_pull": zip_influence, "has_peers": col("zips") > 1}
    )
    return partition_by_rows(influence_df, ZIP_SERIES, row_count).select(
        *ZIP_SERIES,
        DATE,
        "has_peers",
        (log("rent") - leave_one_out_path).alias("distance"),
        (row_number <= ANCHOR_RENTS).alias("is_early"),
        (
            row_number > count("*").over(full_series_window(ZIP_SERIES)) - ANCHOR_RENTS
        ).alias("is_late"),
    )


def _years_back(months: Column) -> Column:
    return floor((months - 1) / 12).cast("int")


def _estimate_error_margins(
    offsets: DataFrame, calendar: Calendar, coverage: float
) -> dict[bool, Column]:
    """Return the ``coverage`` quantile of absolute log error per horizon year, by ``has_peers``."""
    window = full_series_window(ZIP_SERIES)
    is_late = col("is_late")
    anchor_offset = percentile(when(is_late, col("distance")), 0.5).over(window)
    simulated_entry = F.min(when(is_late, month_number())).over(window)
    errors = offsets.withColumns(
        {
            "error": F.abs(col("distance") - anchor_offset),
            "years": _years_back(simulated_entry - month_number()),
        }
    ).filter(~is_late)
    # Bin errors in 0.1% increments to keep the groups small and the result deterministic.
    error_bin = (ceil(col("error") * 1000) / 1000).alias("step")
    histogram = errors.groupBy("has_peers", "years", error_bin).agg(
        count("*").alias("rows")
    )
    margins = histogram.groupBy("has_peers", "years").agg(
        percentile("step", coverage, col("rows"))
    )
    # Safe to collect: at most two rows per year of the calendar.
    margin_lookup = {
        (has_peers, years): margin for has_peers, years, margin in margins.collect()
    }

    def build_margin_array(has_peers: bool) -> Column:
        yearly_margins = (
            margin_lookup.get((has_peers, years))
            or margin_lookup.get((not has_peers, years), 0.0)
            for years in range(calendar.months // 12 + 1)
        )
        return lit(list(accumulate(yearly_margins, max)) if margin_lookup else []).cast(
            "array<double>"
        )

    return {has_peers: build_margin_array(has_peers) for has_peers in (True, False)}


def backcast_rents(
    rents: DataFrame,
    markets: DataFrame,
    calendar: Calendar,
    coverage: float = 0.9,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Estimate rent and a prediction interval for each calendar month before a series starts.

    ``peer_zips`` is the number of ZIPs in the market that reported that month. The interval should
    contain the true rent with probability ``coverage``; it is null if no ZIP has enough history to
    backtest. ``sized_by`` is a cheaper proxy for ``rents``, with market and month columns and
    roughly the same row count.
    """
    changes = _with_changes(filter_calendar(rents, calendar))
    paths = compute_market_paths(changes, markets, calendar, sized_by)
    rent_row_count, path_row_count = paths.agg(
        zeroifnull(F.sum("zips")), count("*")
    ).first()
    offsets = materialize(
        _compute_leave_one_out_offsets(changes, paths, rent_row_count + path_row_count)
    )
    by_series = partition_by_rows(offsets, ZIP_SERIES, rent_row_count)
    margins = _estimate_error_margins(by_series, calendar, coverage)

    series_starts = (
        offsets.filter("is_early")
        .groupBy(*ZIP_SERIES)
        .agg(F.min(DATE).alias("entry"), F.median("distance").alias("distance"))
        .filter(col("entry") > calendar.first_month)
    )
    missing_months = month_number("entry") - month_number(lit(calendar.first_month))
    series_starts, metrics = store_with_metrics(
        materialize, series_starts, rows=zeroifnull(F.sum(missing_months))
    )
    months_back = col("months_before_entry")
    margin_array = when(col("zips") > 0, margins[True]).otherwise(margins[False])
    margin = get(margin_array, _years_back(months_back))
    log_estimate = col("path") + col("distance")
    exploded_df = series_starts.withColumn(
        "months_before_entry", explode(sequence(lit(1), missing_months))
    )
    spine = exploded_df.withColumn(DATE, add_months("entry", -months_back))
    row_count = metrics["rows"] + path_row_count
    return join_skewed(
        spine, paths.hint("merge"), MARKET_MONTH, row_count=row_count
    ).select(
        *ZIP_SERIES,
        DATE,
        months_back,
        col("zips").alias("peer_zips"),
        F.round(exp(log_estimate), 2).alias("estimated_rent"),
        F.round(exp(log_estimate - margin), 2).alias("rent_low"),
        F.round(exp(log_estimate + margin), 2).alias("rent_high"),
    )


def compute_balanced_medians(
    rents: DataFrame, backcast: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute each market's exact monthly median as if all its ZIPs had reported from the start.

    Months before a ZIP's entry are backcast and its gaps are interpolated, so the median doesn't
    jump when a new ZIP appears. ``estimated_zips`` counts the imputed rents.
    """
    filled_df = fill_gaps(rents, calendar).selectExpr(
        *MARKET_MONTH,
        "interpolated_rent AS estimated_rent",
        "rent IS NOT NULL AS observed",
    )
    panel = materialize(
        union_by_name([filled_df, backcast])
        .select(filled_df.columns)
        .filter("estimated_rent IS NOT NULL")
    )
    zip_count = count("*")
    return aggregate_ranked(
        panel,
        MARKET_MONTH,
        "estimated_rent",
        ranked=[median("estimated_rent").alias("median_rent")],
        plain=[
            zip_count.alias("zip_count"),
            (zip_count - count_if("observed")).alias("estimated_zips"),
        ],
    )
