"""Jointly forecast rent, income, CPI and supply, then derive rent burden and the index.

A single vector autoregression (VAR) of the four yearly growth rates is pooled across all markets
and shrunk towards a random walk with drift, so the same method works for any number of markets.
Its process noise has a local and a national component. Each market's history then runs through a
Kalman filter, which handles any pattern of missing values: unpublished income is inferred from the
observed rent, CPI and supply, and that uncertainty propagates to the prediction intervals. Finally,
a rolling-origin backtest compares forecasts from every earlier year with the actuals, and intervals
with insufficient coverage are widened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    log,
    median,
    percentile,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from marketpanel.functions.arithmetic import clip, positive_or_null, safe_rate
from marketpanel.functions.dates import month_number
from marketpanel.marts.derived import (
    COMPONENTS,
    INVERTED_COMPONENTS,
    compute_index_components,
)
from marketpanel.models.growth_filter import StateEstimate, TransitionModel
from marketpanel.operators.filters import filter_calendar
from marketpanel.operators.skew import repartition_for_compute
from marketpanel.schemas import CPI, INCOME, LABOR_FORCE, PERMITS, RENT
from marketpanel.session import task_function
from marketpanel.settings import BURDEN_LIMIT, STANDARD_WEIGHTS, Calendar, shift_month
from marketpanel.storage.scratch import materialize

# Maximum absolute yearly log growth per variable. Larger values are clipped as feed errors.
GROWTH_LIMITS = {"rent": 0.25, "income": 0.15, "cpi": 0.25, "supply_response_rate": 1.0}
VARIABLES = tuple(GROWTH_LIMITS)
NUM_VARIABLES = len(VARIABLES)

# Priors per variable: yearly log growth, and the standard deviations of market-specific (local)
# shocks and of shocks common to all markets (national).
PRIOR_DRIFTS = (0.03, 0.03, 0.03, 0.0)
LOCAL_SHOCKS = (0.02, 0.02, 0.001, 0.2)
NATIONAL_SHOCKS = (0.03, 0.02, 0.015, 0.15)
# Prior strength, as pseudo-counts of market-years and of national years.
PRIOR_MARKET_YEARS = 12
PRIOR_YEARS = 10

RIDGE_PENALTY = 0.05
MAX_PERSISTENCE = 0.9
NUM_DRAWS = 1000
MARKETS_PER_BATCH = 250

BURDEN_INTERVAL = ("burden_low", "rent_burden_pct", "burden_high")
INDEX_INTERVAL = ("index_low", "affordability_index", "index_high")
FORECAST_METRICS = (
    *VARIABLES,
    *BURDEN_INTERVAL,
    "probability_above_30",
    *INDEX_INTERVAL,
)

_WEIGHTS = STANDARD_WEIGHTS._asdict()


def build_yearly_histories(monthly: DataFrame, calendar: Calendar) -> DataFrame:
    """Collect each market's log-transformed variables per 12-month period up to the as-of month."""
    years_ago = floor(
        (month_number(lit(calendar.end)) - 1 - month_number()) / 12
    ).alias("age")
    rent, income, cpi, labor_force = (
        median(positive_or_null(col(column)))
        for column in (RENT, INCOME, CPI, LABOR_FORCE)
    )
    supply = safe_rate(avg(PERMITS), labor_force, 1000)
    log_levels = array(*(log(level) for level in (rent, income, cpi, supply))).alias(
        "logs"
    )
    sorted_history = sort_array(collect_list(struct("age", "logs")), asc=False)["logs"]
    yearly = monthly.groupBy("market_id", years_ago).agg(log_levels)
    return yearly.groupBy("market_id").agg(sorted_history.alias("history"))


def _yearly_moments(histories: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-year market counts, means and covariances of lagged and current growth."""
    yearly = histories.select("history", posexplode("history").alias("year", "logs"))
    growth = {
        f"{name}_{lag}": clip(
            expr(f"history[year - {lag}][{axis}] - history[year - {lag + 1}][{axis}]"),
            limit,
        )
        for lag in (1, 0)
        for axis, (name, limit) in enumerate(GROWTH_LIMITS.items())
    }
    growth_pairs = (
        yearly.where("year >= 2").withColumns(growth).dropna(subset=list(growth))
    )
    cov_sql = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in growth for b in growth
    )
    moments = growth_pairs.groupBy("year").agg(
        count("*"), array(*map(avg, growth)), expr(f"array({cov_sql})")
    )
    # Safe to collect: at most one row per year in the calendar.
    rows = sorted(moments.collect())
    counts, means, covariances = (
        np.array([row[i] for row in rows], float) for i in (1, 2, 3)
    )
    return (
        counts,
        means.reshape(-1, 2 * NUM_VARIABLES),
        covariances.reshape(-1, 2 * NUM_VARIABLES, 2 * NUM_VARIABLES),
    )


def fit_dynamics(histories: DataFrame) -> TransitionModel:
    """Fit the VAR on all complete three-year windows, falling back to the prior if there are none.

    Persistence and local noise are estimated from cross-sectional variation within each year.
    National noise is estimated from variation between years, so its sample size is the number of
    years, regardless of the number of markets.
    """
    counts, means, covariances = _yearly_moments(histories)
    total_weight = counts.sum() + PRIOR_MARKET_YEARS
    local_prior = PRIOR_MARKET_YEARS * np.diag(np.tile(LOCAL_SHOCKS, 2) ** 2)
    joint_cov = (np.tensordot(counts, covariances, 1) + local_prior) / total_weight
    lag_cov = joint_cov[:NUM_VARIABLES, :NUM_VARIABLES]
    cross_cov = joint_cov[NUM_VARIABLES:, :NUM_VARIABLES]
    persistence = cross_cov @ np.linalg.inv(
        lag_cov + np.diag(RIDGE_PENALTY * np.diag(lag_cov))
    )
    # Cap the spectral radius to keep growth mean-reverting, even on a short, trending sample.
    persistence /= max(
        1.0, np.abs(np.linalg.eigvals(persistence)).max() / MAX_PERSISTENCE
    )
    mean = (
        counts @ means[:, NUM_VARIABLES:] + PRIOR_MARKET_YEARS * np.array(PRIOR_DRIFTS)
    ) / total_weight

    residual_op = np.hstack([-persistence, np.eye(NUM_VARIABLES)])
    shocks = (means - np.tile(mean, 2)) @ residual_op.T
    national_prior = PRIOR_YEARS * np.diag(np.square(NATIONAL_SHOCKS))
    national_cov = (shocks.T @ shocks + national_prior) / (len(shocks) + PRIOR_YEARS)
    return TransitionModel(
        mean, persistence, residual_op @ joint_cov @ residual_op.T + national_cov
    )


def _stack_histories(batch: pa.RecordBatch) -> np.ndarray:
    """Stack histories into a (market, year, variable) array, left-padding shorter ones with NaN."""
    lengths = batch["history"].value_lengths().to_numpy()
    values = batch["history"].flatten().flatten().to_numpy(zero_copy_only=False)
    stacked = np.full((len(batch), lengths.max(), NUM_VARIABLES), np.nan)
    stacked[np.arange(lengths.max(), 0, -1) <= lengths[:, None]] = values.reshape(
        -1, NUM_VARIABLES
    )
    return stacked


def _log_burden_moments(state: StateEstimate) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of log rent minus log income (variables 0 and 1)."""
    mean, covariance = state
    variance = covariance[:, 0, 0] + covariance[:, 1, 1] - 2 * covariance[:, 0, 1]
    return mean[:, 0] - mean[:, 1], np.sqrt(variance)


@task_function
def _backtest(
    dynamics: TransitionModel, years: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield absolute standardized log-burden forecast errors for each origin year and horizon."""
    for batch in batches:
        histories = _stack_histories(batch)
        actuals = (histories[:, :, 0] - histories[:, :, 1]).T
        for origin, state in enumerate(dynamics.follow(histories)):
            eval_pairs = zip(actuals[origin + 1 :], dynamics.ahead(state, years))
            for horizon, (actual, forecast) in enumerate(eval_pairs, start=1):
                log_mean, log_std = _log_burden_moments(forecast)
                errors = (abs(actual - log_mean) / log_std)[
                    ~np.isnan(actual + actuals[origin])
                ]
                horizons = np.full(len(errors), horizon)
                yield pa.record_batch(
                    {"years_ahead": horizons, "miss": errors.round(2)}
                )


def _calibrate_interval_scales(
    histories: DataFrame, dynamics: TransitionModel, years: int, coverage: float
) -> list[float]:
    """Return the interval scale (at least 1) each horizon needs for ``coverage`` in a backtest."""
    backtest = partial(_backtest, dynamics, years)
    errors = histories.mapInArrow(backtest, "years_ahead long, miss double")
    quantiles = dict(
        errors.groupBy("years_ahead").agg(percentile("miss", coverage)).collect()
    )
    z_critical = NormalDist().inv_cdf((1 + coverage) / 2)
    return [
        max(quantiles.get(horizon, 0.0) / z_critical, 1.0)
        for horizon in range(1, years + 1)
    ]


def _compute_index(draws: np.ndarray, ranges: pa.StructArray) -> np.ndarray:
    """Compute the index, scaling components to historical ranges and clipping scores to 0-100."""
    levels, growth_factors = (
        dict(zip(VARIABLES, half)) for half in np.split(np.exp(draws), 2)
    )
    components = {
        "burden": levels["rent"] * 12 / levels["income"] * 100,
        "cpi": (growth_factors["cpi"] - 1) * 100,
        "income": (growth_factors["income"] - 1) * 100,
        "supply": levels["supply_response_rate"],
    }
    index = 0.0
    for name, weight in _WEIGHTS.items():
        lower, upper = (
            ranges.field(name).flatten().to_numpy().reshape(-1, 2, 1).swapaxes(0, 1)
        )
        width = np.where(upper > lower, upper - lower, np.nan)
        score = np.clip((components[name] - lower) / width, 0, 1)
        index = index + 100 * weight * (
            1 - score if name in INVERTED_COMPONENTS else score
        )
    return index


def _compute_forecast_metrics(
    state: StateEstimate, ranges: pa.StructArray, coverage: float
) -> dict[str, np.ndarray]:
    """Compute one year's ``FORECAST_METRICS``. Burden is log-normal; only the index is sampled."""
    mean, covariance = state
    quantiles = [(1 - coverage) / 2, 0.5, (1 + coverage) / 2]
    log_mean, log_std = _log_burden_moments(state)
    burdens = (
        1200 * np.exp(log_mean + NormalDist().inv_cdf(q) * log_std) for q in quantiles
    )
    threshold_z = (np.log(BURDEN_LIMIT / 12) - log_mean) / log_std
    # Use the same antithetic draws for every market so results don't depend on partitioning.
    shocks = np.random.default_rng(0).standard_normal(
        (2 * NUM_VARIABLES, NUM_DRAWS // 2)
    )
    cholesky_factor = np.linalg.cholesky(covariance + 1e-9 * np.eye(2 * NUM_VARIABLES))
    draws = (
        mean[:, :, None] + cholesky_factor @ np.hstack([shocks, -shocks])
    ).swapaxes(0, 1)
    return {
        **dict(zip(VARIABLES, np.exp(mean.T))),
        **dict(zip(BURDEN_INTERVAL, burdens)),
        "probability_above_30": np.vectorize(math.erfc)(threshold_z / math.sqrt(2)) / 2,
        **dict(
            zip(
                INDEX_INTERVAL,
                np.quantile(_compute_index(draws, ranges), quantiles, axis=1),
            )
        ),
    }


@task_function
def _project_batches(
    dynamics: TransitionModel,
    widening: list[float],
    coverage: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tables = (pa.Table.from_batches([batch]) for batch in batches)
    for markets in (
        chunk for table in tables for chunk in table.to_batches(MARKETS_PER_BATCH)
    ):
        histories = _stack_histories(markets)
        *_, latest_state = dynamics.follow(histories)
        unobserved_mask = np.tile(np.isnan(histories).all(axis=1), 2)
        for step, (mean, covariance) in enumerate(
            dynamics.ahead(latest_state, len(widening))
        ):
            state = (
                np.where(unobserved_mask, np.nan, mean),
                covariance * widening[step] ** 2,
            )
            metrics = _compute_forecast_metrics(state, markets["ranges"], coverage)
            yield pa.record_batch(
                {
                    "market_id": markets["market_id"],
                    "years_ahead": np.full(len(markets), step + 1, np.int32),
                    **{
                        name: pa.array(metrics[name], from_pandas=True)
                        for name in FORECAST_METRICS
                    },
                }
            )


def _component_ranges(monthly: DataFrame) -> DataFrame:
    """Return the per-market min and max that the mart uses to scale each index component."""
    components = {name: zeroifnull(column) for name, column in COMPONENTS.items()}
    bounds = (
        array(F.min(value), F.max(value)).alias(name)
        for name, value in components.items()
    )
    return (
        compute_index_components(monthly)
        .groupBy("market_id")
        .agg(struct(*bounds).alias("ranges"))
    )


def project_affordability(
    monthly: DataFrame, calendar: Calendar, years: int = 2, coverage: float = 0.9
) -> DataFrame:
    """Forecast each market's metrics for the next ``years`` 12-month periods, with intervals.

    ``period_end`` is the last month of a period. Every market with any rent burden history is
    forecast; its index is null where the mart's index is null. Rows after the calendar are ignored.
    """
    monthly = materialize(filter_calendar(monthly, calendar).drop("zip_count"))
    histories = materialize(build_yearly_histories(monthly, calendar))
    dynamics = fit_dynamics(histories)
    markets = histories.join(_component_ranges(monthly), "market_id")
    metrics_schema = ", ".join(f"{name} double" for name in FORECAST_METRICS)
    forecasts = repartition_for_compute(markets, "market_id").mapInArrow(
        partial(
            _project_batches,
            dynamics,
            _calibrate_interval_scales(histories, dynamics, years, coverage),
            coverage,
        ),
        f"market_id bigint, years_ahead int, {metrics_schema}",
    )
    period_end = add_months(lit(shift_month(calendar.end, -1)), col("years_ahead") * 12)
    return forecasts.where("rent_burden_pct IS NOT NULL").select(
        "market_id",
        "years_ahead",
        period_end.alias("period_end"),
        *(F.round(name, 4).alias(name) for name in FORECAST_METRICS),
    )
