"""Per-market rent growth regressions and a forecasting model pooled across all markets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketpanel.functions.arithmetic import clip
from marketpanel.marts.derived import with_short_term_growth
from marketpanel.models.evaluation import EvaluationResult, capped_mae
from marketpanel.models.features import Momentum, with_momentum
from marketpanel.models.linear import fit_huber, fit_ols_by_key
from marketpanel.operators.filters import filter_all_not_null
from marketpanel.operators.ranks import median, rank_value_counts
from marketpanel.schemas import (
    CPI,
    DATE,
    LABOR_FORCE,
    MARKET,
    MARKET_MONTH,
    PERMITS,
    RENT,
)
from marketpanel.storage.scratch import materialize

GROWTH = "rent_growth_3m_pct"
PREDICTORS = {
    "rent_coef": "rent_growth_lag_3m",
    "employment_coef": "employment_growth_lag_3m",
    "permit_coef": "permit_growth_lag_3m",
}

HORIZON_MONTHS = 3
FEATURES = {
    "rent_1m": Momentum(RENT, 1, 3),
    "rent_3m": Momentum(RENT, 3, 5),
    "rent_12m": Momentum(RENT, 12, 15),
    "labor_3m": Momentum(LABOR_FORCE, 3, 3),
    "labor_12m": Momentum(LABOR_FORCE, 12, 6),
    "cpi_3m": Momentum(CPI, 3, 5),
    "permits_12m": Momentum(PERMITS, 12, 50),
}
# Quarterly growth beyond this percentage reflects a coverage change or bad data, not a market move.
GROWTH_LIMIT = 10
ERROR_CAP = 5.0


def fit_growth_regression(supply: DataFrame, min_rows: int = 24) -> DataFrame:
    """Fit a per-market OLS regression of rent growth on the three lagged growth rates."""
    complete_rows = filter_all_not_null(supply, [GROWTH, *PREDICTORS.values()])
    return fit_ols_by_key(complete_rows, MARKET, GROWTH, PREDICTORS).filter(
        col("row_count") >= min_rows
    )


def forecast_growth(monthly: DataFrame, test_from: date) -> EvaluationResult:
    """Forecast rent growth from ``test_from`` onward with one model trained on earlier months.

    Features are lagged by at least three months to prevent leakage. The model is evaluated against
    two baselines: the training median and the market's own previous growth.
    """
    features = with_short_term_growth(
        with_momentum(monthly, FEATURES, delay=HORIZON_MONTHS)
    )
    renamed = features.withColumnsRenamed(
        {GROWTH: "actual", "rent_growth_lag_3m": "previous"}
    )
    labeled = filter_all_not_null(renamed, ["actual", "previous"])
    dataset = materialize(
        labeled.select(*MARKET_MONTH, "actual", "previous", *FEATURES)
    )
    actual = col("actual")
    train_set = dataset.filter(col(DATE) < test_from)
    model = fit_huber(train_set, list(FEATURES), clip(actual, GROWTH_LIMIT))
    test_set = dataset.filter(col(DATE) >= test_from).withColumn(
        "predicted", model.score
    )

    (train_median,) = (
        rank_value_counts(train_set, [], "actual").agg(median("actual")).first()
    )
    forecasts = {
        "model_loss": col("predicted"),
        "median_baseline_loss": lit(train_median or 0.0),
        "previous_growth_baseline_loss": col("previous"),
    }
    losses = test_set.agg(
        *(
            capped_mae(actual, forecast, ERROR_CAP).alias(name)
            for name, forecast in forecasts.items()
        )
    )
    return EvaluationResult(
        test_set.select(*MARKET_MONTH, "actual", "predicted"), losses.first().asDict()
    )
