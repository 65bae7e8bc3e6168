"""Predict the risk that a market below the rent burden threshold exceeds it a year later."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from marketpanel.functions.arithmetic import clip
from marketpanel.marts.derived import with_burden
from marketpanel.models.evaluation import EvaluationResult, area_under_curve
from marketpanel.models.features import Momentum, with_momentum
from marketpanel.models.linear import fit_logistic
from marketpanel.operators.windows import lag_months
from marketpanel.schemas import (
    DATE,
    INCOME,
    LABOR_FORCE,
    MARKET,
    MARKET_MONTH,
    PERMITS,
    RENT,
)
from marketpanel.settings import BURDEN_LIMIT, shift_month
from marketpanel.storage.scratch import materialize

HORIZON_MONTHS = 12
MOMENTUM = {
    "rent_3m": Momentum(RENT, 3, 10),
    "rent_12m": Momentum(RENT, 12, 15),
    "income_12m": Momentum(INCOME, 12, 10),
    "labor_12m": Momentum(LABOR_FORCE, 12, 6),
    "permits_12m": Momentum(PERMITS, 12, 50),
}
# Cap on percentage points below the threshold; additional headroom doesn't reduce the risk.
HEADROOM_LIMIT = 8


def predict_crossing_risk(monthly_df: DataFrame, test_from: date) -> EvaluationResult:
    """Predict the crossing probability for below-threshold months on or after ``test_from``.

    A single model is trained on the months whose one-year outcome was known before ``test_from``.
    """
    above_threshold_col = "is_above_30_pct_threshold"
    labeled_df = with_burden(with_momentum(monthly_df, MOMENTUM)).withColumns(
        {
            "crossed": lag_months(above_threshold_col, -HORIZON_MONTHS, MARKET),
            "headroom": clip(
                100 * BURDEN_LIMIT - col("rent_burden_pct"), HEADROOM_LIMIT
            ),
        }
    )
    output_cols = [*MARKET_MONTH, "rent_burden_pct", "crossed"]
    features = ["headroom", *MOMENTUM]
    examples = materialize(
        labeled_df.filter(~col(above_threshold_col)).select(*output_cols, *features)
    )

    in_train_period = col(DATE) < shift_month(test_from, -HORIZON_MONTHS)
    train_df = examples.filter(in_train_period & isnotnull("crossed"))
    model = fit_logistic(train_df, features, col("crossed"))
    test_df = examples.filter(col(DATE) >= test_from)
    predictions = test_df.select(*output_cols, model.probability.alias("probability"))
    return EvaluationResult(
        predictions,
        {"area_under_curve": area_under_curve(predictions, "probability", "crossed")},
    )
