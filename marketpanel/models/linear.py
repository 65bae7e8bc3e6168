"""Linear models, fitted either across all rows with MLlib or separately per key in SQL."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    lit,
    try_divide,
    var_pop,
    when,
)

from marketpanel.functions.statistics import is_non_constant

log = logging.getLogger(__name__)

# Task completion order affects the last digits of a fit, so round for reproducibility.
COEFFICIENT_DIGITS = 4
# The ridge penalty is REG_PARAM + 1 / num_examples, so small samples are regularized more.
REG_PARAM = 0.001

# A predictor is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    @property
    def score(self) -> Column:
        """The linear predictor as a native column expression."""
        terms = (col(feature) * weight for feature, weight in self.coefficients.items())
        return sum(terms, lit(self.intercept))

    @property
    def probability(self) -> Column:
        """The predicted probability, treating the score as log odds."""
        return 1 / (1 + exp(-self.score))


def _fit(
    estimator, train_df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(
        assembled_df.select("features", label.cast("double").alias("label"))
    )
    intercept, *weights = (
        round(float(value), COEFFICIENT_DIGITS)
        for value in (
            model.intercept,
            *model.coefficients,
        )
    )
    return LinearModel(intercept, dict(zip(features, weights)))


def _intercept_only_model(intercept: float, num_examples: int) -> LinearModel:
    log.warning(
        "the target doesn't vary in %d examples, so the model is a constant",
        num_examples,
    )
    return LinearModel(intercept, {})


def fit_huber(
    train_df: DataFrame, features: Sequence[str], target: Column
) -> LinearModel:
    """Fit a regression with Huber loss, which is robust to the feeds' occasional 10x errors."""
    num_examples, mean, has_variance = train_df.agg(
        count("*"), avg(target), is_non_constant(target)
    ).first()
    if not has_variance:
        return _intercept_only_model(
            round(mean or 0.0, COEFFICIENT_DIGITS), num_examples
        )
    estimator = LinearRegression(loss="huber", regParam=REG_PARAM + 1 / num_examples)
    return _fit(estimator, train_df, features, target)


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression for a boolean ``label``."""
    positives, negatives = train_df.agg(count_if(label), count_if(~label)).first()
    num_examples = positives + negatives
    if not (positives and negatives):
        return _intercept_only_model(
            math.log((positives + 1) / (negatives + 1)), num_examples
        )
    return _fit(
        LogisticRegression(regParam=REG_PARAM + 1 / num_examples),
        train_df,
        features,
        label,
    )


def fit_ols_by_key(
    df: DataFrame, keys: Sequence[str], target: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Fit OLS per key, returning ``row_count``, ``intercept``, coefficients and ``r_squared``.

    ``predictors`` maps coefficient names to columns. A single aggregation computes each key's
    covariance matrix, and Gauss-Jordan elimination on those columns solves all keys at once. The
    fit is null where the predictors and the intercept are linearly dependent.
    """
    columns = [*predictors.values(), target]
    indices = range(len(columns))
    target_idx = len(predictors)

    def cell(row: int, column: int) -> Column:
        return col(f"cell_{row}_{column}")

    matrix_df = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *(avg(column).alias(f"mean_{i}") for i, column in enumerate(columns)),
        *(
            when(is_non_constant(column), var_pop(column)).alias(f"spread_{i}")
            for i, column in enumerate(columns)
        ),
        *(
            covar_pop(columns[min(i, j)], columns[max(i, j)]).alias(f"cell_{i}_{j}")
            for i in indices
            for j in indices
        ),
    )
    for p in range(target_idx):
        pivot = when(
            cell(p, p) > col(f"spread_{p}") * COLLINEARITY_TOLERANCE, cell(p, p)
        )
        pivot_row = {j: cell(p, j) / pivot for j in indices[p + 1 :]}
        matrix_df = matrix_df.withColumns(
            {
                f"cell_{i}_{j}": value if i == p else cell(i, j) - cell(i, p) * value
                for j, value in pivot_row.items()
                for i in indices
            }
        )
    slopes = [cell(i, target_idx) for i in range(target_idx)]
    mean_contribution = sum(slope * col(f"mean_{i}") for i, slope in enumerate(slopes))
    return matrix_df.select(
        *keys,
        "row_count",
        (col(f"mean_{target_idx}") - mean_contribution).alias("intercept"),
        *(slope.alias(name) for name, slope in zip(predictors, slopes)),
        (
            1 - try_divide(cell(target_idx, target_idx), col(f"spread_{target_idx}"))
        ).alias("r_squared"),
    )
