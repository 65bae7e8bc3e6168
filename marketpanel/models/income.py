"""Nowcast household income for years whose county estimates are not yet published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, isnotnull, lag

from marketpanel.functions.arithmetic import clip, positive_or_null
from marketpanel.models.features import Momentum, log_percent, with_momentum
from marketpanel.models.linear import fit_huber
from marketpanel.operators.reshape import union_by_name
from marketpanel.schemas import CPI, DATE, INCOME, LABOR_FORCE, RENT
from marketpanel.session import run_concurrently
from marketpanel.storage.scratch import materialize

# Monthly indicators that are published well before the same year's income estimates.
INDICATORS = {
    "rent_12m": Momentum(RENT, 12, 15),
    "labor_12m": Momentum(LABOR_FORCE, 12, 8),
    "cpi_12m": Momentum(CPI, 12, 15),
}
# Cap on annual income growth, in percent. Larger changes indicate a different source county.
GROWTH_LIMIT = 15


def nowcast_income(monthly_df: DataFrame, target_years: Sequence[int]) -> DataFrame:
    """Estimate each market's target-year income by applying predicted growth to the prior year.

    Each target year has its own model, trained across markets on earlier years only. Predictions
    for an already published year are therefore an out-of-sample backtest.
    """
    yearly_df = (
        with_momentum(monthly_df, INDICATORS)
        .groupBy("market_id", F.year(DATE).alias("target_year"))
        .agg(
            F.max(positive_or_null(col(INCOME))).alias("actual_income"),
            *(avg(indicator).alias(indicator) for indicator in INDICATORS),
        )
    )
    previous_income = lag("actual_income").over(
        Window.partitionBy("market_id").orderBy("target_year")
    )
    examples = materialize(
        yearly_df.withColumn("previous_income", previous_income).filter(
            "previous_income IS NOT NULL"
        )
    )
    growth = clip(
        log_percent("actual_income") - log_percent("previous_income"), GROWTH_LIMIT
    )

    def nowcast_year(year: int) -> DataFrame:
        train_df = examples.filter(
            (col("target_year") < year) & isnotnull("actual_income")
        )
        predicted_growth = clip(
            fit_huber(train_df, list(INDICATORS), growth).score, GROWTH_LIMIT
        )
        return examples.filter(col("target_year") == year).select(
            "market_id",
            "target_year",
            "previous_income",
            "actual_income",
            (col("previous_income") * exp(predicted_growth / 100)).alias(
                "predicted_income"
            ),
        )

    return union_by_name(
        run_concurrently(monthly_df.sparkSession, nowcast_year, target_years)
    )
