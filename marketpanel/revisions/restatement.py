"""Measure how data for later months restates earlier affordability scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketpanel.functions.arithmetic import round_half_away, weighted_score
from marketpanel.marts.derived import with_scores
from marketpanel.schemas import DATE, MARKET_MONTH
from marketpanel.settings import STANDARD_WEIGHTS


def index_restatement(affordability: DataFrame, earlier_as_of: date) -> DataFrame:
    """Compare each month's current index with one computed from data up to ``earlier_as_of``.

    A month's components do not depend on later data, so only their scaling is recomputed.
    """
    rescored = with_scores(affordability.filter(col(DATE) <= earlier_as_of))
    comparison = rescored.select(
        *MARKET_MONTH,
        weighted_score(STANDARD_WEIGHTS._asdict(), digits=1).alias("earlier_index"),
        col("affordability_index").alias("current_index"),
    )
    change = round_half_away(col("current_index") - col("earlier_index"), 1)
    return comparison.withColumn("change", change)
