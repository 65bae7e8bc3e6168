"""Additive decomposition of changes in a market's rent burden and affordability index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log

from marketpanel.functions.arithmetic import weighted_score
from marketpanel.marts.derived import with_scores
from marketpanel.operators.filters import filter_all_not_null
from marketpanel.operators.skew import repartition_if_large
from marketpanel.operators.windows import lag_months
from marketpanel.schemas import INCOME, MARKET, MARKET_MONTH, RENT
from marketpanel.settings import STANDARD_WEIGHTS, IndexWeights


def compute_index_attribution(
    affordability: DataFrame, weights: IndexWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Compute the unrounded 12-month index change and each component's contribution in points."""
    contributions = {
        f"{name}_points": (col(name) - lag_months(name, 12, MARKET)) * weight
        for name, weight in weights._asdict().items()
    }
    attribution = filter_all_not_null(
        with_scores(affordability).withColumns(contributions), list(contributions)
    )
    index_change = weighted_score(dict.fromkeys(contributions, 1.0), digits=None)
    return attribution.select(
        *MARKET_MONTH, index_change.alias("index_change"), *contributions
    )


def compute_burden_attribution(
    burden: DataFrame, same_zip_index: DataFrame, estimated_rows: int = 0
) -> DataFrame:
    """Decompose the 12-month change in rent burden, in log percent, into three effects.

    ``rent_effect`` is same-ZIP rent growth, and ``income_effect`` is the offset from income growth.
    ``mix_effect`` is the residual change in median rent, e.g. from more expensive ZIPs entering the
    feed. Pass ``estimated_rows``, an approximate upper bound on input rows, to limit task size.
    """

    def yoy_log_change(column: str) -> Column:
        return 100 * log(col(column) / lag_months(column, 12, MARKET))

    valid_burden = burden.filter((col(RENT) > 0) & (col(INCOME) > 0))
    valid_burden, rent_index = (
        repartition_if_large(df, MARKET_MONTH, estimated_rows)
        for df in (valid_burden, same_zip_index)
    )
    attribution = repartition_if_large(
        valid_burden.join(rent_index, list(MARKET_MONTH)), MARKET, estimated_rows
    ).select(
        *MARKET_MONTH,
        (yoy_log_change(RENT) - yoy_log_change(INCOME)).alias("burden_change"),
        yoy_log_change("rent_index").alias("rent_effect"),
        (yoy_log_change(RENT) - yoy_log_change("rent_index")).alias("mix_effect"),
        (0 - yoy_log_change(INCOME)).alias("income_effect"),
    )
    return filter_all_not_null(attribution, ["burden_change"])
