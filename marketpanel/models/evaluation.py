"""Evaluate model predictions on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, least, lit, when

from marketpanel.operators.ranks import rank_large_groups
from marketpanel.schemas import Table
from marketpanel.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Predictions and their held-out scores. A score is None if there was too little test data."""

    predictions: DataFrame
    scores: Mapping[str, float | None]

    def report(self, warehouse: Warehouse, model_name: str) -> DataFrame:
        """Log the scores, write them to ``<model_name>_scores``, and return the predictions."""
        log.info("%s: %s", model_name, dict(self.scores))
        table = Table(
            f"{model_name}_scores", {"metric": "string", "value": "double"}, ("metric",)
        )
        warehouse.replace(table, table.of(warehouse.spark, list(self.scores.items())))
        return self.predictions


def capped_mae(actual: Column, predicted: Column, cap: float) -> Column:
    """Return the mean absolute error, with each row's error capped at ``cap``."""
    return avg(least(F.abs(actual - predicted), lit(cap)))


def area_under_curve(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute the exact ROC AUC from score ranks, using the average rank for ties."""
    ranked_df = rank_large_groups(
        df.filter(isnotnull(label_col)).select(score_col, label_col), [], score_col
    )
    midrank = (col("smaller") + col("peers") - col("larger") + 1) / 2
    is_positive = col(label_col)
    mean_rank, positives, negatives = ranked_df.agg(
        avg(when(is_positive, midrank)), count_if(is_positive), count_if(~is_positive)
    ).first()
    return (
        (mean_rank - (positives + 1) / 2) / negatives
        if positives and negatives
        else None
    )
