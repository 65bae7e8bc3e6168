"""A document quality classifier trained without negative labels.

Uses positive-unlabelled (PU) learning (Kiryo et al., 2017): the corpus is a mixture of positives
and negatives, so the negative risk is the risk on the corpus minus the positives' contribution.
That estimate is unbiased, but overfitting can drive it below zero, so it is clamped at zero. The
class prior (the fraction of positives) comes from best-bin estimation (Garg et al., 2021).

Features, the prior and the scores cover every document. The weights are fitted on a bounded sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, lit, when

from marketpanel.llm.corpus import text_or_empty, uniform
from marketpanel.llm.lookups import sparse_lookup_join
from marketpanel.llm.text_features import NUM_FEATURES, text_features
from marketpanel.storage.scratch import materialize

MAX_TRAINING_ROWS = 20_000
REG_PARAM = 1e-4
TRAINING_STEPS = 600
LEARNING_RATE = 0.05

_SCORE_BINS = 2000


@dataclass(frozen=True)
class LogisticScorer:
    """A logistic model that scores the ``features`` column."""

    weights: tuple[float, ...]
    bias: float

    def column(self) -> Column:
        """Return the score, from 0 to 1, as a column expression."""
        terms = (col("features")[i] * weight for i, weight in enumerate(self.weights))
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sample_features(df: DataFrame, limit: int) -> np.ndarray:
    """Collect the features of up to ``limit`` hash-sampled rows, filtering before the sort."""
    draws_df = df.select(uniform("doc_id", "features").alias("draw"), "features")
    sampled_df = draws_df.filter(col("draw") < 1.1 * limit / max(df.count(), 1))
    features = sampled_df.orderBy("draw").limit(limit).toArrow()["features"]
    return pc.list_flatten(features).to_numpy().astype(float).reshape(-1, NUM_FEATURES)


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive-versus-unlabelled logistic regression, which ranks documents by quality."""
    features = np.vstack([positives, unlabelled])
    sizes = [len(positives), len(unlabelled)]
    labels = np.repeat([1.0, 0.0], sizes)
    sample_weights = np.repeat(0.5 / np.array(sizes), sizes)
    penalty = features.shape[1] / len(positives)
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = _sigmoid(features @ weights)
        grad = features.T @ (sample_weights * (probs - labels)) + penalty * weights
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        weights -= np.linalg.solve(hessian + penalty * np.eye(len(weights)), grad)
    return weights


def estimate_class_prior(
    positives: DataFrame, unlabelled: DataFrame, score: Column
) -> float:
    """Estimate the fraction of positives in ``unlabelled``, scoring every row of both inputs.

    Above a threshold that only positives reach, the prior is the ratio of the unlabelled and
    positive tail fractions. The threshold minimises that ratio's upper confidence bound.
    """
    tail_fractions, error_bound = [], 0.0
    for df in (positives, unlabelled):
        bins = df.groupBy(floor(score * _SCORE_BINS).alias("bin")).count().toArrow()
        counts = np.bincount(
            bins["bin"].to_numpy(), bins["count"].to_numpy(), _SCORE_BINS + 1
        )
        tail_fractions.append(np.cumsum(counts[::-1]) / counts.sum())
        error_bound += math.sqrt(2 / counts.sum())
    positive_tail, unlabelled_tail = (
        tail[tail_fractions[0] > 0] for tail in tail_fractions
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return min(float(unlabelled_tail[best_bin] / positive_tail[best_bin]), 1.0)


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Minimise the non-negative PU risk under sigmoid loss with Adam, starting from ``weights``.

    Whenever the estimated negative-class risk is below zero, the step increases it instead.
    """

    def compute_mean_score_and_grad(features: np.ndarray) -> tuple[float, np.ndarray]:
        probs = _sigmoid(features @ weights)
        return probs.mean(), features.T @ (probs * (1 - probs)) / len(features)

    best_weights = weights
    best_risk = math.inf
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, TRAINING_STEPS + 1):
        (pos_score, pos_grad), (unl_score, unl_grad) = compute_mean_score_and_grad(
            positives
        ), compute_mean_score_and_grad(unlabelled)
        neg_risk = unl_score - prior * pos_score
        neg_grad = unl_grad - prior * pos_grad
        risk = (
            prior * (1 - pos_score)
            + max(neg_risk, 0.0)
            + REG_PARAM / 2 * weights @ weights
        )
        if risk < best_risk:
            best_weights, best_risk = weights, risk
        grad = (
            -neg_grad
            if neg_risk < 0
            else neg_grad - prior * pos_grad + REG_PARAM * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        weights = weights - LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return best_weights


def fit_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> tuple[LogisticScorer, float | None]:
    """Fit the classifier and class prior on two DataFrames of ``doc_id`` and ``features``.

    The weights are fitted on at most ``max_training_rows`` rows of each input. If either is empty,
    the prior is ``None`` and every score is 0.5.
    """
    samples = [
        _sample_features(df, max_training_rows) for df in (positives, unlabelled)
    ]
    if not all(map(len, samples)):
        return LogisticScorer((), 0.0), None
    mean = samples[1].mean(axis=0)
    std = samples[1].std(axis=0) + 0.01
    x_positive, x_unlabelled = (
        np.column_stack([(s - mean) / std, np.ones(len(s))]) for s in samples
    )

    def build_unscaled_scorer(weights: np.ndarray) -> LogisticScorer:
        coefs = weights[:-1] / std
        return LogisticScorer(tuple(coefs.tolist()), float(weights[-1] - coefs @ mean))

    initial_weights = _fit_logistic_regression(x_positive, x_unlabelled)
    prior = estimate_class_prior(
        positives, unlabelled, build_unscaled_scorer(initial_weights).column()
    )
    return (
        build_unscaled_scorer(
            minimise_risk(x_positive, x_unlabelled, prior, initial_weights)
        ),
        prior,
    )


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    is_training: Column | bool = True,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the estimated ``class_prior`` for each row.

    Rows where ``is_training`` is true form the unlabelled set, and those among them whose
    ``doc_id`` is in ``trusted`` are the positives. A score depends only on the text.

    Null, empty and blank texts score 0 and are excluded from training. Texts are never truncated.
    A null id is never trusted, ids in ``trusted`` are deduplicated, and duplicate rows get equal
    scores. Without positives, non-blank texts score 0.5. Other columns are ignored, and empty input
    gives an empty result.
    """
    features = text_features(text_or_empty()).alias("features")
    features_df = materialize(
        docs.select("doc_id", lit(is_training).alias("training"), features)
    )
    has_words = col("features")[0] > 0
    unlabelled = features_df.filter(col("training") & has_words)
    join_key = col("doc_id").cast("long").alias("key")
    trusted_ids = trusted.select(join_key, lit(True).alias("trusted")).distinct()
    flagged_df = sparse_lookup_join(
        unlabelled.select("*", join_key), trusted_ids, "key"
    )
    positives = materialize(flagged_df.filter("trusted").select("doc_id", "features"))
    model, prior = fit_quality_model(positives, unlabelled, max_training_rows)
    return features_df.select(
        "doc_id",
        when(has_words, model.column()).otherwise(0.0).alias("score"),
        lit(prior).cast("double").alias("class_prior"),
    )
