"""A Kalman filter over annual log levels and growth rates, vectorized across markets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from marketpanel.session import task_function

# Per-market mean and covariance of the state vector: log levels followed by growth rates.
StateEstimate = tuple[np.ndarray, np.ndarray]


@task_function
@dataclass(frozen=True)
class TransitionModel:
    """VAR(1) model: next growth is ``mean + persistence @ (growth - mean)`` plus correlated noise."""

    mean: np.ndarray
    persistence: np.ndarray
    noise: np.ndarray

    def ahead(self, state: StateEstimate, years: int) -> Iterator[StateEstimate]:
        """Yield the predicted state for each of the next ``years`` years."""
        identity = np.eye(len(self.mean))
        zeros = np.zeros_like(self.noise)
        transition = np.block([[identity, self.persistence], [zeros, self.persistence]])
        drift = np.tile(self.mean - self.persistence @ self.mean, 2)
        mean, covariance = state
        for _ in range(years):
            mean = mean @ transition.T + drift
            covariance = transition @ covariance @ transition.T + np.tile(
                self.noise, (2, 2)
            )
            yield mean, covariance

    def follow(self, histories: np.ndarray) -> Iterator[StateEstimate]:
        """Yield each year's filtered state from ``histories[market, year, variable]``.

        NaN marks a missing observation.
        """
        num_markets, _, num_vars = histories.shape
        identity = np.eye(num_vars)
        zeros = np.zeros((num_vars, num_vars))
        # Use a diffuse prior for the levels, which are unknown until first observed.
        mean = np.tile(
            np.concatenate([np.zeros(num_vars), self.mean]), (num_markets, 1)
        )
        covariance = np.tile(
            np.block([[1e3 * identity, zeros], [zeros, self.noise]]),
            (num_markets, 1, 1),
        )
        for observations in histories.swapaxes(0, 1):
            ((mean, covariance),) = self.ahead((mean, covariance), 1)
            is_observed = ~np.isnan(observations)
            cross_cov = covariance[:, :num_vars] * is_observed[:, :, None]
            innovation_cov = np.where(
                is_observed[:, :, None] & is_observed[:, None],
                covariance[:, :num_vars, :num_vars],
                identity,
            )
            gain = np.linalg.solve(innovation_cov, cross_cov).swapaxes(1, 2)
            mean = (
                mean
                + (gain @ np.nan_to_num(observations - mean[:, :num_vars])[:, :, None])[
                    :, :, 0
                ]
            )
            covariance = covariance - gain @ cross_cov
            yield mean, covariance
