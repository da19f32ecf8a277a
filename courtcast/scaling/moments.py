"""Single-pass means and covariances of many columns, per season."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np

from courtcast.scaling.reduce import NumericRows, Summaries


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (the summed products of deviations from the means)."""

    count: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        # Shifting by the first row keeps the scatter of a constant column at exactly zero.
        shifted = matrix - matrix[0]
        shifted_mean = shifted.mean(axis=0)
        deviations = shifted - shifted_mean
        return cls(len(matrix), matrix[0] + shifted_mean, deviations.T @ deviations)

    @classmethod
    def pooled(cls, partials: Iterable["Moments"]) -> "Moments":
        return reduce(cls.merge, partials)

    def merge(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, columns: list[int]) -> "Moments":
        return Moments(
            self.count, self.mean[columns], self.scatter[np.ix_(columns, columns)]
        )

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.count

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def spread(self) -> np.ndarray:
        """Scale used for standardization: the standard deviation, or 1 for a constant column."""
        std = self.deviation
        return np.where(std > 0, std, 1.0)

    def flatten(self) -> np.ndarray:
        return np.concatenate([[self.count], self.mean, self.scatter.ravel()])

    @classmethod
    def unflatten(cls, vector: np.ndarray) -> "Moments":
        num_columns = math.isqrt(len(vector))
        return cls(
            vector[0],
            vector[1 : num_columns + 1],
            vector[num_columns + 1 :].reshape(num_columns, num_columns),
        )


def compute_moments_by_stratum(rows: NumericRows) -> dict[int, Moments]:
    def summarize(strata: np.ndarray, matrix: np.ndarray) -> Summaries:
        for stratum in np.unique(strata):
            yield stratum, Moments.of(matrix[strata == stratum]).flatten()

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return Moments.unflatten(left).merge(Moments.unflatten(right)).flatten()

    return {
        stratum: Moments.unflatten(vector)
        for stratum, vector in sorted(rows.reduce(summarize, merge).items())
    }
