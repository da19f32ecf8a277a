"""Win model training: L2-regularized logistic regression on standardized features.

The objective is the summed logistic loss plus the sum of squared weights divided by 2c; the intercept is not
penalized. Features are standardized with the mean and population standard deviation of each model's training rows.

With a few dozen features, Newton's method converges in about five passes over the data, whereas
L-BFGS needs about eighty on these collinear columns. All folds, penalties and feature subsets share those
passes, so a grid of 25 fits needs no more table scans than a single fit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from courtcast.models.scorers import Term, WinModel
from courtcast.scaling.moments import Moments, compute_moments_by_stratum
from courtcast.scaling.reduce import NumericRows, Summaries

MAX_ITERATIONS = 2_000
# Newton's method converges quadratically, so the remaining error is about the square of the last step size.
STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class FitSpec:
    """The features, training strata and inverse regularization strength `c` for one model."""

    features: Sequence[str]
    strata: Sequence[int]
    c: float = 1.0


def compute_loss_terms(
    design_matrix: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the logistic loss, gradient and flattened Hessian as one vector that can be summed across batches."""
    log_odds = design_matrix @ coefficients
    softplus = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - softplus)
    hessian = (design_matrix.T * (probability * (1 - probability))) @ design_matrix
    return np.concatenate(
        [
            [(softplus - labels * log_odds).sum()],
            design_matrix.T @ (probability - labels),
            hessian.ravel(),
        ]
    )


class NewtonSearch:
    """Newton solver state for one model. `moments` covers the features, followed by the binary label."""

    def __init__(self, moments: Moments, c: float):
        if not 0 < moments.mean[-1] < 1:
            raise ValueError("Training rows must hold both labels, 0 and 1")
        self.rows = int(moments.count)
        self.center = moments.mean[:-1]
        self.spread = moments.spread[:-1]
        self.penalty = np.r_[0.0, np.full(len(self.center), 1 / c)]
        self.coefficients = self._discriminant(moments)
        self.done = False
        self._best = (np.inf, self.coefficients)

    def design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(features)), (features - self.center) / self.spread]
        )

    def advance(self, loss_terms: np.ndarray) -> None:
        """Take a Newton step or backtrack, given `compute_loss_terms` over all rows at the current coefficients."""
        num_coefs = len(self.coefficients)
        objective = loss_terms[0] + self.penalty @ self.coefficients**2 / 2
        best_objective, best_coefficients = self._best
        if objective > best_objective * (1 + 1e-10):
            self.coefficients = (self.coefficients + best_coefficients) / 2
            return
        self._best = (objective, self.coefficients)
        gradient = loss_terms[1 : num_coefs + 1] + self.penalty * self.coefficients
        step = np.linalg.solve(
            loss_terms[num_coefs + 1 :].reshape(num_coefs, num_coefs)
            + np.diag(self.penalty),
            gradient,
        )
        self.coefficients = self.coefficients - step
        self.done = bool(np.abs(step).max() < STEP_TOLERANCE)

    def model(self, features: Sequence[str]) -> WinModel:
        if not self.done:
            raise RuntimeError(
                f"The win model did not converge in {MAX_ITERATIONS} iterations"
            )
        terms = zip(
            features,
            self.center.tolist(),
            self.spread.tolist(),
            self.coefficients[1:].tolist(),
        )
        return WinModel(
            float(self.coefficients[0]),
            tuple(Term(*term) for term in terms),
            training_rows=self.rows,
        )

    def _discriminant(self, moments: Moments) -> np.ndarray:
        """Return the linear discriminant, a near-optimal initial estimate that needs no extra pass over the data."""
        positive_rate = moments.mean[-1]
        label_variance = positive_rate * (1 - positive_rate)
        correlation = moments.covariance[:-1, :-1] / np.outer(self.spread, self.spread)
        label_covariance = moments.covariance[:-1, -1] / self.spread
        slopes = np.linalg.solve(
            correlation
            + np.diag(self.penalty[1:] / (self.rows * label_variance) + 1e-9),
            label_covariance,
        )
        residual_variance = max(
            label_variance - slopes @ label_covariance, label_variance / 2
        )
        return np.r_[
            np.log(positive_rate / (1 - positive_rate)), slopes / residual_variance
        ]


def fit_win_models(rows: NumericRows, specs: Sequence[FitSpec]) -> list[WinModel]:
    """Fit all models in shared passes. `rows` must have the label as its last column and no missing values."""
    moments = compute_moments_by_stratum(rows)
    feature_indices = [
        [rows.columns.index(name) for name in spec.features] for spec in specs
    ]
    strata = [list(spec.strata) for spec in specs]
    solvers = [
        NewtonSearch(
            Moments.pooled(moments[stratum] for stratum in spec.strata).select(
                [*indices, -1]
            ),
            spec.c,
        )
        for spec, indices in zip(specs, feature_indices)
    ]

    def summarize_batch(row_strata: np.ndarray, matrix: np.ndarray) -> Summaries:
        for i, solver in enumerate(solvers):
            if not solver.done:
                training_rows = matrix[np.isin(row_strata, strata[i])]
                yield i, compute_loss_terms(
                    solver.design(training_rows[:, feature_indices[i]]),
                    training_rows[:, -1],
                    solver.coefficients,
                )

    for _ in range(MAX_ITERATIONS):
        for i, loss_terms in rows.reduce(summarize_batch).items():
            solvers[i].advance(loss_terms)
        if all(solver.done for solver in solvers):
            break
    return [solver.model(spec.features) for solver, spec in zip(solvers, specs)]


def fit_in_task(
    matrix: np.ndarray, features: Sequence[str], c: float = 1.0
) -> WinModel:
    """Fit the same model in memory, for a group small enough for one task. The label must be the last column."""
    solver = NewtonSearch(Moments.of(matrix), c)
    design_matrix = solver.design(matrix[:, :-1])
    for _ in range(MAX_ITERATIONS):
        solver.advance(
            compute_loss_terms(design_matrix, matrix[:, -1], solver.coefficients)
        )
        if solver.done:
            break
    return solver.model(features)
