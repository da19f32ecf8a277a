"""Models that predict the win probability of the lower-id team in a matchup."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.metrics import logistic
from courtcast.functions.sql import double, quoted
from courtcast.operators.matchups import DIFF_PREFIX, LABEL_COLUMN, feature_value


class Scorer(Protocol):
    """Prediction interface. Separating feature extraction from scoring lets the model control what is shuffled."""

    # Difference feature names, such as diff_win_pct, and the last training season, if known.
    features: Sequence[str]
    trained_through_season: int | None

    def team_profile(self) -> str:
        """Return a SQL expression for the model's inputs from a team-season row; null if any feature is missing."""

    def probability(self, lower_id_col: str, higher_id_col: str) -> Column:
        """Return the lower-id team's win probability from the two profile columns; null if either is null."""


class Term(NamedTuple):
    feature: str
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class WinModel:
    """A logistic regression model on standardized feature differences.

    Its log-odds are the intercept plus the sum over terms of weight * (difference - center) / spread.
    """

    intercept: float
    terms: tuple[Term, ...]
    trained_through_season: int | None = None
    training_rows: int | None = None
    target_column: str | None = LABEL_COLUMN

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms]

    @property
    def even_log_odds(self) -> float:
        """The log-odds between two teams with equal features."""
        return self.intercept - sum(
            term.weight * term.center / term.spread for term in self.terms
        )

    def log_odds(self, diff_exprs: Sequence[str] | None = None) -> str:
        """Return a SQL expression for the log-odds from `diff_exprs`, defaulting to the `features` columns."""
        term_exprs = (
            f"{double(term.weight)} * (({diff_expr}) - {double(term.center)}) / {double(term.spread)}"
            for term, diff_expr in zip(
                self.terms, diff_exprs or map(quoted, self.features)
            )
        )
        return f"{double(self.intercept)} + ({' + '.join(term_exprs)})"

    def team_profile(self) -> str:
        return _feature_values(self.features)

    def probability(self, lower_id_col: str, higher_id_col: str) -> Column:
        """Return the win probability. Features are subtracted before weighting so terms that cancel give exactly 0.5."""
        return F.expr(
            logistic(
                self.log_odds(
                    [
                        f"{lower_id_col}[{i}] - {higher_id_col}[{i}]"
                        for i in range(len(self.terms))
                    ]
                )
            )
        )


def _feature_values(diff_features: Sequence[str]) -> str:
    """Return a SQL array expression of the team features underlying `diff_features`; null if any is missing."""
    values = [feature_value(name.removeprefix(DIFF_PREFIX)) for name in diff_features]
    return f"if({' OR '.join(f'{value} IS NULL' for value in values)}, NULL, array({', '.join(values)}))"


class Classifier(Protocol):
    def predict_proba(self, rows: pd.DataFrame) -> np.ndarray:
        """Return the lower-id team's [loss, win] probabilities for each row of feature differences."""


@dataclass(frozen=True)
class CustomScorer:
    """Adapter for using any picklable object with `predict_proba` in place of the stored model.

    The classifier runs on the executors. Its batches contain only `features`, in that order, and no nulls.
    """

    classifier: Classifier
    features: Sequence[str]
    trained_through_season: int | None = None

    def team_profile(self) -> str:
        return _feature_values(self.features)

    def probability(self, lower_id_col: str, higher_id_col: str) -> Column:
        classifier = self.classifier

        @F.pandas_udf("double")
        def predict(differences: pd.DataFrame) -> pd.Series:
            is_complete = differences.notna().all(axis=1).to_numpy()
            probabilities = np.full(len(differences), np.nan)
            if is_complete.any():
                complete_rows = differences[is_complete].reset_index(drop=True)
                probabilities[is_complete] = np.asarray(
                    classifier.predict_proba(complete_rows)
                )[:, 1]
            return pd.Series(probabilities)

        diff_exprs = (
            f"{lower_id_col}[{i}] - {higher_id_col}[{i}] AS {quoted(name)}"
            for i, name in enumerate(self.features)
        )
        return predict(F.expr(f"struct({', '.join(diff_exprs)})"))


class BetterRecordBaseline:
    """Baseline classifier that gives the team with the better record a 75% win probability."""

    features = ("diff_win_pct", "diff_seed_number")

    def predict_proba(self, rows: pd.DataFrame) -> np.ndarray:
        win_probability = np.where(rows["diff_win_pct"] > 0, 0.75, 0.25)
        return np.column_stack([1 - win_probability, win_probability])
