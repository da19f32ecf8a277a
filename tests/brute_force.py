"""Single-node reference implementations of model fitting and metrics, used to validate the distributed versions."""

from dataclasses import dataclass

import numpy as np
import pandas as pd


def difference_columns(df: pd.DataFrame) -> list[str]:
    return sorted(name for name in df if name.startswith("diff_"))


def compute_mean_and_scale(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return values.mean(axis=0), np.where(
        np.ptp(values, axis=0) == 0, 1, values.std(axis=0)
    )


@dataclass
class ReferenceModel:
    features: list[str]
    center: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray

    def design(self, df: pd.DataFrame) -> np.ndarray:
        return np.c_[
            np.ones(len(df)),
            (df[self.features].to_numpy(float) - self.center) / self.spread,
        ]

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return (1 + np.tanh(self.design(df) @ self.coefficients / 2)) / 2


def fit_reference_model(
    df: pd.DataFrame, features: list[str] | None = None, c: float = 1.0
) -> ReferenceModel:
    """Fit L2-regularized logistic regression with damped Newton steps, starting from zero coefficients."""
    features = features or difference_columns(df)
    model = ReferenceModel(
        features,
        *compute_mean_and_scale(df[features].to_numpy(float)),
        np.zeros(len(features) + 1)
    )
    design = model.design(df)
    penalty = np.diag([0] + [1 / c] * len(features))
    for _ in range(500):
        probability = model.predict(df)
        gradient = (
            design.T @ (probability - df["team_a_win"].to_numpy())
            + penalty @ model.coefficients
        )
        step = np.linalg.solve(
            design.T * (probability * (1 - probability)) @ design + penalty, gradient
        )
        model.coefficients -= step / 2
        if np.abs(step).max() < 1e-10:
            return model
    raise AssertionError("The plain fit did not converge")


def compute_reference_metrics(
    labels: pd.Series, probability: np.ndarray
) -> dict[str, float]:
    labels = np.asarray(labels)
    probability = np.asarray(probability)
    true_class_probability = np.clip(
        np.where(labels == 1, probability, 1 - probability), 2**-52, 1 - 2**-52
    )
    return {
        "accuracy": float(np.mean((probability >= 0.5) == labels)),
        "log_loss": float(-np.log(true_class_probability).mean()),
        "brier_score": float(np.mean((probability - labels) ** 2)),
    }


def run_reference_backtest(
    df: pd.DataFrame, features: list[str] | None = None, c: float = 1.0
) -> pd.DataFrame:
    """Score the games in each of the five latest seasons with a model trained on all earlier seasons."""
    predictions = []
    for season in sorted(set(df["season"]))[-5:]:
        train_df = df[df["season"] < season]
        test_df = df[df["season"] == season]
        probability = fit_reference_model(train_df, features, c).predict(test_df)
        predictions.append(
            test_df.assign(
                predicted_probability=probability,
                training_rows=len(train_df),
                train_through_season=train_df["season"].max(),
            )
        )
    return pd.concat(predictions)


def compute_pooled_metrics(predictions: pd.DataFrame) -> dict[str, float]:
    return compute_reference_metrics(
        predictions["team_a_win"], predictions["predicted_probability"]
    )
