"""SQL expressions for win probabilities and evaluation metrics."""

from courtcast.functions.sql import double

# Clip probabilities to [eps, 1 - eps] so that one confidently wrong prediction cannot make log loss infinite.
CLIP_EPSILON = 2.0**-52


def logistic(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"


def is_predicted_winner(probability: str) -> str:
    """Check whether a team with this win probability is the predicted winner. Exactly 0.5 counts as a win."""
    return f"({probability} >= 0.5D)"


def to_team_a_probability(
    lower_id_probability: str, team_a_id: str, team_b_id: str
) -> str:
    """Convert the lower-id team's win probability to team A's win probability."""
    return f"if({team_a_id} < {team_b_id}, {lower_id_probability}, 1D - {lower_id_probability})"


def per_game_metric_exprs(
    probability: str = "predicted_probability", label: str = "team_a_win"
) -> dict[str, str]:
    """Return per-game metric expressions keyed by metric name. Each is null when the probability is null."""
    outcome_probability = f"if({label} = 1, {probability}, 1D - {probability})"
    clipped = f"least(greatest({outcome_probability}, {double(CLIP_EPSILON)}), {double(1 - CLIP_EPSILON)})"
    return {
        "accuracy": f"double(int({is_predicted_winner(probability)}) = {label})",
        "log_loss": f"if({probability} IS NULL, NULL, -ln({clipped}))",
        "brier_score": f"({probability} - {label}) * ({probability} - {label})",
    }


def mean_metric_exprs(
    probability: str = "predicted_probability", label: str = "team_a_win"
) -> list[str]:
    """Return aggregate expressions for mean `accuracy`, `log_loss` and `brier_score`."""
    return [
        f"avg({expr}) AS {name}"
        for name, expr in per_game_metric_exprs(probability, label).items()
    ]
