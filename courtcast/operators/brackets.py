"""Tournament forecasts: pairwise predictions, advancement probabilities and optimal bracket picks."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from courtcast.functions.games import seed_number
from courtcast.functions.sql import exprs
from courtcast.models.scorers import Scorer, WinModel
from courtcast.operators.prediction import build_team_profiles
from courtcast.operators.team_seasons import get_team_seeds
from courtcast.scaling.sizes import get_cpu_bound_partitions
from courtcast.scaling.tiles import JoinSide, tiled_join
from courtcast.schemas import TEAM_SEASON_KEY

# Regions, and the seed lines within each, in top-to-bottom bracket order. Each line has two positions, a and b.
REGIONS = "WXYZ"
SEED_LINES = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)
# Points for a correct pick in each round, from the play-in to the final.
ROUND_POINTS = (0, 1, 2, 4, 8, 16, 32)


def build_tournament_fields(
    entries: DataFrame, team_seasons: DataFrame, model: Scorer, season: int
) -> DataFrame:
    """Return the league, seed and profile of each team that has exactly one entry in `season` and can be scored."""
    seeds = get_team_seeds(entries.where(f"season = {int(season)}"), "league_id")
    return seeds.join(
        build_team_profiles(team_seasons, model).where("profile IS NOT NULL"),
        TEAM_SEASON_KEY,
    ).select("league_id", "team_id", "seed_code", "profile")


def predict_possible_games(tournament_fields: DataFrame, model: Scorer) -> DataFrame:
    """Predict team A's win probability for every possible matchup in each league's tournament field.

    The output is inherently quadratic, about 2,300 pairs for a field of 68. Oversized fields are split into tiles.
    """
    side_a, side_b = (
        tournament_fields.selectExpr(
            "league_id", f"team_id AS team_{side}_id", f"profile AS {side}_profile"
        )
        for side in "ab"
    )
    return (
        tiled_join(
            JoinSide(side_a, "team_a_id"), JoinSide(side_b, "team_b_id"), ["league_id"]
        )
        .where("team_a_id < team_b_id")
        .select(
            "league_id",
            "team_a_id",
            "team_b_id",
            model.probability("a_profile", "b_profile").alias("team_a_probability"),
        )
    )


def _assign_bracket_positions(tournament_fields: DataFrame) -> DataFrame:
    """Assign each team a bracket `position` (0 to 127) in its league, keeping the lowest team id on conflict."""
    line_index_expr = (
        f"array_position(array{SEED_LINES}, {seed_number('seed_code')}) - 1"
    )
    region_index_expr = f"instr('{REGIONS}', left(seed_code, 1)) - 1"
    return (
        tournament_fields.where(
            rf"seed_code RLIKE r'\A[{REGIONS}](0[1-9]|1[0-6])[ab]?\z'"
        )
        .groupBy(
            "league_id",
            *exprs(
                f"(({region_index_expr}) * {len(SEED_LINES)} + {line_index_expr}) * 2 + int(endswith(seed_code, 'b')) AS position"
            ),
        )
        .agg(*exprs("min(team_id) AS team_id", "min_by(profile, team_id) AS profile"))
    )


def _apply_per_bracket(
    tournament_fields: DataFrame,
    model: WinModel,
    build_result: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call `build_result(entrants, survival)` for each league. A group has at most 128 rows, one per position."""
    intercept, (centers, spreads, weights) = (
        model.intercept,
        np.array([term[1:] for term in model.terms]).T,
    )

    def process_bracket(entrants: pd.DataFrame) -> pd.DataFrame:
        entrants = entrants.sort_values("team_id", ignore_index=True)
        profiles = np.stack(entrants["profile"])
        log_odds = intercept + (
            weights * (profiles[:, None] - profiles - centers) / spreads
        ).sum(axis=2)
        survival = _compute_survival_probabilities(
            entrants["position"].to_numpy(), np.triu(log_odds, 1)
        )
        return build_result(entrants, survival).assign(
            league_id=entrants["league_id"][0]
        )

    entrants = _assign_bracket_positions(tournament_fields).repartition(
        get_cpu_bound_partitions(tournament_fields), "league_id"
    )
    return entrants.groupBy("league_id").applyInPandas(process_bracket, schema)


def _compute_survival_probabilities(
    positions: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Compute survival probabilities (rounds x entrants, by ascending id) from the lower-id teams' log-odds."""
    win_probs = np.exp(-np.logaddexp(0, log_odds.T - log_odds))
    advance_probs = np.ones(len(positions))
    survival = []
    for round_index in range(len(ROUND_POINTS)):
        subtree_ids = positions >> round_index
        opponent_mask = subtree_ids[:, None] == subtree_ids ^ 1
        advance_probs = advance_probs * np.where(
            opponent_mask.any(axis=1),
            np.minimum((win_probs * opponent_mask) @ advance_probs, 1),
            1,
        )
        survival.append(advance_probs)
    return np.array(survival)


def compute_advancement_probabilities(
    tournament_fields: DataFrame, model: WinModel
) -> DataFrame:
    """Compute each entrant's exact probability of surviving each round. A team with no possible opponent gets a bye."""

    def to_long_format(entrants: pd.DataFrame, survival: np.ndarray) -> pd.DataFrame:
        round_indices, team_indices = np.indices(survival.shape).reshape(2, -1)
        return pd.DataFrame(
            {
                "team_id": entrants["team_id"].to_numpy()[team_indices],
                "round_no": round_indices + 1,
                "probability": survival.ravel(),
            }
        )

    return _apply_per_bracket(
        tournament_fields,
        model,
        to_long_format,
        "league_id bigint, team_id bigint, round_no int, probability double",
    )


def optimize_picks(tournament_fields: DataFrame, model: WinModel) -> DataFrame:
    """Return the consistent picks that maximize the expected score, one row per round and non-empty block."""
    schema = "league_id bigint, round_no int, block_no int, team_id bigint, expected_points double, league_points double"
    return _apply_per_bracket(tournament_fields, model, _optimize_league_picks, schema)


def _optimize_league_picks(
    entrants: pd.DataFrame, survival: np.ndarray
) -> pd.DataFrame:
    positions = entrants["position"].to_numpy()
    team_ids = entrants["team_id"].to_numpy()
    expected_points = survival * np.array(ROUND_POINTS)[:, None]

    # best_scores[r][t] is the maximum expected score of team t's block in round r, given that t is picked to win it.
    best_scores = [np.zeros(len(positions))]
    for round_index, round_points in enumerate(expected_points):
        subtree_ids = positions >> round_index
        sibling_scores = np.where(
            subtree_ids[:, None] == subtree_ids ^ 1, best_scores[-1], 0
        ).max(axis=1)
        best_scores.append(best_scores[-1] + sibling_scores + round_points)

    picks = []
    is_picked = np.zeros(len(positions), dtype=bool)
    for round_no in range(len(ROUND_POINTS), 0, -1):
        blocks = positions >> round_no
        priorities = np.where(is_picked, np.inf, best_scores[round_no])
        for block in np.unique(blocks):
            team_index = np.where(blocks == block, priorities, -np.inf).argmax()
            is_picked[team_index] = True
            picks.append(
                (
                    round_no,
                    block + 1,
                    team_ids[team_index],
                    expected_points[round_no - 1, team_index],
                )
            )
    picks_pdf = pd.DataFrame(
        picks, columns=["round_no", "block_no", "team_id", "expected_points"]
    )
    return picks_pdf.assign(league_points=picks_pdf["expected_points"].sum())
