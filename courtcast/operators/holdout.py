"""Validate the manually entered results of a holdout season and evaluate a model against them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtcast.functions.games import TEAM_PAIR_EXPRS, TEAM_A_WIN
from courtcast.functions.metrics import is_predicted_winner, mean_metric_exprs
from courtcast.functions.sql import exprs, first_matching_label, matching_labels
from courtcast.models.scorers import Scorer
from courtcast.operators.prediction import score_pairs, build_team_profiles
from courtcast.operators.teams import deduplicate_teams
from courtcast.scaling.lookup import join_lookup, join_lookup_on_keys
from courtcast.schemas import CURRENT_SEASON, TABLES, TOURNAMENT_GAMES, require_columns

RESULT_COLUMNS = list(TABLES["holdout_games"].types)

# Each condition is true for an invalid row. A result with winner and loser swapped is not a duplicate.
ROW_VALIDATION_RULES = {
    "wrong_season": "NOT season <=> holdout_season",
    "same_team": "w_team_id = l_team_id",
    "bad_score": "(w_score > l_score) IS NOT TRUE",
    "duplicate": "line_no > first_line_no",
}
_HOLDOUT_GAME_KEY = ["league_id", "round_name", "w_team_id", "l_team_id"]


def require_no_leakage(model: Scorer, season: int) -> None:
    """Raise ValueError if the model's training data may include the holdout season."""
    trained_through = model.trained_through_season
    if trained_through is None or trained_through >= season:
        raise ValueError(
            f"Season {season} is no holdout for a model trained through {trained_through}"
        )


def _prepare_for_validation(results: DataFrame, season: int) -> DataFrame:
    require_columns(results, RESULT_COLUMNS, "holdout_games")
    duplicate_keys = (
        results.groupBy(_HOLDOUT_GAME_KEY)
        .agg(*exprs("min(line_no) AS first_line_no", "count(*) AS lines"))
        .filter("lines > 1")
        .drop("lines")
    )
    return join_lookup_on_keys(
        results.selectExpr(*RESULT_COLUMNS, f"{int(season)} AS holdout_season"),
        duplicate_keys,
        _HOLDOUT_GAME_KEY,
    )


def broken_rules(
    results: DataFrame,
    season: int = CURRENT_SEASON,
    expected_games: int = TOURNAMENT_GAMES,
) -> DataFrame:
    """Return one row per `ROW_VALIDATION_RULES` violation, plus a 'game_count' row per league with the wrong count."""
    row_violations = _prepare_for_validation(results, season).selectExpr(
        "line_no",
        f"explode({matching_labels(ROW_VALIDATION_RULES)}) AS rule_name",
        "league_id",
    )
    league_counts = results.groupBy("league_id").agg(
        *exprs("min(line_no) AS line_no", "count(*) AS league_rows")
    )
    count_violations = league_counts.filter(
        f"league_rows != {int(expected_games)}"
    ).selectExpr("*", "'game_count' AS rule_name")
    return (
        join_lookup_on_keys(
            row_violations, league_counts.drop("line_no"), ["league_id"]
        )
        .unionByName(count_violations)
        .select("line_no", "rule_name", "league_id", "league_rows")
    )


def validate_holdout_games(
    results: DataFrame, teams: DataFrame, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return each result as a labeled pair with team names, setting `fault` for a rule violation or unknown team."""
    pairs = _prepare_for_validation(results, season).selectExpr(
        "*", *TEAM_PAIR_EXPRS, f"{TEAM_A_WIN} AS team_a_win"
    )
    team_names = deduplicate_teams(teams, "team_name").selectExpr(
        "team_id", "team_name AS name", "true AS listed"
    )
    has_unknown_team = (
        "team_a_win IS NULL OR team_a_listed IS NULL OR team_b_listed IS NULL"
    )
    return (
        join_lookup(pairs, team_names, {"team_a_id": "team_a_", "team_b_id": "team_b_"})
        .selectExpr(
            "*",
            f"{first_matching_label(ROW_VALIDATION_RULES | {'unknown_team': has_unknown_team})} AS fault",
        )
        .drop("holdout_season", "first_line_no", "team_a_listed", "team_b_listed")
    )


@dataclass(frozen=True)
class Evaluation:
    """Evaluation results for a holdout season. `games` contains every result, with a `reason` if it was not scored."""

    games: DataFrame
    season: int
    model_trained_through: int

    @property
    def quarantine(self) -> DataFrame:
        return self.games.filter("reason IS NOT NULL").select(*RESULT_COLUMNS, "reason")

    @property
    def predictions(self) -> DataFrame:
        predicted_winner_expr = (
            f"if({is_predicted_winner('team_a_probability')}, team_a_id, team_b_id)"
        )
        return self.games.filter("reason IS NULL").selectExpr(
            "line_no",
            "league_id",
            "season",
            "round_name",
            "coalesce(region_name, '') AS region_name",
            "team_a_id",
            "team_a_name",
            "team_b_id",
            "team_b_name",
            "w_team_id AS actual_winner_id",
            "coalesce(w_team_name, '') AS actual_winner_name",
            "team_a_win",
            "team_a_probability AS predicted_probability",
            f"{predicted_winner_expr} AS predicted_winner_id",
            f"int({predicted_winner_expr} = w_team_id) AS correct",
        )

    @property
    def round_metrics(self) -> DataFrame:
        """Accuracy per tournament round, with rounds numbered in order of first appearance in the results."""
        return (
            self.predictions.groupBy("round_name")
            .agg(
                *exprs(
                    "min(line_no) AS first_line_no",
                    "count(*) AS games",
                    "sum(correct) AS correct",
                )
            )
            .selectExpr(
                "round_name",
                "row_number() OVER (ORDER BY first_line_no) AS round_order",
                "games",
                "correct",
                "correct / games AS accuracy",
            )
        )

    @property
    def summary(self) -> DataFrame:
        return self.predictions.selectExpr(
            f"{self.season} AS season",
            "count(*) AS games",
            "count_if(correct = 1) AS correct",
            *mean_metric_exprs(),
            f"{self.model_trained_through} AS model_trained_through",
        )


def evaluate(
    results: DataFrame,
    teams: DataFrame,
    team_seasons: DataFrame,
    model: Scorer,
    season: int = CURRENT_SEASON,
) -> Evaluation:
    """Score all valid results in a single query plan. The model is checked for leakage before any table is accessed."""
    require_no_leakage(model, season)
    profiles = build_team_profiles(
        team_seasons.filter(f"season = {int(season)}"), model
    )
    scored = score_pairs(
        validate_holdout_games(results, teams, season), profiles, model
    )
    games = scored.selectExpr(
        "* EXCEPT (fault, lack)", "coalesce(fault, lack) AS reason"
    )
    return Evaluation(games, int(season), int(model.trained_through_season))
