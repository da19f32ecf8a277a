"""Build labeled feature differences for tournament games: team A (the lower id) minus team B."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from courtcast.functions.games import HAS_BOTH_TEAM_IDS, TEAM_PAIR_EXPRS, TEAM_A_WIN
from courtcast.functions.sql import first_matching_label, matching_labels, quoted
from courtcast.operators.quality import fail_on_violations, find_duplicate_keys
from courtcast.operators.teams import with_team_names
from courtcast.scaling.lookup import TEAM_PAIR_PREFIXES, join_lookup
from courtcast.schemas import TEAM_SEASON_KEY, require_columns

DIFF_PREFIX = "diff_"
LABEL_COLUMN = "team_a_win"
GAME_KEY = ["season", "day_num", "w_team_id", "l_team_id"]


def team_features(team_seasons: DataFrame) -> list[str]:
    """Return all numeric non-key columns, so that new columns automatically become model inputs."""
    feature_names = [
        field.name
        for field in team_seasons.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (*TEAM_SEASON_KEY, "seed_code")
    ]
    if not feature_names:
        raise ValueError("The team-season table has no numeric feature")
    return feature_names


def get_feature_columns(matchups: DataFrame) -> list[str]:
    """Return the feature difference columns, sorted by name."""
    diff_columns = sorted(
        name for name in matchups.columns if name.startswith(DIFF_PREFIX)
    )
    if not diff_columns:
        raise ValueError(f"The training table has no {DIFF_PREFIX} column")
    return diff_columns


def feature_value(feature: str) -> str:
    """Return a SQL expression that casts a feature to double and replaces NaN with null."""
    return f"nanvl(double({quoted(feature)}), NULL)"


def compute_matchup_features(
    games: DataFrame, team_seasons: DataFrame, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Compute each game's label and feature differences, with a `reason` if it is invalid for training.

    `extra_exprs` are expressions over the game columns to add to the output. `team_seasons` must have one row per key.
    """
    require_columns(games, GAME_KEY, "tourney_games")
    features = team_features(team_seasons)
    pairs = games.selectExpr(
        *GAME_KEY, *TEAM_PAIR_EXPRS, f"{TEAM_A_WIN} AS {LABEL_COLUMN}", *extra_exprs
    )
    profiles = team_seasons.selectExpr(
        *TEAM_SEASON_KEY, f"array({', '.join(map(feature_value, features))}) AS profile"
    )
    reason_expr = first_matching_label(
        {
            "null_team": f"NOT ({HAS_BOTH_TEAM_IDS})",
            "no_season": "a_profile IS NULL OR b_profile IS NULL",
            # sort_array puts nulls first and, unlike a higher-order function, supports whole-stage codegen.
            "missing_feature": "sort_array(concat(a_profile, b_profile))[0] IS NULL",
        }
    )
    return join_lookup(
        pairs, profiles, TEAM_PAIR_PREFIXES, within=["season"]
    ).selectExpr(
        *pairs.columns,
        *(
            f"a_profile[{i}] - b_profile[{i}] AS {quoted(DIFF_PREFIX + name)}"
            for i, name in enumerate(features)
        ),
        f"{reason_expr} AS reason",
    )


def filter_valid_matchups(matchups: DataFrame) -> DataFrame:
    return matchups.filter("reason IS NULL").drop("w_team_id", "l_team_id", "reason")


def unusable_games(matchups: DataFrame) -> DataFrame:
    """Return the games that are invalid for training, with the reason and any features missing for either team."""
    missing_features_expr = matching_labels(
        {
            name.removeprefix(DIFF_PREFIX): f"{quoted(name)} IS NULL"
            for name in get_feature_columns(matchups)
        }
    )
    return matchups.filter("reason IS NOT NULL").selectExpr(
        *GAME_KEY,
        "reason",
        f"if(reason = 'missing_feature', {missing_features_expr}, array()) AS missing_features",
    )


def require_unique_team_seasons(team_seasons: DataFrame) -> None:
    fail_on_violations(
        find_duplicate_keys(team_seasons, TEAM_SEASON_KEY),
        "Team-seasons have more than one feature row",
    )


def require_complete_features(matchups: DataFrame) -> None:
    fail_on_violations(unusable_games(matchups), "Tournament games lack features")


def build_training_matchups(
    games: DataFrame, team_seasons: DataFrame, teams: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Build one training row per valid game, with team names. Duplicates are kept and no mirrored rows are added.

    Fails on duplicate team-season keys, which would fan out the join. With `strict`, also fails on any invalid game.
    """
    require_unique_team_seasons(team_seasons)
    matchups = compute_matchup_features(games, team_seasons)
    if strict:
        require_complete_features(matchups)
    return with_team_names(filter_valid_matchups(matchups), teams)
