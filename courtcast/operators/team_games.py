"""Unpivot games into team-level rows: one for the winner and one for the loser."""

from pyspark.sql import DataFrame

from courtcast.functions.games import flip_location
from courtcast.schemas import GAME_COLUMNS, STATS, require_columns

SHARED_COLUMNS = ("season", "day_num", "num_ot")


def _side_expressions(side: str, opponent_side: str) -> dict[str, str]:
    return {
        "team_id": f"{side}_team_id",
        "opponent_id": f"{opponent_side}_team_id",
        "won": "1" if side == "w" else "0",
        "points": f"{side}_score",
        "points_allowed": f"{opponent_side}_score",
        "venue": "w_loc" if side == "w" else flip_location("w_loc"),
        **{name: f"{side}_{stat}" for stat, name in STATS.items()},
        "point_margin": f"bigint({side}_score) - {opponent_side}_score",
        "total_rebounds": f"bigint({side}_or) + {side}_dr",
    }


_WINNER = _side_expressions("w", "l")
_LOSER = _side_expressions("l", "w")


def unpivot_games(
    games: DataFrame, *columns: str, **extra_exprs: tuple[str, str]
) -> DataFrame:
    """Unpivot each game into two rows in a single scan, selecting only the requested columns.

    Each of `columns` is either an output column of `build_team_games` or a column of `games`, which is copied to
    both rows. `extra_exprs` defines additional columns as (winner, loser) expressions. Exploding a flag and
    projecting each column afterwards avoids building structs and preserves column pruning.
    """
    side_exprs = {
        name: (_WINNER[name], _LOSER[name]) for name in columns if name in _WINNER
    } | extra_exprs
    return games.selectExpr("*", "explode(array(true, false)) AS is_winner").selectExpr(
        *(name for name in columns if name not in side_exprs),
        *(
            f"if(is_winner, {winner}, {loser}) AS {name}"
            for name, (winner, loser) in side_exprs.items()
        ),
    )


def unpivot_non_null_teams(
    games: DataFrame, *columns: str, **extra_exprs: tuple[str, str]
) -> DataFrame:
    """Apply `unpivot_games` with `season` and `team_id` included, dropping rows with a null `team_id`."""
    return unpivot_games(games, "season", "team_id", *columns, **extra_exprs).filter(
        "team_id IS NOT NULL"
    )


def build_team_games(games: DataFrame) -> DataFrame:
    """Return one row per team per game, with the team's statistics, opponent and venue."""
    require_columns(games, GAME_COLUMNS, "regular_games")
    return unpivot_games(games, *SHARED_COLUMNS, *_WINNER)
