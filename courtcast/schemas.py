"""Input table schemas and season constants shared across jobs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

CURRENT_SEASON = 2026
TOURNAMENT_GAMES = 67
LAST_DAY_BEFORE_TOURNAMENT = 133

TEAM_SEASON_KEY = ["season", "team_id"]

# Maps each box-score statistic's short name in game tables to its long name in team tables.
STATS = {
    "fgm": "field_goals_made",
    "fga": "field_goals_attempted",
    "fgm3": "three_pointers_made",
    "fga3": "three_pointers_attempted",
    "ftm": "free_throws_made",
    "fta": "free_throws_attempted",
    "or": "offensive_rebounds",
    "dr": "defensive_rebounds",
    "ast": "assists",
    "to": "turnovers",
    "stl": "steals",
    "blk": "blocks",
    "pf": "fouls",
}

SCORE_COLUMNS = {
    "season": "int",
    "day_num": "int",
    "w_team_id": "bigint",
    "w_score": "int",
    "l_team_id": "bigint",
    "l_score": "int",
}
RESULT_COLUMNS = SCORE_COLUMNS | {"w_loc": "string", "num_ot": "int"}
STAT_COLUMNS = {f"{side}_{stat}": "int" for side in "wl" for stat in STATS}
GAME_COLUMNS = RESULT_COLUMNS | STAT_COLUMNS


@dataclass(frozen=True)
class TableSchema:
    """Column names and types of a table. All non-optional columns must be present, in any order.

    `others` is the data type used for CSV columns that are not listed in `types`.
    """

    types: dict[str, str]
    optional: tuple[str, ...] = ()
    others: str = "string"

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


TABLES = {
    "teams": TableSchema(
        {
            "line_no": "bigint",
            "team_id": "bigint",
            "team_name": "string",
            "first_d1_season": "int",
            "last_d1_season": "int",
            "league_id": "bigint",
        },
        optional=("line_no", "league_id"),
    ),
    "regular_games": TableSchema(GAME_COLUMNS, optional=tuple(STAT_COLUMNS)),
    "tourney_games": TableSchema(
        GAME_COLUMNS, optional=("w_loc", "num_ot", *STAT_COLUMNS)
    ),
    "tourney_entries": TableSchema(
        {
            "season": "int",
            "seed_code": "string",
            "team_id": "bigint",
            "league_id": "bigint",
        },
        optional=("league_id",),
    ),
    "seasons": TableSchema(
        {
            "season": "bigint",
            "day_zero": "string",
            "region_w": "string",
            "region_x": "string",
            "region_y": "string",
            "region_z": "string",
        }
    ),
    "rankings": TableSchema(
        {
            "season": "int",
            "ranking_day_num": "int",
            "system_name": "string",
            "team_id": "bigint",
            "ordinal_rank": "int",
        }
    ),
    "holdout_games": TableSchema(
        {
            "line_no": "bigint",
            "league_id": "bigint",
            "season": "int",
            "round_name": "string",
            "region_name": "string",
            "w_team_id": "bigint",
            "w_team_name": "string",
            "w_score": "int",
            "l_team_id": "bigint",
            "l_team_name": "string",
            "l_score": "int",
        },
        optional=("line_no", "league_id"),
    ),
    "matchup_requests": TableSchema(
        {
            "request_id": "bigint",
            "requested_at": "timestamp",
            "season": "int",
            "team_a": "string",
            "team_b": "string",
        },
        optional=("requested_at",),
    ),
    "model_bundles": TableSchema(
        {
            "model_name": "string",
            "trained_through_season": "int",
            "training_rows": "bigint",
            "target_column": "string",
            "intercept": "double",
            "terms": "array<struct<feature: string, center: double, spread: double, weight: double>>",
        },
        optional=("training_rows", "target_column"),
    ),
    "team_features": TableSchema(
        {"season": "int", "team_id": "bigint"}, others="double"
    ),
    "result_files": TableSchema(
        {
            "file_id": "bigint",
            "file_name": "string",
            "delivered_at": "timestamp",
            "csv_text": "string",
        }
    ),
    "game_corrections": TableSchema(
        {"correction_id": "bigint", "issued_at": "timestamp", "change_kind": "string"}
        | GAME_COLUMNS
    ),
}


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ValueError with a sorted list of any missing columns. Matching is case-sensitive and reads no rows."""
    missing = sorted(set(required).difference(df.columns))
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")
