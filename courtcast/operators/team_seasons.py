"""The 25 features that describe a team's regular season."""

from pyspark.sql import DataFrame

from courtcast.functions.games import HAS_BOTH_TEAM_IDS, seed_number
from courtcast.functions.sql import exprs
from courtcast.operators.team_games import unpivot_non_null_teams
from courtcast.scaling.lookup import join_lookup
from courtcast.schemas import GAME_COLUMNS, TABLES, TEAM_SEASON_KEY, require_columns
from courtcast.sources.workspace import checkpoint

RECORD_COLUMNS = ("games", "wins", "win_pct")
# Metrics aggregated as per-game averages.
AVG_COLUMNS = (
    "points",
    "points_allowed",
    "point_margin",
    "offensive_rebounds",
    "defensive_rebounds",
    "total_rebounds",
    "assists",
    "turnovers",
    "steals",
    "blocks",
    "fouls",
)
# Maps each shot type to its rate column: season total made divided by season total attempted.
SHOOTING_RATES = {
    "field_goals": "field_goal_pct",
    "three_pointers": "three_point_pct",
    "free_throws": "free_throw_pct",
}
SUM_COLUMNS = tuple(
    f"{shot}_{outcome}" for shot in SHOOTING_RATES for outcome in ("made", "attempted")
)

FEATURES = (
    *RECORD_COLUMNS,
    *(f"avg_{metric}" for metric in AVG_COLUMNS),
    *(f"total_{metric}" for metric in SUM_COLUMNS),
    *SHOOTING_RATES.values(),
    "strength_of_schedule",
    "seed_number",
)


def compute_team_season_stats(games: DataFrame) -> DataFrame:
    """Aggregate the win record, per-game averages, shooting totals and shooting rates by team and season.

    Games are not deduplicated. Averages ignore nulls. Rates are ratios of season totals, null if there are no attempts.
    """
    require_columns(games, GAME_COLUMNS, "regular_games")
    stats = (
        unpivot_non_null_teams(games, "won", *AVG_COLUMNS, *SUM_COLUMNS)
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                "count(*) AS games",
                "sum(won) AS wins",
                "sum(won) / count(*) AS win_pct",
                *(f"avg({metric}) AS avg_{metric}" for metric in AVG_COLUMNS),
                *(
                    f"coalesce(sum({metric}), 0) AS total_{metric}"
                    for metric in SUM_COLUMNS
                ),
            )
        )
    )
    rate_exprs = (
        f"try_divide(total_{shot}_made, total_{shot}_attempted) AS {rate}"
        for shot, rate in SHOOTING_RATES.items()
    )
    return stats.selectExpr("*", *rate_exprs)


def compute_schedule_strength(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute strength of schedule: the opponent's season `win_pct` from `stats`, averaged over a team's games."""
    win_pcts = stats.select(*TEAM_SEASON_KEY, "win_pct")
    schedule = unpivot_non_null_teams(games.filter(HAS_BOTH_TEAM_IDS), "opponent_id")
    return (
        join_lookup(schedule, win_pcts, {"opponent_id": "opponent_"}, within=["season"])
        .groupBy(TEAM_SEASON_KEY)
        .agg(*exprs("avg(opponent_win_pct) AS strength_of_schedule"))
    )


def get_team_seeds(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the seed code and number per team-season, excluding those with duplicate entries as unreliable."""
    require_columns(
        entries,
        [*TABLES["tourney_entries"].required, *extra_columns],
        "tourney_entries",
    )
    return (
        entries.groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                "count(*) AS entries",
                *(f"min({name}) AS {name}" for name in ("seed_code", *extra_columns)),
            )
        )
        .filter("entries = 1")
        .selectExpr(
            *TEAM_SEASON_KEY,
            "seed_code",
            f"{seed_number('seed_code')} AS seed_number",
            *extra_columns,
        )
    )


def team_season_features(
    games: DataFrame, entries: DataFrame, season: int | None = None
) -> DataFrame:
    """Return `FEATURES` and the seed code for each team-season with games. Unseeded teams have null seeds.

    Seasons are independent, so the `season` filter is pushed down to the scans. Games are scanned twice: eagerly
    for the statistics, then lazily, reading only the team ids, for strength of schedule.
    """
    if season is not None:
        games = games.filter(f"season = {int(season)}")
        entries = entries.filter(f"season = {int(season)}")
    stats = checkpoint(compute_team_season_stats(games))
    with_schedule = stats.join(
        compute_schedule_strength(games, stats), TEAM_SEASON_KEY, "left"
    )
    return with_schedule.join(get_team_seeds(entries), TEAM_SEASON_KEY, "left")
