"""Team form over a season: pregame features, rolling statistics and streaks.

Games are pre-aggregated by team and day, so each window partition holds at most one row per calendar day,
regardless of how many games the team has.
"""

from pyspark.sql import DataFrame

from courtcast.functions.games import (
    HAS_BOTH_TEAM_IDS,
    TEAM_PAIR_EXPRS,
    TEAM_A_WIN,
    HAS_DISTINCT_TEAMS,
    WINNER_AT_HOME,
)
from courtcast.functions.sql import exprs
from courtcast.operators.team_games import unpivot_non_null_teams
from courtcast.scaling.lookup import TEAM_PAIR_PREFIXES, join_lookup
from courtcast.scaling.sizes import estimate_partition_count
from courtcast.schemas import TEAM_SEASON_KEY

TEAM_DAY = [*TEAM_SEASON_KEY, "day_num"]
PREGAME_FEATURES = (
    "prior_win_pct",
    "prior_avg_margin",
    "prior_field_goal_pct",
    "rest_days",
)

_TEAM_SEASON_WINDOW_SPEC = "PARTITION BY season, team_id ORDER BY day_num"
OVER_PRIOR_DAYS = f"OVER ({_TEAM_SEASON_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def team_days(games: DataFrame, *stats: str) -> DataFrame:
    """Aggregate games by team and game day. `margin_games` counts the games with both scores present."""
    return (
        unpivot_non_null_teams(games, "day_num", "won", "point_margin", *stats)
        .groupBy(TEAM_DAY)
        .agg(
            *exprs(
                "count(*) AS games",
                "sum(won) AS wins",
                "count(point_margin) AS margin_games",
                "sum(point_margin) AS margin",
                *(f"sum({stat}) AS {stat}" for stat in stats),
            )
        )
    )


def compute_pregame_form(games: DataFrame) -> DataFrame:
    """Compute season-to-date statistics per team and game day, using only earlier days to avoid leakage."""

    def prior_sum_expr(column: str) -> str:
        return f"coalesce(sum({column}) {OVER_PRIOR_DAYS}, 0)"

    made_col = "field_goals_made"
    attempted_col = "field_goals_attempted"
    return team_days(games, made_col, attempted_col).selectExpr(
        *TEAM_DAY,
        f"{prior_sum_expr('games')} AS prior_games",
        f"{prior_sum_expr('wins')} AS prior_wins",
        f"try_divide({prior_sum_expr('wins')}, {prior_sum_expr('games')}) AS prior_win_pct",
        f"try_divide({prior_sum_expr('margin')}, {prior_sum_expr('margin_games')}) AS prior_avg_margin",
        f"try_divide({prior_sum_expr(made_col)}, {prior_sum_expr(attempted_col)}) AS prior_field_goal_pct",
        f"bigint(day_num) - lag(day_num) OVER ({_TEAM_SEASON_WINDOW_SPEC}) AS rest_days",
    )


def build_pregame_matchups(games: DataFrame) -> DataFrame:
    """Build labeled form and venue differences for regular-season games where both teams have all pregame features."""
    form = compute_pregame_form(games).select(*TEAM_DAY, *PREGAME_FEATURES).dropna()
    pairs = games.filter(HAS_DISTINCT_TEAMS).selectExpr(
        "season",
        "day_num",
        *TEAM_PAIR_EXPRS,
        f"{TEAM_A_WIN} AS team_a_win",
        f"double(if(team_a_win = 1, 1, -1) * {WINNER_AT_HOME}) AS diff_home",
    )
    return join_lookup(
        pairs, form, TEAM_PAIR_PREFIXES, within=["season", "day_num"], how="inner"
    ).selectExpr(
        *pairs.columns,
        *(f"double(a_{name} - b_{name}) AS diff_{name}" for name in PREGAME_FEATURES),
    )


def compute_rolling_form(games: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each team's rolling record, margins and distinct opponent count, up to and including each game day.

    The distinct count is a running sum of deltas, which avoids collecting opponents into a set. A matchup adds 1
    on its game day and subtracts 1 when it leaves the window or the same opponent is played again.
    """
    # Each game produces four rows: per team, one on the game day and one on the day it leaves the window.
    num_partitions = estimate_partition_count(games, 4)
    team_games = unpivot_non_null_teams(games, "day_num", "won", "point_margin")
    opponent_deltas = (
        unpivot_non_null_teams(
            games.filter(HAS_BOTH_TEAM_IDS), "day_num", "opponent_id"
        )
        .repartition(num_partitions, *TEAM_SEASON_KEY, "opponent_id")
        .groupBy(*TEAM_SEASON_KEY, "opponent_id")
        .agg(*exprs("sort_array(collect_set(bigint(day_num))) AS met_on"))
        .selectExpr(*TEAM_SEASON_KEY, "met_on", "posexplode(met_on) AS (i, day)")
        .selectExpr(
            *TEAM_SEASON_KEY,
            f"stack(2, day, 1, least(day + {int(window_days)}, get(met_on, i + 1)), -1) AS (day_num, new_opponents)",
        )
    )
    daily_stats = (
        team_games.unionByName(opponent_deltas, allowMissingColumns=True)
        .repartition(num_partitions, *TEAM_DAY)
        .groupBy(TEAM_DAY)
        .agg(
            *exprs(
                "count(won) AS played",
                "sum(won) AS won",
                "count(point_margin) AS margin_games",
                "sum(point_margin) AS margin",
                "max(point_margin) AS best",
                "sum(new_opponents) AS new_opponents",
            )
        )
        .repartition(num_partitions, *TEAM_SEASON_KEY)
    )
    rolling_window = f"OVER ({_TEAM_SEASON_WINDOW_SPEC} RANGE BETWEEN {int(window_days) - 1} PRECEDING AND CURRENT ROW)"
    return (
        daily_stats.selectExpr(
            *TEAM_DAY,
            "played",
            f"sum(played) {rolling_window} AS games",
            f"sum(won) {rolling_window} AS wins",
            f"try_divide(sum(margin) {rolling_window}, sum(margin_games) {rolling_window}) AS avg_margin",
            f"max(best) {rolling_window} AS best_margin",
            f"coalesce(sum(new_opponents) OVER ({_TEAM_SEASON_WINDOW_SPEC}), 0) AS opponents",
        )
        .filter("played > 0")
        .selectExpr(
            *TEAM_SEASON_KEY,
            "int(day_num) AS day_num",
            "games",
            "wins",
            "wins / games AS win_pct",
            "avg_margin",
            "best_margin",
            "opponents",
        )
    )


def compute_streaks(games: DataFrame) -> DataFrame:
    """Compute the longest winning streak, longest losing streak and closing streak for each team-season.

    Within a day, losses are ordered before wins. Uses gaps-and-islands grouping: wins with the same cumulative
    loss count form one streak, and vice versa.
    """
    num_partitions = estimate_partition_count(games, 2)
    streaks = (
        unpivot_non_null_teams(games, "day_num", "won")
        .repartition(num_partitions, *TEAM_DAY)
        .groupBy(TEAM_DAY)
        .agg(*exprs("sum(won) AS wins", "sum(1 - won) AS losses"))
        .repartition(num_partitions, *TEAM_SEASON_KEY)
        .selectExpr(
            "*",
            f"sum(wins) OVER ({_TEAM_SEASON_WINDOW_SPEC}) - wins AS wins_before",
            f"sum(losses) OVER ({_TEAM_SEASON_WINDOW_SPEC}) AS losses_so_far",
        )
        .selectExpr(
            *TEAM_DAY,
            "stack(2, 0, losses, wins_before, 1, wins, losses_so_far) AS (won, games, run)",
        )
        .filter("games > 0")
        .groupBy(*TEAM_SEASON_KEY, "won", "run")
        .agg(
            *exprs(
                "sum(games) AS length",
                "min(day_num) AS first_day",
                "max(day_num) AS last_day",
            )
        )
    )
    return streaks.groupBy(TEAM_SEASON_KEY).agg(
        *exprs(
            "max(length * won) AS longest_win_streak",
            "max_by(first_day, struct(length, -run)) FILTER (WHERE won = 1) AS win_streak_start",
            "max_by(last_day, struct(length, -run)) FILTER (WHERE won = 1) AS win_streak_end",
            "max(length * (1 - won)) AS longest_loss_streak",
            "max_by(if(won = 1, length, -length), 2L * last_day + won) AS closing_streak",
        )
    )
