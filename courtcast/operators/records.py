"""Team and head-to-head records, location splits, and derived ratings."""

from pyspark.sql import DataFrame

from courtcast.functions.games import (
    TEAM_PAIR_EXPRS,
    TEAM_A_MARGIN,
    TEAM_A_WIN,
    HAS_DISTINCT_TEAMS,
)
from courtcast.functions.sql import exprs
from courtcast.operators.team_games import unpivot_non_null_teams
from courtcast.scaling.lookup import (
    TEAM_PAIR_PREFIXES,
    join_lookup,
    join_lookup_on_keys,
)
from courtcast.scaling.ordered import sum_before
from courtcast.scaling.sizes import checkpoint_for_sizing
from courtcast.scaling.tiles import JoinSide, tiled_join
from courtcast.schemas import TEAM_SEASON_KEY
from courtcast.sources.workspace import checkpoint

# The share of free throws that end a possession.
FREE_THROW_POSSESSION_FACTOR = 0.475

_OPPONENT_PREFIXES = {"opponent_id": "opponent_"}
_MATCHUP_KEY = ["season", "team_a_id", "team_b_id"]


def compute_records_by_opponent(games: DataFrame) -> DataFrame:
    """Count `games` and `wins` per season, team and opponent. Each pair appears in both directions."""
    return (
        unpivot_non_null_teams(games.filter(HAS_DISTINCT_TEAMS), "opponent_id", "won")
        .groupBy(*TEAM_SEASON_KEY, "opponent_id")
        .agg(*exprs("count(*) AS games", "sum(won) AS wins"))
    )


def compute_location_splits(games: DataFrame) -> DataFrame:
    """Compute home, away and neutral records per team-season, and the difference between home and away margins."""
    venue_filters = {
        "home": "venue = 'H'",
        "away": "venue = 'A'",
        "neutral": "venue = 'N'",
    }
    count_exprs = (
        count_sql
        for venue, condition in venue_filters.items()
        for count_sql in (
            f"count_if({condition}) AS {venue}_games",
            f"count_if({condition} AND won = 1) AS {venue}_wins",
        )
    )
    return (
        unpivot_non_null_teams(games, "won", "venue", "point_margin")
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                *count_exprs,
                "count_if((venue IN ('H', 'A', 'N')) IS NOT TRUE) AS unknown_games",
                *(
                    f"avg(point_margin) FILTER (WHERE {venue_filters[venue]}) AS {venue}_margin"
                    for venue in ("home", "away")
                ),
            )
        )
        .selectExpr("*", "home_margin - away_margin AS home_edge")
    )


def compute_efficiency(games: DataFrame) -> DataFrame:
    """Compute tempo, points per 100 possessions and the four factors per team-season from complete box scores."""
    required_columns = [
        f"{side}_{stat}"
        for side in "wl"
        for stat in ("score", "fgm", "fga", "fgm3", "fta", "to", "or", "dr")
    ]
    measures = (
        "points",
        "points_allowed",
        "field_goals_made",
        "field_goals_attempted",
        "three_pointers_made",
        "free_throws_attempted",
        "turnovers",
        "offensive_rebounds",
        "both_trips",
        "both_free_throws",
    )
    complete_games = games.dropna(subset=required_columns).selectExpr(
        "*",
        "bigint(w_fga) - w_or + w_to + l_fga - l_or + l_to AS both_trips",
        "bigint(w_fta) + l_fta AS both_free_throws",
    )
    return (
        unpivot_non_null_teams(
            complete_games, *measures, rebounds_conceded=("l_dr", "w_dr")
        )
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                "count(*) AS games",
                *(
                    f"sum({name}) AS {name}"
                    for name in (*measures, "rebounds_conceded")
                ),
            )
        )
        # The factor is a decimal literal, so possessions that cancel out are exactly zero.
        .selectExpr(
            "*",
            f"double(both_trips + {FREE_THROW_POSSESSION_FACTOR} * both_free_throws) / 2 AS possessions",
        )
        .selectExpr(
            *TEAM_SEASON_KEY,
            "games",
            "possessions / games AS tempo",
            "try_divide(100D * points, possessions) AS offensive_rating",
            "try_divide(100D * points_allowed, possessions) AS defensive_rating",
            "try_divide(field_goals_made + 0.5D * three_pointers_made, field_goals_attempted) AS effective_fg_pct",
            "try_divide(turnovers, possessions) AS turnover_rate",
            "try_divide(offensive_rebounds, offensive_rebounds + rebounds_conceded) AS offensive_rebound_rate",
            "try_divide(free_throws_attempted, field_goals_attempted) AS free_throw_rate",
        )
    )


def compute_head_to_head(
    regular_games: DataFrame, tourney_games: DataFrame
) -> DataFrame:
    """Compute the all-time record and latest meeting for each pair of teams that have played each other."""

    def select_meetings(games: DataFrame, in_tourney: bool) -> DataFrame:
        return games.filter(HAS_DISTINCT_TEAMS).selectExpr(
            "season",
            "day_num",
            *TEAM_PAIR_EXPRS,
            f"{TEAM_A_WIN} AS a_won",
            f"{TEAM_A_MARGIN} AS margin",
            f"{in_tourney} AS in_tourney",
        )

    return (
        select_meetings(regular_games, False)
        .unionByName(select_meetings(tourney_games, True))
        .groupBy("team_a_id", "team_b_id")
        .agg(
            *exprs(
                "count(*) AS meetings",
                "sum(a_won) AS team_a_wins",
                "count_if(in_tourney) AS tourney_meetings",
                "avg(margin) AS avg_margin",
                "min(season) AS first_season",
                "max(struct(season, day_num, a_won)) AS latest",
            )
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.season AS last_season",
            "latest.day_num AS last_day",
            "if(latest.a_won = 1, team_a_id, team_b_id) AS last_winner_id",
        )
    )


def compute_common_opponent_records(
    regular_games: DataFrame, tourney_games: DataFrame
) -> DataFrame:
    """Compute both teams' regular-season records against common opponents for each tournament matchup.

    Each matchup expands the shorter of its two schedules and looks up those opponents in the other, which
    avoids join fan-out from a team with a very large schedule.
    """
    records = checkpoint(compute_records_by_opponent(regular_games))
    matchups = checkpoint_for_sizing(
        tourney_games.filter(HAS_DISTINCT_TEAMS)
        .selectExpr("season", *TEAM_PAIR_EXPRS)
        .distinct()
    )
    opponent_counts = checkpoint_for_sizing(
        records.groupBy(TEAM_SEASON_KEY).agg(*exprs("count(*) AS opponents"))
    )
    oriented_matchups = join_lookup(
        matchups, opponent_counts, TEAM_PAIR_PREFIXES, within=["season"], how="inner"
    ).selectExpr(
        *_MATCHUP_KEY,
        "a_opponents <= b_opponents AS walks_a",
        "if(walks_a, team_a_id, team_b_id) AS team_id",
        "if(walks_a, team_b_id, team_a_id) AS other_id",
    )
    candidate_opponents = tiled_join(
        JoinSide(checkpoint(oriented_matchups), "other_id"),
        JoinSide(records, "opponent_id"),
        TEAM_SEASON_KEY,
    )
    count_exprs = {
        f"team_{side}_{measure}": f"sum(if({is_expanded_side}, {measure}, other_{measure}))"
        for side, is_expanded_side in (("a", "walks_a"), ("b", "NOT walks_a"))
        for measure in ("games", "wins")
    }
    common_records = (
        join_lookup(
            checkpoint_for_sizing(candidate_opponents),
            records,
            {"other_id": "other_"},
            within=["season", "opponent_id"],
            how="inner",
        )
        .groupBy(_MATCHUP_KEY)
        .agg(
            *exprs(
                "count(*) AS common_opponents",
                *(f"{count_sql} AS {name}" for name, count_sql in count_exprs.items()),
            )
        )
    )
    return (
        matchups.join(common_records, _MATCHUP_KEY, "left")
        .selectExpr(
            "*",
            "team_a_wins / team_a_games - team_b_wins / team_b_games AS win_pct_edge",
        )
        .fillna(0, ["common_opponents", *count_exprs])
    )


def compute_rpi(games: DataFrame) -> DataFrame:
    """Compute the rating percentage index (RPI): 25% own win rate, 50% opponents' and 25% opponents' opponents'.

    An opponent's record excludes its games against the rated team.
    """

    def game_weighted_mean_sql(column: str) -> str:
        return f"sum(games * {column}) / sum(if({column} IS NULL, NULL, games))"

    records = checkpoint(compute_records_by_opponent(games))
    totals = checkpoint_for_sizing(
        records.groupBy(TEAM_SEASON_KEY).agg(
            *exprs("sum(games) AS games", "sum(wins) AS wins")
        )
    )
    win_pcts = checkpoint(
        join_lookup(records, totals, _OPPONENT_PREFIXES, within=["season"])
        .selectExpr(
            "*",
            "try_divide(opponent_wins - (games - wins), opponent_games - games) AS elsewhere",
        )
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                "sum(wins) / sum(games) AS win_pct",
                f"{game_weighted_mean_sql('elsewhere')} AS opp_win_pct",
            )
        )
    )
    opp_opp_win_pcts = (
        join_lookup(
            records, win_pcts.drop("win_pct"), _OPPONENT_PREFIXES, within=["season"]
        )
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                f"{game_weighted_mean_sql('opponent_opp_win_pct')} AS opp_opp_win_pct"
            )
        )
    )
    return win_pcts.join(opp_opp_win_pcts, TEAM_SEASON_KEY).selectExpr(
        "*", "0.25D * win_pct + 0.5D * opp_win_pct + 0.25D * opp_opp_win_pct AS rpi"
    )


def compute_season_over_season_change(games: DataFrame) -> DataFrame:
    """Compute each team's win rate, margin and in-season percentile, and their changes since it last played a season."""
    team_seasons = checkpoint(
        unpivot_non_null_teams(games, "won", "point_margin")
        .groupBy(TEAM_SEASON_KEY)
        .agg(*exprs("avg(won) AS win_pct", "avg(point_margin) AS avg_point_margin"))
    )
    # Rank distinct win percentages rather than teams, so that no task has to sort an entire season.
    histogram = team_seasons.groupBy("season", "win_pct").agg(
        *exprs("count(*) AS teams")
    )
    percentiles = sum_before(
        histogram, ["season"], "win_pct", "teams", chunk="floor(win_pct * 1000)"
    ).selectExpr(
        "season",
        "win_pct",
        "sum_before / greatest(sum_all - 1, 1) AS win_pct_percentile",
    )
    team_window = "OVER (PARTITION BY team_id ORDER BY season)"
    change_columns = {
        "win_pct": "win_pct_change",
        "avg_point_margin": "margin_change",
        "win_pct_percentile": "percentile_change",
    }
    return join_lookup_on_keys(
        team_seasons, checkpoint_for_sizing(percentiles), ["season", "win_pct"]
    ).selectExpr(
        *TEAM_SEASON_KEY,
        *change_columns,
        f"lag(season) {team_window} AS previous_season",
        *(
            f"{column} - lag({column}) {team_window} AS {alias}"
            for column, alias in change_columns.items()
        ),
    )
