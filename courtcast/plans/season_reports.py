"""Team performance reports: form, records and efficiency."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import form, records, tournaments
from courtcast.operators.team_seasons import team_season_features
from courtcast.plans.features import (
    DEDUPLICATED_TEAMS_SQL,
    TEAM_GAMES_SQL,
    TEAM_SEASON_FEATURES_SQL,
)
from courtcast.sources.catalog import open_tables


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by record per league and season, with their strength of schedule."""
    games, entries, teams = open_tables(
        spark, data_dir, "regular_games", "tourney_entries", "teams"
    )
    return tournaments.find_league_leaders(team_season_features(games, entries), teams)


def pregame_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season-to-date statistics for every day it plays, excluding that day's games."""
    return form.compute_pregame_form(*open_tables(spark, data_dir, "regular_games"))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record and point margin over a trailing 28-day window."""
    return form.compute_rolling_form(*open_tables(spark, data_dir, "regular_games"))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest winning streak, longest losing streak and closing streak per team and season."""
    return form.compute_streaks(*open_tables(spark, data_dir, "regular_games"))


def location_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home, away and neutral-site records and home advantage per team and season."""
    return records.compute_location_splits(
        *open_tables(spark, data_dir, "regular_games")
    )


def possession_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tempo, points per 100 possessions and the four factors per team and season."""
    return records.compute_efficiency(*open_tables(spark, data_dir, "regular_games"))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for every pair of teams that have played each other."""
    return records.compute_head_to_head(
        *open_tables(spark, data_dir, "regular_games", "tourney_games")
    )


def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both teams' records against common opponents for each tournament matchup."""
    return records.compute_common_opponent_records(
        *open_tables(spark, data_dir, "regular_games", "tourney_games")
    )


def rating_percentage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RPI, the weighted average win percentage of a team, its opponents and their opponents."""
    return records.compute_rpi(*open_tables(spark, data_dir, "regular_games"))


def season_over_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's percentile rank per season and its performance change since the last season it played."""
    return records.compute_season_over_season_change(
        *open_tables(spark, data_dir, "regular_games")
    )


_SIDES_SQL = f"SELECT * FROM ({TEAM_GAMES_SQL}) WHERE team_id IS NOT NULL"

SEASON_LEADERS_SQL = f"""
    SELECT season, league_id,
           row_number() OVER (PARTITION BY season, league_id ORDER BY win_pct DESC, wins DESC, team_id)::INT AS place,
           team_id, team_name, games, wins, win_pct, avg_point_margin, strength_of_schedule, seed_number
    FROM ({TEAM_SEASON_FEATURES_SQL}) JOIN ({DEDUPLICATED_TEAMS_SQL}) USING (team_id)
    WHERE league_id IS NOT NULL QUALIFY place <= 10
"""

PREGAME_FORM_SQL = f"""
    WITH sides AS ({_SIDES_SQL})
    SELECT d.season, d.team_id, d.day_num, count(won) AS prior_games, count(*) FILTER (won = 1) AS prior_wins,
           avg(won) AS prior_win_pct, avg(point_margin) AS prior_avg_margin,
           coalesce(sum(field_goals_made), 0) / nullif(sum(field_goals_attempted), 0) AS prior_field_goal_pct,
           d.day_num::BIGINT - max(s.day_num) AS rest_days
    FROM (SELECT DISTINCT season, team_id, day_num FROM sides) d
    LEFT JOIN sides s ON s.season = d.season AND s.team_id = d.team_id AND s.day_num < d.day_num GROUP BY 1, 2, 3
"""

ROLLING_FORM_SQL = f"""
    WITH sides AS ({_SIDES_SQL})
    SELECT d.season, d.team_id, d.day_num, count(*) AS games, sum(won)::BIGINT AS wins, avg(won) AS win_pct,
           avg(point_margin) AS avg_margin, max(point_margin) AS best_margin, count(DISTINCT opponent_id) AS opponents
    FROM (SELECT DISTINCT season, team_id, day_num FROM sides) d
    JOIN sides s ON s.season = d.season AND s.team_id = d.team_id AND d.day_num::BIGINT - s.day_num BETWEEN 0 AND 27
    GROUP BY 1, 2, 3
"""

STREAKS_SQL = f"""
    WITH ordered AS (
        SELECT season, team_id, day_num, won,
               row_number() OVER (PARTITION BY season, team_id ORDER BY day_num, won) AS n
        FROM ({_SIDES_SQL})
    ),
    runs AS (
        SELECT season, team_id, won, count(*) AS length, min(n) AS n,
               min(day_num) AS first_day, max(day_num) AS last_day
        FROM (SELECT *, n - row_number() OVER (PARTITION BY season, team_id, won ORDER BY n) AS run FROM ordered)
        GROUP BY season, team_id, won, run
    )
    SELECT season, team_id, coalesce(max(length) FILTER (won = 1), 0) AS longest_win_streak,
           first(first_day ORDER BY length DESC, n) FILTER (won = 1) AS win_streak_start,
           first(last_day ORDER BY length DESC, n) FILTER (won = 1) AS win_streak_end,
           coalesce(max(length) FILTER (won = 0), 0) AS longest_loss_streak,
           max_by(if(won = 1, length, -length), n) AS closing_streak
    FROM runs GROUP BY season, team_id
"""

LOCATION_SPLITS_SQL = f"""
    SELECT season, team_id,
           count(*) FILTER (venue = 'H') AS home_games, count(*) FILTER (venue = 'H' AND won = 1) AS home_wins,
           count(*) FILTER (venue = 'A') AS away_games, count(*) FILTER (venue = 'A' AND won = 1) AS away_wins,
           count(*) FILTER (venue = 'N') AS neutral_games, count(*) FILTER (venue = 'N' AND won = 1) AS neutral_wins,
           count(*) - home_games - away_games - neutral_games AS unknown_games,
           avg(point_margin) FILTER (venue = 'H') AS home_margin, avg(point_margin) FILTER (venue = 'A') AS away_margin,
           home_margin - away_margin AS home_edge
    FROM ({_SIDES_SQL}) GROUP BY season, team_id
"""

EFFICIENCY_SQL = """
    WITH complete AS (
        SELECT *, (w_fga::BIGINT - w_or + w_to + l_fga - l_or + l_to + 0.475 * (w_fta::BIGINT + l_fta)) * 0.5 AS trips
        FROM regular_games
        WHERE COLUMNS('^[wl]_(score|fgm|fga|fgm3|fta|to|or|dr)$') IS NOT NULL
    ),
    sides (season, team_id, trips, points, allowed, fgm, fgm3, fga, fta, turnovers, boards, conceded) AS (
        SELECT season, w_team_id, trips, w_score, l_score, w_fgm, w_fgm3, w_fga, w_fta, w_to, w_or, l_dr FROM complete
        UNION ALL
        SELECT season, l_team_id, trips, l_score, w_score, l_fgm, l_fgm3, l_fga, l_fta, l_to, l_or, w_dr FROM complete
    )
    SELECT season, team_id, count(*) AS games, sum(trips)::DOUBLE / games AS tempo,
           100 * sum(points) / nullif(sum(trips), 0)::DOUBLE AS offensive_rating,
           100 * sum(allowed) / nullif(sum(trips), 0)::DOUBLE AS defensive_rating,
           (sum(fgm) + sum(fgm3) / 2) / nullif(sum(fga), 0) AS effective_fg_pct,
           sum(turnovers) / nullif(sum(trips), 0)::DOUBLE AS turnover_rate,
           sum(boards) / nullif(sum(boards) + sum(conceded), 0) AS offensive_rebound_rate,
           sum(fta) / nullif(sum(fga), 0) AS free_throw_rate
    FROM sides WHERE team_id IS NOT NULL GROUP BY season, team_id
"""

HEAD_TO_HEAD_SQL = """
    SELECT least(w_team_id, l_team_id) AS team_a_id, greatest(w_team_id, l_team_id) AS team_b_id, count(*) AS meetings,
           count(*) FILTER (w_team_id < l_team_id) AS team_a_wins, count(*) FILTER (in_tourney) AS tourney_meetings,
           avg(if(w_team_id < l_team_id, 1, -1) * (w_score::BIGINT - l_score)) AS avg_margin,
           min(season) AS first_season, max(season) AS last_season,
           first(day_num ORDER BY season DESC, day_num DESC) AS last_day,
           first(w_team_id ORDER BY season DESC, day_num DESC, w_team_id) AS last_winner_id
    FROM (SELECT *, false AS in_tourney FROM regular_games
          UNION ALL BY NAME SELECT *, true AS in_tourney FROM tourney_games)
    WHERE w_team_id != l_team_id GROUP BY 1, 2
"""

COMMON_OPPONENTS_SQL = f"""
    WITH records AS (
        SELECT season, team_id, opponent_id, count(*) AS games, sum(won) AS wins
        FROM ({_SIDES_SQL}) WHERE team_id != opponent_id GROUP BY ALL
    ),
    pairings AS (
        SELECT DISTINCT season, least(w_team_id, l_team_id) AS team_a_id, greatest(w_team_id, l_team_id) AS team_b_id
        FROM tourney_games WHERE w_team_id != l_team_id
    ),
    shared AS (
        SELECT p.*, a.games AS a_games, a.wins AS a_wins, b.games AS b_games, b.wins AS b_wins
        FROM pairings p JOIN records a ON a.season = p.season AND a.team_id = team_a_id
        JOIN records b ON b.season = p.season AND b.team_id = team_b_id AND b.opponent_id = a.opponent_id
    )
    SELECT season, team_a_id, team_b_id, count(a_games) AS common_opponents,
           coalesce(sum(a_games), 0)::BIGINT AS team_a_games, coalesce(sum(a_wins), 0)::BIGINT AS team_a_wins,
           coalesce(sum(b_games), 0)::BIGINT AS team_b_games, coalesce(sum(b_wins), 0)::BIGINT AS team_b_wins,
           sum(a_wins) / sum(a_games) - sum(b_wins) / sum(b_games) AS win_pct_edge
    FROM pairings LEFT JOIN shared USING (season, team_a_id, team_b_id) GROUP BY 1, 2, 3
"""

RPI_SQL = f"""
    WITH sides AS (SELECT season, team_id, opponent_id, won FROM ({_SIDES_SQL}) WHERE team_id != opponent_id),
    elsewhere AS (
        SELECT DISTINCT season, opponent_id AS team_id, team_id AS opponent_id,
               (sum(won) OVER team - sum(won) OVER pair) / nullif(count(*) OVER team - count(*) OVER pair, 0) AS share
        FROM sides s
        WINDOW team AS (PARTITION BY season, s.team_id), pair AS (PARTITION BY season, s.team_id, s.opponent_id)
    ),
    one_hop AS (
        SELECT season, team_id, avg(won) AS win_pct, avg(share) AS opp_win_pct
        FROM sides JOIN elsewhere USING (season, team_id, opponent_id) GROUP BY ALL
    )
    SELECT t.season, t.team_id, t.win_pct, t.opp_win_pct, avg(o.opp_win_pct) AS opp_opp_win_pct,
           0.25 * t.win_pct + 0.5 * t.opp_win_pct + 0.25 * opp_opp_win_pct AS rpi
    FROM one_hop t JOIN sides s USING (season, team_id)
    JOIN one_hop o ON o.season = s.season AND o.team_id = s.opponent_id
    GROUP BY 1, 2, 3, 4
"""

SEASON_CHANGE_SQL = f"""
    SELECT *, lag(season) OVER team AS previous_season, win_pct - lag(win_pct) OVER team AS win_pct_change,
           avg_point_margin - lag(avg_point_margin) OVER team AS margin_change,
           win_pct_percentile - lag(win_pct_percentile) OVER team AS percentile_change
    FROM (
        SELECT season, team_id, win_pct, avg_point_margin,
               percent_rank() OVER (PARTITION BY season ORDER BY win_pct) AS win_pct_percentile
        FROM ({TEAM_SEASON_FEATURES_SQL})
    )
    WINDOW team AS (PARTITION BY team_id ORDER BY season)
"""
