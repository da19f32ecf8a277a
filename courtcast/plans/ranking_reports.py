"""Reports on external ranking systems."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import rankings
from courtcast.schemas import LAST_DAY_BEFORE_TOURNAMENT
from courtcast.sources.catalog import open_tables


def consensus_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all ranking systems into one pre-tournament consensus per team and season."""
    return rankings.compute_consensus_ranks(*open_tables(spark, data_dir, "rankings"))


def ranks_at_game_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular-season game with both teams' pregame consensus ranks and an upset flag."""
    return rankings.compute_pregame_ranks(
        *open_tables(spark, data_dir, "regular_games", "rankings")
    )


def ranking_system_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranking system's accuracy at predicting tournament winners, as a baseline for the win model."""
    return rankings.compute_system_accuracy(
        *open_tables(spark, data_dir, "tourney_games", "rankings")
    )


def ranking_system_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between the systems' pre-tournament rankings."""
    return rankings.compute_system_agreement(*open_tables(spark, data_dir, "rankings"))


def ranking_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest rank gains per ranking system and season."""
    return rankings.find_top_rank_gains(*open_tables(spark, data_dir, "rankings"))


# Each rank is valid until `next_day`, when the same system next ranks the team in that season.
_RELEASES_SQL = """
    SELECT season, system_name, team_id, ranking_day_num AS day, min(ordinal_rank) AS rank,
           lead(ranking_day_num) OVER later AS next_day, lead(min(ordinal_rank)) OVER later AS next_rank
    FROM rankings WHERE ordinal_rank IS NOT NULL GROUP BY 1, 2, 3, 4
    WINDOW later AS (PARTITION BY season, system_name, team_id ORDER BY ranking_day_num)
"""

_FINAL_RANKS_SQL = f"""
    SELECT season, system_name, team_id, max_by(rank, day) AS rank
    FROM ({_RELEASES_SQL}) WHERE day <= {LAST_DAY_BEFORE_TOURNAMENT} GROUP BY ALL
"""

CONSENSUS_SQL = f"""
    SELECT season, team_id, count(*) AS systems, avg(rank) AS mean_rank, median(rank::DOUBLE) AS median_rank,
           min(rank) AS best_rank, max(rank) AS worst_rank, stddev_pop(rank) AS rank_deviation
    FROM ({_FINAL_RANKS_SQL}) GROUP BY ALL
"""

RANKS_BEFORE_GAMES_SQL = f"""
    WITH games AS (
        SELECT DISTINCT season, day_num, w_team_id, l_team_id FROM regular_games
        WHERE w_team_id IS NOT NULL AND l_team_id IS NOT NULL
    ),
    standing AS (
        SELECT d.season, d.day_num, d.team_id, count(rank) AS systems, sum(rank)::DOUBLE / count(rank) AS mean_rank
        FROM (SELECT DISTINCT season, day_num, unnest([w_team_id, l_team_id]) AS team_id FROM games) d
        LEFT JOIN ({_RELEASES_SQL}) r
          ON r.season = d.season AND r.team_id = d.team_id
         AND day < day_num AND day_num <= coalesce(next_day, 2147483647)
        GROUP BY 1, 2, 3
    )
    SELECT g.*, w.systems AS w_systems, w.mean_rank AS w_mean_rank, l.systems AS l_systems, l.mean_rank AS l_mean_rank,
           w.mean_rank > l.mean_rank AS upset
    FROM games g
    JOIN standing w ON w.season = g.season AND w.day_num = g.day_num AND w.team_id = w_team_id
    JOIN standing l ON l.season = g.season AND l.day_num = g.day_num AND l.team_id = l_team_id
"""

SYSTEM_ACCURACY_SQL = f"""
    WITH releases AS ({_RELEASES_SQL})
    SELECT *, rank() OVER (PARTITION BY season ORDER BY accuracy DESC)::INT AS place
    FROM (
        SELECT g.season, w.system_name, count(*) AS games, count(*) FILTER (w.rank < l.rank) AS correct,
               count(*) FILTER (w.rank = l.rank) AS tied, (correct + tied / 2) / games AS accuracy
        FROM tourney_games g
        JOIN releases w ON w.season = g.season AND w.team_id = w_team_id
                       AND w.day < day_num AND day_num <= coalesce(w.next_day, 2147483647)
        JOIN releases l ON l.season = g.season AND l.team_id = l_team_id AND l.system_name = w.system_name
                       AND l.day < day_num AND day_num <= coalesce(l.next_day, 2147483647)
        WHERE w_team_id != l_team_id GROUP BY 1, 2
    )
"""

SYSTEM_AGREEMENT_SQL = f"""
    WITH final_ranks AS ({_FINAL_RANKS_SQL})
    SELECT season, a.system_name AS system_a, b.system_name AS system_b, count(*) AS shared_teams,
           avg(abs(a.rank::BIGINT - b.rank)) AS mean_abs_gap, nullif(corr(a.rank, b.rank), 'NaN') AS correlation
    FROM final_ranks a JOIN final_ranks b USING (season, team_id) WHERE a.system_name < b.system_name GROUP BY ALL
"""

TOP_RANK_GAINS_SQL = f"""
    SELECT season, system_name,
           row_number() OVER (
               PARTITION BY season, system_name ORDER BY next_rank::BIGINT - rank, next_day, team_id
           )::INT AS place,
           team_id, day AS from_day, next_day AS to_day, rank AS from_rank, next_rank AS to_rank,
           rank::BIGINT - next_rank AS climb
    FROM ({_RELEASES_SQL}) WHERE next_rank < rank QUALIFY place <= 10
"""
