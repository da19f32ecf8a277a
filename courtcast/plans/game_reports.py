"""Aggregate statistics and outlier reports across all games."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import scoring_profile
from courtcast.schemas import STAT_COLUMNS
from courtcast.sources.catalog import open_tables


def monthly_scoring_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scoring, overtime and home advantage metrics by month, by season and overall."""
    return scoring_profile.compute_monthly_scoring(
        *open_tables(spark, data_dir, "regular_games", "seasons")
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of per-game points and each box score statistic, by season."""
    return scoring_profile.compute_stat_quantiles(
        *open_tables(spark, data_dir, "regular_games")
    )


def approx_distinct_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of teams and pairings, per season and cumulatively."""
    return scoring_profile.estimate_distinct_teams_and_pairings(
        *open_tables(spark, data_dir, "regular_games", "tourney_games")
    )


def unusual_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team box scores that are outliers for their season and likely to be data entry errors."""
    return scoring_profile.find_box_score_outliers(
        *open_tables(spark, data_dir, "regular_games")
    )


MONTHLY_SCORING_SQL = r"""
    WITH dated AS (
        SELECT g.*,
               CASE WHEN regexp_full_match(day_zero, '\d\d/\d\d/\d{4}') AND day_num BETWEEN 0 AND 366
                    THEN strftime(try_strptime(day_zero, '%m/%d/%Y')::DATE + day_num, '%Y-%m') END AS month
        FROM regular_games g LEFT JOIN seasons USING (season)
    )
    SELECT coalesce(season::VARCHAR, 'all') AS season_label, coalesce(label, 'all') AS month_label, count(*) AS games,
           avg(w_score::BIGINT + l_score) AS avg_total_points, median(w_score::DOUBLE - l_score) AS median_margin,
           avg((num_ot > 0)::INT) AS overtime_share,
           avg((w_loc = 'H')::INT) FILTER (w_loc IN ('H', 'A')) AS home_win_share
    FROM (SELECT *, coalesce(month, 'unknown') AS label FROM dated) GROUP BY ROLLUP (season, label)
"""

STAT_QUANTILES_SQL = f"""
    WITH ordered AS (
        SELECT season, name[3:] AS stat, list(x ORDER BY x) AS xs
        FROM (UNPIVOT regular_games ON w_score, l_score, {", ".join(STAT_COLUMNS)} INTO NAME name VALUE x) GROUP BY ALL
    )
    SELECT season, stat, percent_point, len(xs) AS value_count, xs[(percent_point * len(xs) + 99) // 100] AS estimate
    FROM (SELECT *, unnest({list(scoring_profile.PERCENTILES)}) AS percent_point FROM ordered)
"""
