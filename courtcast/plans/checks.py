"""Data-quality reports on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.models import bundles
from courtcast.operators import holdout, matchups, quality
from courtcast.operators.team_seasons import FEATURES
from courtcast.plans.features import TEAM_SEASON_FEATURES_SQL, build_matchup_features
from courtcast.plans.loading import unknown_team_ids
from courtcast.schemas import (
    CURRENT_SEASON,
    GAME_COLUMNS,
    STAT_COLUMNS,
    TOURNAMENT_GAMES,
)
from courtcast.sources.catalog import Catalog, open_tables
from courtcast.sources.stored import StoredTable
from courtcast.sources.workspace import checkpoint, create_scratch_dir

GAME_TABLES = ("regular_games", "tourney_games")


def run_box_score_check(
    spark: SparkSession, data_dir: str, quarantine_dir: str
) -> DataFrame:
    """Quarantine invalid games with the rules they violate, and count violations by table, season and rule."""
    tables = dict(zip(GAME_TABLES, open_tables(spark, data_dir, *GAME_TABLES)))
    quarantine = StoredTable(spark, f"{quarantine_dir}/box_scores")
    quarantine.replace(quality.find_invalid_games(tables))
    return quality.count_rule_violations(tables, quarantine.read())


def check_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regular-season and tournament games that violate each box score rule, by season."""
    return run_box_score_check(spark, data_dir, create_scratch_dir(spark, "quarantine"))


def check_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team ids referenced by games or tournament entries but missing from the teams table."""
    return quality.with_preview_flag(
        checkpoint(unknown_team_ids(Catalog(spark, data_dir)))
    )


def check_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the lookup tables, which would cause join fan-out."""
    return quality.find_duplicate_lookup_keys(
        dict(
            zip(quality.LOOKUP_KEYS, open_tables(spark, data_dir, *quality.LOOKUP_KEYS))
        )
    )


def find_repeated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate regular-season games and flag those whose records conflict."""
    return quality.find_duplicate_games(*open_tables(spark, data_dir, "regular_games"))


def check_tournament_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams whose tournament games violate single-elimination rules, such as playing after a loss."""
    return quality.find_knockout_violations(
        *open_tables(spark, data_dir, "tourney_games", "tourney_entries")
    )


def check_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tournament games that are unusable for training and list their missing features."""
    return matchups.unusable_games(build_matchup_features(Catalog(spark, data_dir)))


def check_holdout_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations in the manually entered holdout results."""
    return holdout.broken_rules(*open_tables(spark, data_dir, "holdout_games"))


def check_model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored model and report whether it can be evaluated on the holdout without leakage."""
    validated = bundles.with_validation_status(
        *open_tables(spark, data_dir, "model_bundles")
    )
    return validated.select(
        "model_name", "status", "term_count", "unknown_features", "holdout_safe"
    )


RULE_VIOLATION_COUNTS_SQL = f"""
    WITH games AS (
        SELECT *, [{", ".join(STAT_COLUMNS)}] AS stats
        FROM (SELECT 'regular_games' AS table_name, * FROM regular_games
              UNION ALL BY NAME SELECT 'tourney_games' AS table_name, * FROM tourney_games)
    ),
    counts AS (
        SELECT table_name, season, count(*) AS season_rows,
               count(*) FILTER (w_team_id IS NULL OR l_team_id IS NULL) AS null_team,
               count(*) FILTER (w_team_id = l_team_id) AS same_team,
               count(*) FILTER (w_score IS NULL OR l_score IS NULL) AS null_score,
               count(*) FILTER (w_score <= l_score) AS not_winning,
               count(*) FILTER (coalesce(w_loc, '') NOT IN ('H', 'A', 'N')) AS bad_location,
               count(*) FILTER (list_count(stats) < {len(STAT_COLUMNS)}) AS null_stat,
               count(*) FILTER (list_min(stats || [w_score, l_score, num_ot]) < 0) AS negative,
               count(*) FILTER (w_fgm > w_fga OR w_fgm3 > w_fga3 OR w_ftm > w_fta
                                OR l_fgm > l_fga OR l_fgm3 > l_fga3 OR l_ftm > l_fta) AS made_over_attempted,
               count(*) FILTER (w_score != 2 * w_fgm::BIGINT + w_fgm3 + w_ftm
                                OR l_score != 2 * l_fgm::BIGINT + l_fgm3 + l_ftm) AS points_mismatch
        FROM games GROUP BY ALL
    )
    SELECT table_name, season, rule_name, bad_rows, season_rows
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, season, season_rows)) INTO NAME rule_name VALUE bad_rows)
    WHERE bad_rows > 0
"""

UNKNOWN_TEAM_IDS_SQL = """
    SELECT team_id, count(*) FILTER (source = 'regular') AS regular_refs,
           count(*) FILTER (source = 'tourney') AS tourney_refs, count(*) FILTER (source = 'entry') AS entry_refs,
           min(season) AS first_season, max(season) AS last_season, rank() OVER (ORDER BY team_id) <= 10 AS in_preview
    FROM (
        SELECT 'regular' AS source, season, unnest([w_team_id, l_team_id]) AS team_id FROM regular_games
        UNION ALL SELECT 'tourney', season, unnest([w_team_id, l_team_id]) FROM tourney_games
        UNION ALL SELECT 'entry', season, team_id FROM tourney_entries
    )
    WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams) GROUP BY team_id
"""

DUPLICATE_LOOKUP_KEYS_SQL = """
    SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT [looked_up]) AS distinct_values,
           distinct_values > 1 AS conflicting
    FROM (
        SELECT 'teams' AS table_name, team_id::VARCHAR AS key_text, team_name AS looked_up FROM teams
        UNION ALL SELECT 'tourney_entries', concat_ws('/', season, team_id), seed_code FROM tourney_entries
        UNION ALL SELECT 'rankings', concat_ws('/', season, ranking_day_num, team_id, system_name),
                         ordinal_rank::VARCHAR FROM rankings
    )
    GROUP BY table_name, key_text HAVING count(*) > 1
"""

DUPLICATE_GAMES_SQL = f"""
    SELECT season, day_num, least(w_team_id, l_team_id) AS team_a_id, greatest(w_team_id, l_team_id) AS team_b_id,
           count(*) AS reports, count(DISTINCT ({", ".join(GAME_COLUMNS)})) AS versions,
           count(DISTINCT w_team_id) > 1 AS winner_disputed, count(DISTINCT [w_score, l_score]) > 1 AS score_disputed
    FROM regular_games WHERE w_team_id IS NOT NULL AND l_team_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

KNOCKOUT_VIOLATIONS_SQL = """
    WITH results AS (
        SELECT DISTINCT season, day_num, w_team_id, l_team_id FROM tourney_games WHERE w_team_id != l_team_id
    ),
    runs AS (
        SELECT season, team_id, count(*) AS games, count(*) FILTER (team_id = l_team_id) AS losses,
               min(day_num) FILTER (team_id = l_team_id) AS first_loss_day, max(day_num) AS last_day,
               count(DISTINCT day_num) AS days
        FROM (SELECT *, unnest([w_team_id, l_team_id]) AS team_id FROM results) GROUP BY ALL
    )
    SELECT * EXCLUDE (days, entries),
           if(entries IS NULL, ['not_entered'], []) || if(games > days, ['twice_in_a_day'], [])
           || if(losses > 1, ['lost_twice'], []) || if(last_day > first_loss_day, ['played_after_loss'], [])
               AS broken_rules
    FROM runs
    LEFT JOIN (SELECT season, team_id, count(*) AS entries FROM tourney_entries GROUP BY ALL) USING (season, team_id)
    WHERE len(broken_rules) > 0
"""

UNUSABLE_GAMES_SQL = f"""
    WITH features AS ({TEAM_SEASON_FEATURES_SQL}),
    games AS (
        SELECT g.season, g.day_num, w_team_id, l_team_id,
               list_sort(list_distinct([
                   {", ".join(f"if(a.{name} + b.{name}::DOUBLE IS NULL, '{name}', NULL)" for name in FEATURES)}
               ])) AS lacking,
               CASE WHEN w_team_id IS NULL OR l_team_id IS NULL THEN 'null_team'
                    WHEN a.team_id IS NULL OR b.team_id IS NULL THEN 'no_season'
                    WHEN len(lacking) > 0 THEN 'missing_feature' END AS reason
        FROM tourney_games g
        LEFT JOIN features a ON a.season = g.season AND a.team_id = w_team_id
        LEFT JOIN features b ON b.season = g.season AND b.team_id = l_team_id
    )
    SELECT * EXCLUDE (lacking), if(reason = 'missing_feature', lacking, []) AS missing_features
    FROM games WHERE reason IS NOT NULL
"""

HOLDOUT_RULES_SQL = f"""
    SELECT line_no,
           unnest(list_distinct([
               if(season != {CURRENT_SEASON}, 'wrong_season', NULL),
               if(w_team_id = l_team_id, 'same_team', NULL),
               if(coalesce(w_score <= l_score, true), 'bad_score', NULL),
               if(copy_no > 1, 'duplicate', NULL),
               if(league_rows != {TOURNAMENT_GAMES} AND line_no = first_line_no, 'game_count', NULL)
           ])) AS rule_name,
           league_id, league_rows
    FROM (
        SELECT *, count(*) OVER league AS league_rows, min(line_no) OVER league AS first_line_no,
               row_number() OVER (PARTITION BY league_id, round_name, w_team_id, l_team_id ORDER BY line_no) AS copy_no
        FROM holdout_games WINDOW league AS (PARTITION BY league_id)
    )
"""

MODEL_VALIDATION_SQL = f"""
    WITH judged AS (
        SELECT *, coalesce(len(terms), 0)::INT AS term_count,
               coalesce(list_sort(list_distinct([
                   t.feature FOR t IN terms IF t.feature NOT IN ({", ".join(f"'diff_{name}'" for name in FEATURES)})
               ])), []) AS unknown_features,
               len([t FOR t IN terms IF t.feature IS NOT NULL AND isfinite(t.center) AND isfinite(t.weight)
                                        AND isfinite(t.spread) AND t.spread > 0]) AS sound_terms
        FROM model_bundles
    )
    SELECT model_name,
           CASE WHEN trained_through_season IS NULL OR intercept IS NULL OR term_count = 0 THEN 'missing_metadata'
                WHEN NOT isfinite(intercept) OR sound_terms < term_count THEN 'bad_term'
                WHEN len(unknown_features) > 0 THEN 'unknown_feature' ELSE 'ok' END AS status,
           term_count, unknown_features, status = 'ok' AND trained_through_season < {CURRENT_SEASON} AS holdout_safe
    FROM judged
"""
