"""Streaming jobs backfilled from the tables in a data directory. Each returns its output table on completion."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators.team_seasons import team_season_features
from courtcast.plans.features import TEAM_GAMES_SQL
from courtcast.plans.names import RESOLVED_NAMES_SQL
from courtcast.plans.prediction import PREDICTIONS_SQL, resolve_model
from courtcast.plans.upkeep import GAME_VERSIONS_SQL
from courtcast.sources.catalog import Catalog
from courtcast.sources.workspace import create_scratch_dir
from courtcast.streaming.base import StreamJob
from courtcast.streaming.online_model import OnlineWinModel
from courtcast.streaming.requests import PredictionStream, RequestVolumeStream
from courtcast.streaming.results import (
    FileIngestStream,
    RankStream,
    CorrectionStream,
    StandingsStream,
)

# For each streamable table, an integer SQL expression that increases with event time.
EVENT_TIME_EXPRESSIONS = {
    "result_files": "unix_seconds(delivered_at)",
    "regular_games": "season * 366L + day_num",
    "game_corrections": "unix_seconds(issued_at)",
    "matchup_requests": "unix_seconds(requested_at)",
    "rankings": "season * 366L + ranking_day_num",
}


def _create_prediction_stream(catalog: Catalog, folder: str) -> PredictionStream:
    teams, games, entries, _ = catalog.tables(
        "teams", "regular_games", "tourney_entries", "model_bundles"
    )
    return PredictionStream(
        catalog.spark,
        folder,
        resolve_model(catalog),
        teams,
        team_season_features(games, entries),
    )


# Streaming job factories by name. Each takes a catalog for static lookup tables and the job's working directory.
STREAMS: dict[str, Callable[[Catalog, str], StreamJob]] = {
    "deliveries": lambda catalog, folder: FileIngestStream(catalog.spark, folder),
    "standings": lambda catalog, folder: StandingsStream(catalog.spark, folder),
    "rulings": lambda catalog, folder: CorrectionStream(catalog.spark, folder),
    "ranks": lambda catalog, folder: RankStream(catalog.spark, folder),
    "answers": _create_prediction_stream,
    "volume": lambda catalog, folder: RequestVolumeStream(
        catalog.spark, folder, catalog["teams"]
    ),
    "online_model": lambda catalog, folder: OnlineWinModel(catalog.spark, folder),
}


def open_stream(
    spark: SparkSession, name: str, data_dir: str, folder: str
) -> StreamJob:
    """Create the named streaming job, ready to start or to resume from the state saved in `folder`."""
    return STREAMS[name](Catalog(spark, data_dir), folder)


def _run_backfill(spark: SparkSession, data_dir: str, name: str):
    catalog = Catalog(spark, data_dir)
    job = STREAMS[name](catalog, create_scratch_dir(spark, name))
    job.replay(catalog[job.feed], EVENT_TIME_EXPRESSIONS[job.feed])
    return job


def stream_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered CSV files and return the per-file ingestion log."""
    return _run_backfill(spark, data_dir, "deliveries").ledger.read()


def stream_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream game results and return each team's season record and scoring statistics."""
    return _run_backfill(spark, data_dir, "standings").standings()


def stream_game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream game corrections and return the latest one for each corrected game."""
    return _run_backfill(spark, data_dir, "rulings").rulings.read()


def stream_latest_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rankings and return each team's latest, best and worst rank per system and season."""
    return _run_backfill(spark, data_dir, "ranks").ranks.read()


def stream_matchup_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction result per streamed request. The stored model is validated before the stream starts."""
    return _run_backfill(spark, data_dir, "answers").answers.read()


def stream_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed prediction requests, and those with unresolved team names, by UTC request hour."""
    return _run_backfill(spark, data_dir, "volume").hours.read()


def stream_online_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's win probability with an online model trained only on earlier days."""
    return _run_backfill(spark, data_dir, "online_model").predictions.read()


STANDINGS_SQL = f"""
    SELECT season, team_id, count(*) AS games, sum(won)::BIGINT AS wins, games - wins AS losses,
           wins / games AS win_pct, avg(points) AS avg_points, avg(point_margin) AS avg_point_margin,
           coalesce(sum(field_goals_made), 0) / nullif(sum(field_goals_attempted), 0) AS field_goal_pct,
           max(day_num) AS last_day
    FROM ({TEAM_GAMES_SQL}) WHERE team_id IS NOT NULL GROUP BY season, team_id
"""

LATEST_CORRECTIONS_SQL = f"""
    SELECT season, day_num, team_a_id, team_b_id, correction_id, valid_from AS issued_at,
           change_kind = 'void' AS voided, winner_id, w_score, l_score
    FROM ({GAME_VERSIONS_SQL}) WHERE is_current
"""

LATEST_RANKS_SQL = """
    SELECT season, system_name, team_id, max(ranking_day_num) AS latest_day,
           first(ordinal_rank ORDER BY ranking_day_num DESC, ordinal_rank) AS latest_rank,
           min(ordinal_rank) AS best_rank, max(ordinal_rank) AS worst_rank
    FROM rankings WHERE ordinal_rank IS NOT NULL GROUP BY ALL
"""

TIMESTAMPED_PREDICTIONS_SQL = f"""
    SELECT request_id, requested_at, season, status, team_a_id, team_b_id, team_a_probability, predicted_winner
    FROM ({PREDICTIONS_SQL}) JOIN (SELECT DISTINCT request_id, requested_at FROM matchup_requests) USING (request_id)
"""

HOURLY_REQUESTS_SQL = f"""
    WITH resolved AS ({RESOLVED_NAMES_SQL})
    SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
           count(*) FILTER (season IS NULL) AS default_season,
           count(*) FILTER (a.team_id IS NULL OR b.team_id IS NULL) AS unresolved,
           unresolved / requests AS unresolved_share
    FROM (SELECT DISTINCT * FROM matchup_requests)
    LEFT JOIN resolved a ON a.team_text = team_a LEFT JOIN resolved b ON b.team_text = team_b GROUP BY 1
"""
