"""Historical tournament reports and forecasts for the current season's tournaments."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.models.bundles import ACTIVE_MODEL_NAME, get_validated_model
from courtcast.models.scorers import WinModel
from courtcast.operators import brackets, tournaments
from courtcast.operators.team_seasons import team_season_features
from courtcast.plans.features import TEAM_SEEDS_SQL
from courtcast.plans.prediction import pair_probabilities_sql
from courtcast.schemas import CURRENT_SEASON
from courtcast.sources.catalog import open_tables
from courtcast.sources.workspace import checkpoint


def seed_pairing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical upset rate for each seed pairing."""
    return tournaments.compute_upsets_by_seed_pairing(
        *open_tables(spark, data_dir, "tourney_games", "tourney_entries")
    )


def tournament_overachievers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's tournament wins with the expected wins for its seeds."""
    return tournaments.compute_wins_above_seed(
        *open_tables(spark, data_dir, "tourney_games", "tourney_entries")
    )


def _load_tournament_fields_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WinModel]:
    games, entries, bundles = open_tables(
        spark, data_dir, "regular_games", "tourney_entries", "model_bundles"
    )
    model = get_validated_model(bundles)
    team_seasons = team_season_features(games, entries, CURRENT_SEASON)
    return (
        checkpoint(
            brackets.build_tournament_fields(
                entries, team_seasons, model, CURRENT_SEASON
            )
        ),
        model,
    )


def field_pair_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every possible matchup in each league's tournament field using the stored model."""
    return brackets.predict_possible_games(
        *_load_tournament_fields_and_model(spark, data_dir)
    )


def bracket_advancement_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's exact probability of advancing past each bracket round under the stored model."""
    return brackets.compute_advancement_probabilities(
        *_load_tournament_fields_and_model(spark, data_dir)
    )


def best_bracket_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picks that maximize the expected score of each league's bracket."""
    return brackets.optimize_picks(*_load_tournament_fields_and_model(spark, data_dir))


SEED_PAIRINGS_SQL = f"""
    WITH seeds AS ({TEAM_SEEDS_SQL})
    SELECT least(w.seed_number, l.seed_number) AS better_seed, greatest(w.seed_number, l.seed_number) AS worse_seed,
           count(*) AS games, count(*) FILTER (w.seed_number > l.seed_number) AS upsets, upsets / games AS upset_rate,
           avg(sign(l.seed_number - w.seed_number) * (w_score::BIGINT - l_score)) AS avg_margin,
           max(g.season) FILTER (w.seed_number > l.seed_number) AS last_upset_season
    FROM tourney_games g
    JOIN seeds w ON w.season = g.season AND w.team_id = w_team_id
    JOIN seeds l ON l.season = g.season AND l.team_id = l_team_id
    WHERE w.seed_number != l.seed_number GROUP BY 1, 2
"""

WINS_ABOVE_SEED_SQL = f"""
    WITH appearances AS (
        SELECT *, (SELECT count(DISTINCT l_team_id) FROM tourney_games g
                   WHERE g.season = s.season AND w_team_id = team_id AND l_team_id != team_id) AS won
        FROM ({TEAM_SEEDS_SQL}) s WHERE seed_number IS NOT NULL AND season IN (SELECT season FROM tourney_games)
    )
    SELECT team_id, count(*) AS appearances, min(seed_number) AS best_seed, sum(won)::BIGINT AS wins,
           sum(expected) AS expected_wins, wins / nullif(expected_wins, 0) AS win_ratio,
           first(season ORDER BY won DESC, season DESC) AS best_season
    FROM (SELECT *, avg(won) OVER (PARTITION BY seed_number) AS expected FROM appearances) GROUP BY team_id
"""

POSSIBLE_GAMES_SQL = f"""
    WITH field AS (SELECT * FROM ({TEAM_SEEDS_SQL}) WHERE season = {CURRENT_SEASON}),
    pairs AS (
        SELECT season, league_id, a.team_id AS lower_id, b.team_id AS higher_id
        FROM field a JOIN field b USING (season, league_id) WHERE a.team_id < b.team_id
    )
    SELECT league_id, lower_id AS team_a_id, higher_id AS team_b_id, p AS team_a_probability
    FROM pairs JOIN ({pair_probabilities_sql("pairs")}) USING (season, lower_id, higher_id)
    WHERE model_name = '{ACTIVE_MODEL_NAME}'
"""
