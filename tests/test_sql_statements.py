"""Verify that every query expressible in SQL matches its reference SQL exactly in rows, column names and types."""

import pytest

from courtcast.plans import (
    checks,
    evaluation,
    experiments,
    features,
    game_reports,
    loading,
    names,
    prediction,
    ranking_reports,
    season_reports,
    streams,
    tournament_reports,
    training,
    upkeep,
)
from tests.compare import assert_matches_sql
from tests.failures import losing_executor_data

SQL_BY_JOB = {
    checks.check_team_ids: checks.UNKNOWN_TEAM_IDS_SQL,
    checks.check_tournament_runs: checks.KNOCKOUT_VIOLATIONS_SQL,
    checks.check_join_keys: checks.DUPLICATE_LOOKUP_KEYS_SQL,
    checks.check_matchup_features: checks.UNUSABLE_GAMES_SQL,
    checks.check_holdout_results: checks.HOLDOUT_RULES_SQL,
    checks.check_model_bundles: checks.MODEL_VALIDATION_SQL,
    checks.check_box_scores: checks.RULE_VIOLATION_COUNTS_SQL,
    checks.find_repeated_games: checks.DUPLICATE_GAMES_SQL,
    evaluation.evaluate_holdout: evaluation.HOLDOUT_PREDICTIONS_SQL,
    evaluation.holdout_round_metrics: evaluation.HOLDOUT_ROUND_METRICS_SQL,
    evaluation.correction_impact: evaluation.PREDICTION_CHANGES_SQL,
    evaluation.holdout_summary: evaluation.HOLDOUT_SUMMARY_SQL,
    evaluation.compare_stored_models: evaluation.MODEL_COMPARISON_SQL,
    evaluation.calibration_table: evaluation.CALIBRATION_SQL,
    evaluation.explain_holdout_predictions: evaluation.TOP_CONTRIBUTIONS_SQL,
    experiments.feature_correlations: experiments.FEATURE_CORRELATIONS_SQL,
    features.build_team_season_features: features.TEAM_SEASON_FEATURES_SQL,
    features.build_training_matchups: features.TRAINING_MATCHUPS_SQL,
    features.load_or_build_training_table: features.TRAINING_TABLE_TOTALS_SQL,
    features.team_game_rows: features.TEAM_GAMES_SQL,
    game_reports.monthly_scoring_trends: game_reports.MONTHLY_SCORING_SQL,
    game_reports.approx_stat_quantiles: game_reports.STAT_QUANTILES_SQL,
    loading.load_and_validate_catalog: loading.CATALOG_SUMMARY_SQL,
    names.team_directory: names.TEAM_DIRECTORY_SQL,
    names.resolve_team_names: names.RESOLVED_NAMES_SQL,
    names.approx_most_requested_teams: names.MOST_REQUESTED_TEAMS_SQL,
    prediction.predict_matchups: prediction.PREDICTIONS_SQL,
    prediction.score_with_custom_model: prediction.BETTER_RECORD_PREDICTIONS_SQL,
    ranking_reports.consensus_rankings: ranking_reports.CONSENSUS_SQL,
    ranking_reports.ranks_at_game_time: ranking_reports.RANKS_BEFORE_GAMES_SQL,
    ranking_reports.ranking_system_accuracy: ranking_reports.SYSTEM_ACCURACY_SQL,
    ranking_reports.ranking_system_agreement: ranking_reports.SYSTEM_AGREEMENT_SQL,
    ranking_reports.ranking_movers: ranking_reports.TOP_RANK_GAINS_SQL,
    season_reports.season_leaders: season_reports.SEASON_LEADERS_SQL,
    season_reports.pregame_form: season_reports.PREGAME_FORM_SQL,
    season_reports.rolling_form: season_reports.ROLLING_FORM_SQL,
    season_reports.win_streaks: season_reports.STREAKS_SQL,
    season_reports.location_splits: season_reports.LOCATION_SPLITS_SQL,
    season_reports.head_to_head_records: season_reports.HEAD_TO_HEAD_SQL,
    season_reports.common_opponents: season_reports.COMMON_OPPONENTS_SQL,
    season_reports.rating_percentage_index: season_reports.RPI_SQL,
    season_reports.possession_efficiency: season_reports.EFFICIENCY_SQL,
    season_reports.season_over_season_change: season_reports.SEASON_CHANGE_SQL,
    streams.stream_team_standings: streams.STANDINGS_SQL,
    streams.stream_game_corrections: streams.LATEST_CORRECTIONS_SQL,
    streams.stream_matchup_predictions: streams.TIMESTAMPED_PREDICTIONS_SQL,
    streams.stream_request_volume: streams.HOURLY_REQUESTS_SQL,
    streams.stream_latest_rankings: streams.LATEST_RANKS_SQL,
    tournament_reports.seed_pairing_history: tournament_reports.SEED_PAIRINGS_SQL,
    tournament_reports.tournament_overachievers: tournament_reports.WINS_ABOVE_SEED_SQL,
    tournament_reports.field_pair_probabilities: tournament_reports.POSSIBLE_GAMES_SQL,
    training.fold_feature_scaling: training.FOLD_SCALING_SQL,
    training.check_training_table: training.TRAINING_PROFILE_SQL,
    training.check_backtest_folds: training.FOLD_PLAN_SQL,
    upkeep.merge_game_corrections: upkeep.CORRECTED_GAMES_SQL,
    upkeep.refresh_team_season_features: upkeep.CORRECTED_FEATURES_SQL,
    upkeep.game_version_history: upkeep.GAME_VERSIONS_SQL,
}

SKEWED_JOIN_JOBS = [
    checks.find_repeated_games,
    checks.check_holdout_results,
    prediction.predict_matchups,
    ranking_reports.ranks_at_game_time,
    season_reports.common_opponents,
    season_reports.rating_percentage_index,
    season_reports.season_over_season_change,
    upkeep.merge_game_corrections,
]


@pytest.fixture(scope="module")
def results(spark, data_dir, side_by_side):
    return side_by_side(
        test_query_matches_its_sql, lambda query: query(spark, data_dir).checkpoint()
    )


@pytest.mark.parametrize("query", SQL_BY_JOB)
def test_query_matches_its_sql(results, data_dir, query):
    assert_matches_sql(results[query,].result(), SQL_BY_JOB[query], data_dir)


@pytest.mark.parametrize("query", SKEWED_JOIN_JOBS)
def test_salted_plan_matches_reference_sql(spark, data_dir, query, as_if_large):
    assert_matches_sql(query(spark, data_dir), SQL_BY_JOB[query], data_dir)


def test_salted_plan_recovers_from_lost_shuffle_output(spark, data_dir, as_if_large):
    with losing_executor_data(spark, every_seconds=0.5):
        predictions = prediction.predict_matchups(spark, data_dir).checkpoint()
    assert_matches_sql(predictions, prediction.PREDICTIONS_SQL, data_dir)
