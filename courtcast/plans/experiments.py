"""Experiments on the win model, and alternative models of the same teams and games."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions.games import TEAM_A_MARGIN
from courtcast.models import (
    correlations,
    experiments,
    forest,
    leagues,
    selection,
    styles,
)
from courtcast.models.backtest import (
    Backtest,
    build_fold_fit_specs,
    compute_fold_metrics,
)
from courtcast.models.training import TrainingTable
from courtcast.operators import form, matchups, neighbors, rankings
from courtcast.operators.team_seasons import get_team_seeds
from courtcast.plans.features import (
    TRAINING_MATCHUPS_SQL,
    build_team_seasons,
    build_training_rows,
)
from courtcast.scaling.concurrent import run_concurrently
from courtcast.scaling.lookup import join_lookup
from courtcast.schemas import CURRENT_SEASON, TEAM_SEASON_KEY
from courtcast.sources.catalog import Catalog, open_tables
from courtcast.sources.published import PublishedTable
from courtcast.sources.stored import StoredTable
from courtcast.sources.workspace import checkpoint, create_scratch_dir


def _build_training_table(spark: SparkSession, data_dir: str) -> TrainingTable:
    return TrainingTable(build_training_rows(Catalog(spark, data_dir)))


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled backtest metrics for five regularization strengths and flag the best one."""
    return experiments.search_penalty_grid(_build_training_table(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature group's contribution by refitting without it."""
    return experiments.run_group_ablation(_build_training_table(spark, data_dir))


def ranking_feature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with and without the consensus rank. Joining it to the features is enough to make it a model input."""
    catalog = Catalog(spark, data_dir)
    ranks = rankings.compute_consensus_ranks(catalog["rankings"]).select(
        *TEAM_SEASON_KEY, "mean_rank"
    )
    team_seasons = checkpoint(build_team_seasons(catalog).join(ranks, TEAM_SEASON_KEY))
    matchup_features = matchups.compute_matchup_features(
        catalog["tourney_games"], team_seasons
    )
    table = TrainingTable(matchups.filter_valid_matchups(matchup_features))
    base_features = [name for name in table.features if name != "diff_mean_rank"]
    return experiments.backtest_feature_sets(
        table, {"box_scores": base_features, "with_rankings": table.features}
    )


def margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a ridge regression of tournament point margins on the feature differences, by season."""
    training_rows = build_training_rows(
        Catalog(spark, data_dir), [f"{TEAM_A_MARGIN} AS margin"]
    )
    return experiments.backtest_ridge(
        TrainingTable(training_rows.filter("margin IS NOT NULL")), "margin"
    )


def in_season_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities for the latest regular season, using only data available before each game day."""
    return experiments.predict_latest_season(
        TrainingTable(
            form.build_pregame_matchups(*open_tables(spark, data_dir, "regular_games"))
        )
    )


def project_tournament_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each team's probability of entering its league's next tournament from regular-season features only."""
    catalog = Catalog(spark, data_dir)
    entries, teams = catalog.tables("tourney_entries", "teams")
    return selection.predict_entry_probabilities(
        build_team_seasons(catalog), entries, teams, CURRENT_SEASON
    )


def run_forest_job(spark: SparkSession, data_dir: str, report_dir: str) -> DataFrame:
    """Backtest a random forest, write its predictions, and return its metrics with the logistic baseline's log loss."""
    table = _build_training_table(spark, data_dir)
    folds = table.folds()
    predictions = PublishedTable(spark, f"{report_dir}/forest_predictions", "csv")
    logistic_backtest, _ = run_concurrently(
        spark,
        lambda: Backtest.of(
            table, folds, table.fit(build_fold_fit_specs(table, folds))
        ),
        lambda: predictions.replace(forest.forest_predictions(table, folds)),
    )
    baseline = logistic_backtest.season_metrics.selectExpr(
        "test_season", "log_loss AS baseline_log_loss"
    )
    return (
        compute_fold_metrics(predictions.read(), folds)
        .drop("train_through_season")
        .join(baseline, "test_season")
    )


def tree_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest metrics for the same seasons and features as the win model's backtest."""
    return run_forest_job(spark, data_dir, create_scratch_dir(spark, "report"))


def run_league_model_job(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Fit and save one model per league, and compare each with a shared model on the held-out latest season."""
    catalog = Catalog(spark, data_dir)
    league_ids = get_team_seeds(catalog["tourney_entries"], "league_id").select(
        *TEAM_SEASON_KEY, "league_id"
    )
    table = TrainingTable(
        join_lookup(
            build_training_rows(catalog),
            league_ids,
            {"team_a_id": ""},
            within=["season"],
        )
    )
    [fold] = table.folds(count=1)
    model_table = StoredTable(spark, f"{model_dir}/league_models")
    [shared_model], _ = run_concurrently(
        spark,
        lambda: table.fit(build_fold_fit_specs(table, [fold])),
        lambda: model_table.replace(
            leagues.fit_league_models(fold.training(table.rows))
        ),
    )
    return leagues.compare_league_and_shared_models(
        table.rows, fold.test_season, model_table.read(), shared_model
    )


def per_league_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log loss of each league's win model with that of a model trained on all leagues."""
    return run_league_model_job(spark, data_dir, create_scratch_dir(spark, "model"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the matchup features and label, to find predictive and redundant features."""
    return correlations.compute_column_correlations(
        build_training_rows(Catalog(spark, data_dir))
    )


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team-seasons into five playing styles."""
    return styles.cluster_playing_styles(*open_tables(spark, data_dir, "regular_games"))


def approx_similar_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar past tournament teams for each of this season's tournament teams."""
    return neighbors.find_similar_past_teams(
        checkpoint(build_team_seasons(Catalog(spark, data_dir))), CURRENT_SEASON
    )


FEATURE_CORRELATIONS_SQL = f"""
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, COLUMNS('^diff_'), team_a_win::DOUBLE AS team_a_win
        FROM ({TRAINING_MATCHUPS_SQL})
    ),
    cells AS (
        SELECT *, rank() OVER (PARTITION BY name ORDER BY round(x, 9))
                  + (count(*) OVER (PARTITION BY name, round(x, 9)) - 1) / 2 AS mean_rank
        FROM (UNPIVOT numbered ON COLUMNS(* EXCLUDE (row_id)) INTO NAME name VALUE x)
    )
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS row_count,
           nullif(corr(a.x, b.x), 'NaN') AS correlation,
           nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS rank_correlation
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.name < b.name GROUP BY ALL
"""
