"""Training and prediction on a user-supplied team-season table with arbitrary numeric features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.models.bundles import load_model, save_model
from courtcast.models.training import fit_final_model
from courtcast.operators import matchups, rankings
from courtcast.operators.prediction import predict_requests
from courtcast.operators.team_seasons import team_season_features
from courtcast.schemas import CURRENT_SEASON, TEAM_SEASON_KEY, require_columns
from courtcast.sources.catalog import Catalog
from courtcast.sources.published import PublishedTable
from courtcast.sources.workspace import checkpoint, create_scratch_dir


def train_with_features(
    team_seasons: DataFrame, tourney_games: DataFrame, output_dir: str
) -> None:
    """Fit the win model on games where both teams have all features, then save the model and feature table.

    Fails before overwriting any output if a team-season key is duplicated or the games lack either label class.
    """
    require_columns(team_seasons, TEAM_SEASON_KEY, "The team-season table")
    spark = team_seasons.sparkSession
    team_seasons = checkpoint(team_seasons)
    matchups.require_unique_team_seasons(team_seasons)
    model = fit_final_model(
        matchups.filter_valid_matchups(
            matchups.compute_matchup_features(tourney_games, team_seasons)
        )
    )
    _open_feature_table(spark, output_dir).replace(team_seasons)
    save_model(spark, model, f"{output_dir}/model")


def predict_from_stored_model(
    requests: DataFrame,
    teams: DataFrame,
    output_dir: str,
    default_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Score requests using the model and features saved by `train_with_features`, without reading game data.

    Fails if the model is missing or lacks metadata. Features missing from the stored table are null for every team.
    """
    model = load_model(requests.sparkSession, f"{output_dir}/model")
    team_seasons = _open_feature_table(requests.sparkSession, output_dir).read()
    required_features = (
        name.removeprefix(matchups.DIFF_PREFIX) for name in model.features
    )
    missing_cols = {
        name: F.lit(None).cast("double")
        for name in required_features
        if name not in team_seasons.columns
    }
    return predict_requests(
        requests, teams, team_seasons.withColumns(missing_cols), model, default_season
    )


def predict_with_added_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model with consensus rank as an additional feature, then use it to score the requests."""
    catalog = Catalog(spark, data_dir)
    output_dir = create_scratch_dir(spark, "own-features")
    ranks = rankings.compute_consensus_ranks(catalog["rankings"]).select(
        *TEAM_SEASON_KEY, "mean_rank"
    )
    base_features = team_season_features(
        *catalog.tables("regular_games", "tourney_entries")
    )
    train_with_features(
        base_features.join(ranks, TEAM_SEASON_KEY, "left"),
        catalog["tourney_games"],
        output_dir,
    )
    return predict_from_stored_model(
        *catalog.tables("matchup_requests", "teams"), output_dir
    ).select(
        "request_id",
        "season",
        "status",
        "team_a_id",
        "team_b_id",
        "team_a_probability",
        "predicted_winner",
    )


def _open_feature_table(spark: SparkSession, output_dir: str) -> PublishedTable:
    return PublishedTable(spark, f"{output_dir}/model_features")
