"""Tournament entry prediction from features available before seeding."""

from pyspark.sql import DataFrame

from courtcast.functions.metrics import logistic
from courtcast.models.logistic import FitSpec, fit_win_models
from courtcast.models.scorers import WinModel
from courtcast.operators.team_seasons import FEATURES
from courtcast.operators.teams import deduplicate_teams
from courtcast.scaling.lookup import join_lookup_on_keys
from courtcast.scaling.ordered import sum_before
from courtcast.scaling.reduce import NumericRows
from courtcast.schemas import TEAM_SEASON_KEY
from courtcast.sources.workspace import checkpoint

PRE_SEEDING_FEATURES = [name for name in FEATURES if name != "seed_number"]


def predict_entry_probabilities(
    team_seasons: DataFrame, entries: DataFrame, teams: DataFrame, season: int
) -> DataFrame:
    """Predict each team's `entry_probability` for `season` and rank by it within each league (`place`).

    Ties go to the lower id. Training uses only earlier seasons. Teams with no league or a missing feature are excluded.
    """
    team_leagues = deduplicate_teams(teams, "league_id").filter("league_id IS NOT NULL")
    complete_features = team_seasons.select(
        *TEAM_SEASON_KEY, *PRE_SEEDING_FEATURES
    ).dropna()
    candidates = checkpoint(
        complete_features.filter(f"season <= {int(season)}").join(
            team_leagues, "team_id"
        )
    )
    model = fit_entry_model(candidates, entries.filter(f"season < {int(season)}"))
    predictions = candidates.filter(f"season = {int(season)}").selectExpr(
        "team_id",
        "league_id",
        f"{logistic(model.log_odds())} AS entry_probability",
        "struct(-entry_probability AS doubt, team_id) AS standing",
    )
    return sum_before(predictions, ["league_id"], "standing", "1").selectExpr(
        "team_id", "league_id", "entry_probability", "int(sum_before + 1) AS place"
    )


def fit_entry_model(candidates: DataFrame, entries: DataFrame) -> WinModel:
    """Fit a tournament entry classifier on the seasons that have entries. Raise unless both labels are present."""
    positive_labels = checkpoint(
        entries.select(TEAM_SEASON_KEY).distinct().selectExpr("*", "1 AS entered")
    )
    seasons_with_entries = (
        candidates.select("season")
        .distinct()
        .join(positive_labels.select("season").distinct(), "season")
    )
    seasons = sorted(row.season for row in seasons_with_entries.collect())
    if not seasons:
        raise ValueError("There is no earlier tournament field to learn from")
    examples = join_lookup_on_keys(
        candidates.filter(candidates.season.isin(seasons)),
        positive_labels,
        TEAM_SEASON_KEY,
    ).fillna(0, "entered")
    rows = NumericRows(
        checkpoint(examples), "season", [*PRE_SEEDING_FEATURES, "entered"]
    )
    return fit_win_models(rows, [FitSpec(PRE_SEEDING_FEATURES, seasons)])[0]
