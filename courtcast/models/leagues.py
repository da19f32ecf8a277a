"""Per-league win models."""

from dataclasses import replace
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame

from courtcast.functions.metrics import per_game_metric_exprs, logistic
from courtcast.functions.sql import exprs, quoted
from courtcast.models.bundles import BUNDLE_TABLE, model_to_row
from courtcast.models.logistic import FitSpec, fit_in_task, fit_win_models
from courtcast.models.scorers import WinModel
from courtcast.operators.matchups import LABEL_COLUMN, get_feature_columns
from courtcast.scaling.lookup import join_lookup_on_keys
from courtcast.scaling.reduce import NumericRows
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.workspace import checkpoint

MAX_ROWS_IN_TASK = 100_000
LARGE_LEAGUES_PER_PASS = 64

_LEAGUE_BUNDLE_SCHEMA = f"league_id bigint, {BUNDLE_TABLE.ddl}"


def _league_model_to_row(league_id: int, model: WinModel, last_season: int) -> tuple:
    return (
        league_id,
        *model_to_row(
            replace(model, trained_through_season=last_season), f"league_{league_id}"
        ),
    )


def fit_league_models(
    matchups: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Fit a model for each league whose matchups contain both labels, returning one bundle row per `league_id`.

    Leagues with at most `max_rows_in_task` rows are fitted in parallel, each within a single task. Larger leagues
    use the same distributed training as the shared model. Both paths give the same result.
    """
    features = get_feature_columns(matchups)
    league_stats = checkpoint(
        matchups.groupBy("league_id")
        .agg(
            *exprs(
                "count(*) AS matchups",
                f"sum({LABEL_COLUMN}) AS team_a_wins",
                "max(season) AS last_season",
            )
        )
        .where("team_a_wins NOT IN (0, matchups)")
    )

    def fit_league(league_pdf: pd.DataFrame) -> pd.DataFrame:
        model = fit_in_task(
            league_pdf[[*features, LABEL_COLUMN]].to_numpy(float), features
        )
        bundle = _league_model_to_row(
            league_pdf["league_id"].iloc[0], model, league_pdf["season"].max()
        )
        return pd.DataFrame([bundle], columns=["league_id", *BUNDLE_TABLE.types])

    training_rows = matchups.select("league_id", "season", LABEL_COLUMN, *features)
    small_leagues = league_stats.where(f"matchups <= {int(max_rows_in_task)}").select(
        "league_id"
    )
    models = (
        join_lookup_on_keys(training_rows, small_leagues, ["league_id"], "inner")
        .groupBy("league_id")
        .applyInPandas(fit_league, _LEAGUE_BUNDLE_SCHEMA)
    )
    for large_leagues in batched(
        league_stats.where(f"matchups > {int(max_rows_in_task)}").toLocalIterator(),
        LARGE_LEAGUES_PER_PASS,
    ):
        batch_rows = training_rows.where(
            training_rows["league_id"].isin(
                [league.league_id for league in large_leagues]
            )
        )
        specs = [FitSpec(features, [league.league_id]) for league in large_leagues]
        batch_models = fit_win_models(
            NumericRows(batch_rows, "league_id", [*features, LABEL_COLUMN]), specs
        )
        bundles = [
            _league_model_to_row(league.league_id, model, league.last_season)
            for league, model in zip(large_leagues, batch_models)
        ]
        models = models.unionByName(
            create_local_dataframe(
                matchups.sparkSession, bundles, _LEAGUE_BUNDLE_SCHEMA
            )
        )
    return models


def compare_league_and_shared_models(
    matchups: DataFrame,
    test_season: int,
    league_models: DataFrame,
    shared_model: WinModel,
) -> DataFrame:
    """Compute each league's test-season log loss under its per-league model, if any, and under the shared model."""
    coefficients = league_models.selectExpr(
        "league_id",
        "aggregate(terms, intercept, (total, t) -> total - t.weight * t.center / t.spread) AS even_log_odds",
        "transform(terms, t -> t.weight / t.spread) AS slopes",
    )
    league_log_odds_expr = " + ".join(
        [
            "even_log_odds",
            *(
                f"slopes[{i}] * {quoted(name)}"
                for i, name in enumerate(get_feature_columns(matchups))
            ),
        ]
    )
    losses = (
        join_lookup_on_keys(
            matchups.where(f"season = {test_season}"), coefficients, ["league_id"]
        )
        .selectExpr(
            "league_id",
            LABEL_COLUMN,
            f"{logistic(league_log_odds_expr)} AS own",
            f"{logistic(shared_model.log_odds())} AS shared",
        )
        .groupBy("league_id")
        .agg(
            *exprs(
                *(
                    f"avg({per_game_metric_exprs(model)['log_loss']}) AS {model}_log_loss"
                    for model in ("own", "shared")
                )
            )
        )
    )
    return (
        matchups.groupBy("league_id")
        .agg(
            *exprs(
                f"count_if(season < {test_season}) AS training_rows",
                f"count_if(season = {test_season}) AS test_rows",
            )
        )
        .join(
            league_models.selectExpr("league_id", "true AS fitted"), "league_id", "left"
        )
        .join(losses, "league_id", "left")
        .fillna({"fitted": False})
    )
