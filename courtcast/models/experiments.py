"""Experiments with win model variants, each evaluated on held-out seasons."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from courtcast.functions.metrics import (
    per_game_metric_exprs,
    logistic,
    mean_metric_exprs,
)
from courtcast.functions.sql import case_by_key, double, exprs, quoted, string
from courtcast.models.backtest import (
    apply_models,
    build_fold_fit_specs,
    compute_fold_metrics,
    training_rows,
)
from courtcast.models.logistic import FitSpec
from courtcast.models.training import TrainingTable
from courtcast.operators.matchups import DIFF_PREFIX, LABEL_COLUMN
from courtcast.operators.team_seasons import (
    AVG_COLUMNS,
    RECORD_COLUMNS,
    SHOOTING_RATES,
    SUM_COLUMNS,
)
from courtcast.scaling.moments import Moments, compute_moments_by_stratum
from courtcast.scaling.reduce import NumericRows

PENALTY_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)

_SCORING_FEATURES = ("points", "points_allowed", "point_margin")
FEATURE_GROUPS = {
    "none": (),
    "seed": ("seed_number",),
    "schedule": ("strength_of_schedule",),
    "record": RECORD_COLUMNS,
    "scoring": tuple(f"avg_{measure}" for measure in _SCORING_FEATURES),
    "shooting": (
        *(f"total_{measure}" for measure in SUM_COLUMNS),
        *SHOOTING_RATES.values(),
    ),
    "floor_play": tuple(
        f"avg_{measure}" for measure in AVG_COLUMNS if measure not in _SCORING_FEATURES
    ),
}


def _variant_lookup_expr(values: Sequence[str]) -> str:
    return f"array({', '.join(values)})[variant_no]"


def _backtest_variants(
    table: TrainingTable, variants: Sequence[tuple[Sequence[str], float]]
) -> DataFrame:
    """Score the default folds' test games with each (features, c) variant. All fits share the same data passes."""
    runs = [
        (variant_no, fold, FitSpec(features, fold.training_seasons, c))
        for variant_no, (features, c) in enumerate(variants)
        for fold in table.folds()
    ]
    models = table.fit([spec for _, _, spec in runs])
    return apply_models(
        table.rows,
        [
            (variant_no, fold.test_season, model)
            for (variant_no, fold, _), model in zip(runs, models)
        ],
    )


def search_penalty_grid(
    table: TrainingTable, c_values: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Compute pooled backtest metrics for each c (inverse regularization strength) and flag the best by log loss."""
    return (
        _backtest_variants(table, [(table.features, c) for c in c_values])
        .groupBy(
            *exprs(
                "variant_no + 1 AS setting_no",
                f"{_variant_lookup_expr([double(c) for c in c_values])} AS c",
            )
        )
        .agg(*exprs("count(*) AS test_rows", *mean_metric_exprs()))
        .selectExpr("*", "row_number() OVER (ORDER BY log_loss, c) = 1 AS is_best")
    )


def backtest_feature_sets(
    table: TrainingTable, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Backtest each named feature set on the same games and return metrics per test season."""
    scored = _backtest_variants(
        table, [(features, 1.0) for features in feature_sets.values()]
    )
    return compute_fold_metrics(scored, table.folds(), "variant_no").selectExpr(
        f"{_variant_lookup_expr([string(name) for name in feature_sets])} AS variant",
        "test_season",
        f"{_variant_lookup_expr([str(len(features)) for features in feature_sets.values()])} AS feature_count",
        "* EXCEPT (variant_no, test_season, train_through_season)",
    )


def run_group_ablation(
    table: TrainingTable, groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS
) -> DataFrame:
    """Refit the model without each feature group and evaluate it on the latest season and on its training set."""
    [fold] = table.folds(count=1)
    feature_sets = [
        [name for name in table.features if name.removeprefix(DIFF_PREFIX) not in group]
        for group in groups.values()
    ]
    models = table.fit(
        [FitSpec(features, fold.training_seasons) for features in feature_sets]
    )
    metric_exprs = per_game_metric_exprs()
    is_test = f"season = {fold.test_season}"
    return (
        apply_models(
            table.rows,
            [
                (variant_no, season, model)
                for variant_no, model in enumerate(models)
                for season in table.seasons
            ],
        )
        .groupBy("variant_no")
        .agg(
            *exprs(
                f"{_variant_lookup_expr([string(name) for name in groups])} AS dropped_group",
                f"{_variant_lookup_expr([str(len(features)) for features in feature_sets])} AS feature_count",
                f"count_if(NOT {is_test}) AS training_rows",
                f"count_if({is_test}) AS test_rows",
                f"avg({metric_exprs['log_loss']}) FILTER (WHERE NOT {is_test}) AS training_log_loss",
                *(
                    f"avg({metric_exprs[name]}) FILTER (WHERE {is_test}) AS {name}"
                    for name in ("log_loss", "brier_score")
                ),
            )
        )
        .drop("variant_no")
    )


def predict_latest_season(table: TrainingTable) -> DataFrame:
    """Predict team A's win probability for each game of the latest season, training on all earlier seasons."""
    [fold] = table.folds(count=1)
    [model] = table.fit(build_fold_fit_specs(table, [fold]))
    return fold.test(table.rows).selectExpr(
        "season",
        "day_num",
        "team_a_id",
        "team_b_id",
        LABEL_COLUMN,
        f"{logistic(model.log_odds())} AS predicted_probability",
    )


def backtest_ridge(table: TrainingTable, target: str) -> DataFrame:
    """Backtest a ridge regression of `target` on the standardized features, returning error metrics per default fold.

    Per-season moments are computed in a single pass, and each fold is fitted from them in closed form.
    """
    moments = compute_moments_by_stratum(
        NumericRows(table.rows, "season", [*table.features, target])
    )
    folds = table.folds_with_a_past()
    prediction_exprs = {}
    for fold in folds:
        training_moments = Moments.pooled(
            moments[season] for season in fold.training_seasons
        )
        scale = training_moments.spread[:-1]
        normal_matrix = training_moments.scatter[:-1, :-1] / np.outer(
            scale, scale
        ) + np.eye(len(scale))
        slopes = (
            np.linalg.solve(normal_matrix, training_moments.scatter[:-1, -1] / scale)
            / scale
        )
        terms = (
            f"{double(slope)} * {quoted(name)}"
            for slope, name in zip(slopes, table.features)
        )
        prediction_exprs[fold.test_season] = " + ".join(
            [
                double(training_moments.mean[-1] - slopes @ training_moments.mean[:-1]),
                *terms,
            ]
        )
    return (
        table.rows.filter(table.rows["season"].isin(list(prediction_exprs)))
        .selectExpr(
            "season",
            f"double({target}) AS actual",
            f"{case_by_key('season', prediction_exprs)} - double({target}) AS error",
        )
        .groupBy("season")
        .agg(
            *exprs(
                training_rows(folds),
                "count(*) AS test_rows",
                "sqrt(avg(error * error)) AS rmse",
                "avg(abs(error)) AS mae",
                "sqrt(avg(actual * actual)) AS zero_rmse",
            )
        )
        .withColumnRenamed("season", "test_season")
    )
