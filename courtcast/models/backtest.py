"""Walk-forward backtests: each season is scored by a model trained only on earlier seasons."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtcast.functions.metrics import is_predicted_winner, logistic, mean_metric_exprs
from courtcast.functions.sql import case_by_key, exprs, quoted
from courtcast.models.logistic import FitSpec
from courtcast.models.scorers import WinModel
from courtcast.models.training import Fold, TrainingTable
from courtcast.operators.matchups import LABEL_COLUMN
from courtcast.sources.local import create_local_dataframe

IDENTITY_COLUMNS = (
    "season",
    "day_num",
    "team_a_id",
    "team_a_name",
    "team_b_id",
    "team_b_name",
    LABEL_COLUMN,
)


def apply_models(
    matchups: DataFrame, assignments: Sequence[tuple[int, int, WinModel]]
) -> DataFrame:
    """Score each season's rows with all of its (variant_no, season, model) assignments in a single scan.

    Adds `variant_no`, `log_odds` and `predicted_probability`. Coefficients are broadcast as a small lookup table,
    so the query plan does not grow with the number of models.
    """
    features = sorted({name for _, _, model in assignments for name in model.features})

    def compute_slopes(model: WinModel) -> list[float]:
        return [
            sum(t.weight / t.spread for t in model.terms if t.feature == name)
            for name in features
        ]

    coefficients = create_local_dataframe(
        matchups.sparkSession,
        [
            (variant_no, season, model.even_log_odds, compute_slopes(model))
            for variant_no, season, model in assignments
        ],
        "variant_no int, season int, even_log_odds double, slopes array<double>",
    )
    log_odds = " + ".join(
        [
            "even_log_odds",
            *(f"slopes[{i}] * {quoted(name)}" for i, name in enumerate(features)),
        ]
    )
    return (
        matchups.join(coefficients.hint("broadcast"), "season")
        .selectExpr("* EXCEPT (even_log_odds, slopes)", f"{log_odds} AS log_odds")
        .selectExpr("*", f"{logistic('log_odds')} AS predicted_probability")
    )


def compute_fold_metrics(
    scored: DataFrame, folds: Sequence[Fold], *group_keys: str
) -> DataFrame:
    """Aggregate row counts and metrics of scored games by test season and any additional grouping keys."""
    return (
        scored.groupBy(*group_keys, "season")
        .agg(
            *exprs(
                training_rows(folds),
                "count(*) AS test_rows",
                _train_through_season_expr(folds),
                *mean_metric_exprs(),
            )
        )
        .withColumnRenamed("season", "test_season")
    )


def training_rows(folds: Sequence[Fold]) -> str:
    """Return a SQL expression for the training row count of each test `season`."""
    row_count_expr = case_by_key(
        "season", {fold.test_season: f"{fold.training_rows}L" for fold in folds}
    )
    return f"bigint({row_count_expr}) AS training_rows"


def _train_through_season_expr(folds: Sequence[Fold]) -> str:
    latest_season_expr = case_by_key(
        "season", {fold.test_season: str(max(fold.training_seasons)) for fold in folds}
    )
    return f"{latest_season_expr} AS train_through_season"


@dataclass(frozen=True)
class Backtest:
    """Backtest results: per-game predictions, per-season metrics and a single-row summary over all games."""

    predictions: DataFrame
    season_metrics: DataFrame
    summary: DataFrame

    @classmethod
    def of(
        cls, table: TrainingTable, folds: Sequence[Fold], models: Sequence[WinModel]
    ) -> "Backtest":
        scored = apply_models(
            table.rows,
            [(0, fold.test_season, model) for fold, model in zip(folds, models)],
        )
        predictions = scored.selectExpr(
            *(name for name in IDENTITY_COLUMNS if name in scored.columns),
            "predicted_probability",
            f"int({is_predicted_winner('predicted_probability')}) AS predicted_winner",
            _train_through_season_expr(folds),
        )
        summary = scored.selectExpr(
            f"{len(folds)} AS test_seasons",
            "count(*) AS test_rows",
            *mean_metric_exprs(),
        )
        return cls(predictions, compute_fold_metrics(scored, folds), summary)


def build_fold_fit_specs(table: TrainingTable, folds: Sequence[Fold]) -> list[FitSpec]:
    return [FitSpec(table.features, fold.training_seasons) for fold in folds]


def backtest(
    matchups: DataFrame, test_seasons: Iterable[int] | None = None
) -> Backtest:
    """Backtest the win model on the given seasons, defaulting to the latest five."""
    table = TrainingTable(matchups)
    folds = table.folds(test_seasons)
    return Backtest.of(table, folds, table.fit(build_fold_fit_specs(table, folds)))
