"""Training table validation, chronological fold planning and model fitting."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from courtcast.functions.sql import exprs, first_matching_label, quoted
from courtcast.models.logistic import FitSpec, fit_win_models
from courtcast.models.scorers import WinModel
from courtcast.operators.matchups import LABEL_COLUMN, get_feature_columns
from courtcast.scaling.moments import Moments, compute_moments_by_stratum
from courtcast.scaling.reduce import NumericRows
from courtcast.schemas import require_columns
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.workspace import checkpoint

DEFAULT_FOLDS = 5


def profile_seasons(matchups: DataFrame) -> DataFrame:
    """Count matchups, team A wins, incomplete rows and invalid labels per season."""
    require_columns(matchups, ["season", LABEL_COLUMN], "The training table")
    # The sum is finite only if every feature is non-null and finite.
    feature_sum_expr = " + ".join(
        f"abs(double({quoted(name)}))" for name in get_feature_columns(matchups)
    )
    return matchups.groupBy("season").agg(
        *exprs(
            "count(*) AS matchups",
            f"count_if({LABEL_COLUMN} = 1) AS team_a_wins",
            f"count_if(season IS NULL OR ({feature_sum_expr} < double('inf')) IS NOT TRUE) AS incomplete_rows",
            f"count_if(({LABEL_COLUMN} IN (0, 1)) IS NOT TRUE) AS bad_labels",
        )
    )


def build_fold_plan(
    matchups: DataFrame, seasons: DataFrame, num_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return each season's backtest plan: training set statistics, status and whether it is a default fold."""
    status_expr = first_matching_label(
        {
            "unavailable": "test_rows = 0",
            "no_past": "training_rows = 0",
            "one_label": "training_wins IN (0, training_rows)",
        },
        "ok",
    )
    # Unpartitioned windows are safe here because there is only one row per season.
    prior_window = (
        "OVER (ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        profile_seasons(matchups)
        .join(seasons.select("season").distinct(), "season", "full")
        .selectExpr(
            "bigint(season) AS test_season",
            "coalesce(matchups, 0) AS test_rows",
            f"coalesce(sum(matchups) {prior_window}, 0) AS training_rows",
            f"coalesce(sum(team_a_wins) {prior_window}, 0) AS training_wins",
            f"int(max(if(matchups > 0, season, NULL)) {prior_window}) AS train_through_season",
            f"matchups IS NOT NULL AND count(matchups) OVER (ORDER BY season DESC) <= {int(num_folds)} AS is_default",
        )
        .selectExpr("* EXCEPT (is_default)", f"{status_expr} AS status", "is_default")
    )


@dataclass(frozen=True)
class Fold:
    """A chronological train/test split: one test season, with training restricted to earlier seasons."""

    test_season: int
    training_seasons: tuple[int, ...]
    training_rows: int

    def training(self, matchups: DataFrame) -> DataFrame:
        return matchups.filter(f"season < {self.test_season}")

    def test(self, matchups: DataFrame) -> DataFrame:
        return matchups.filter(f"season = {self.test_season}")


class TrainingTable:
    """Matchups with per-season counts, checkpointed because training scans them repeatedly."""

    def __init__(self, matchups: DataFrame):
        self.features = get_feature_columns(matchups)
        self.rows = checkpoint(matchups)
        self._profile = {
            row.season: row for row in profile_seasons(self.rows).collect()
        }
        if any(row.incomplete_rows for row in self._profile.values()):
            raise ValueError("The training table has missing values")
        self.seasons = sorted(self._profile)
        self.row_count = sum(row.matchups for row in self._profile.values())

    @cached_property
    def numeric(self) -> NumericRows:
        return NumericRows(self.rows, "season", [*self.features, LABEL_COLUMN])

    def require_both_labels(self) -> None:
        if not self.seasons:
            raise ValueError("The training table is empty")
        if any(
            row.bad_labels for row in self._profile.values()
        ) or not self._has_both_labels(self.seasons):
            raise ValueError(
                f"{LABEL_COLUMN} must hold both labels, 0 and 1, and nothing else"
            )

    def folds_with_a_past(self, count: int = DEFAULT_FOLDS) -> list[Fold]:
        """Return folds for the latest `count` seasons, skipping any without training rows."""
        return [
            fold
            for fold in map(self._fold, self.seasons[-count:])
            if fold.training_rows
        ]

    def folds(
        self, test_seasons: Iterable[int] | None = None, count: int = DEFAULT_FOLDS
    ) -> list[Fold]:
        """Return folds for `test_seasons` (default: the latest `count`). Raise if any fold cannot be fitted."""
        self.require_both_labels()
        requested_seasons = (
            self.seasons[-count:] if test_seasons is None else sorted(set(test_seasons))
        )
        missing_seasons = [
            str(season) for season in requested_seasons if season not in self._profile
        ]
        if missing_seasons or not requested_seasons:
            raise ValueError(
                f"No matchups for test seasons: {', '.join(missing_seasons) or 'none given'}"
            )
        folds = [self._fold(season) for season in requested_seasons]
        for fold in folds:
            if not fold.training_rows:
                raise ValueError(
                    f"There is no season before {fold.test_season} to train on"
                )
            if not self._has_both_labels(fold.training_seasons):
                raise ValueError(
                    f"The seasons before {fold.test_season} do not hold both labels"
                )
        return folds

    def fit(self, specs: Sequence[FitSpec]) -> list[WinModel]:
        """Fit one model per spec in shared passes over the data. Each spec's strata are its training seasons."""
        models = fit_win_models(self.numeric, specs)
        return [
            replace(model, trained_through_season=max(spec.strata))
            for model, spec in zip(models, specs)
        ]

    def final_fit(self) -> FitSpec:
        """Return the spec for the production model, which uses all features and all seasons."""
        self.require_both_labels()
        return FitSpec(self.features, self.seasons)

    def _fold(self, test_season: int) -> Fold:
        training_seasons = tuple(
            season for season in self.seasons if season < test_season
        )
        return Fold(
            test_season,
            training_seasons,
            sum(self._profile[season].matchups for season in training_seasons),
        )

    def _has_both_labels(self, seasons: Sequence[int]) -> bool:
        counts = [self._profile[season] for season in seasons]
        return (
            0
            < sum(row.team_a_wins for row in counts)
            < sum(row.matchups for row in counts)
        )


def fit_final_model(matchups: DataFrame) -> WinModel:
    """Validate the matchups and fit the win model on all of them."""
    table = TrainingTable(matchups)
    return table.fit([table.final_fit()])[0]


def compute_fold_scaling(table: TrainingTable) -> DataFrame:
    """Compute scaling parameters and standardized test-season statistics for each default fold and feature."""
    moments = compute_moments_by_stratum(table.numeric)
    scaling_rows = []
    for fold in table.folds_with_a_past():
        training_moments = Moments.pooled(
            moments[season] for season in fold.training_seasons
        )
        scaling_rows += [
            (fold.test_season, *params)
            for params in zip(
                table.features, training_moments.mean, training_moments.spread
            )
        ]
    scaling = create_local_dataframe(
        table.rows.sparkSession,
        scaling_rows,
        "season int, feature string, center double, spread double",
    )
    return (
        table.rows.unpivot("season", table.features, "feature", "value")
        .groupBy("season", "feature")
        .agg(
            *exprs(
                "avg(value) AS mean",
                "stddev_pop(value) AS deviation",
                "min(value) AS low",
                "max(value) AS high",
            )
        )
        .join(scaling, ["season", "feature"])
        .selectExpr(
            "season AS test_season",
            "feature",
            "center",
            "spread",
            "(mean - center) / spread AS test_mean",
            "deviation / spread AS test_deviation",
            "greatest(high - center, center - low) / spread AS test_max_abs",
        )
    )
