"""The training job: backtest the win model, fit it on the full training set, and save the model and report."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from courtcast.models import bundles, training
from courtcast.models.backtest import Backtest, backtest, build_fold_fit_specs
from courtcast.operators.teams import with_team_names
from courtcast.plans.features import (
    TRAINING_MATCHUPS_SQL,
    build_matchup_features,
    load_or_build,
    build_training_rows,
)
from courtcast.scaling.concurrent import run_concurrently
from courtcast.sources.catalog import Catalog, read_training_table
from courtcast.sources.published import PublishedTable
from courtcast.sources.workspace import create_scratch_dir


class BacktestReport:
    """Backtest outputs stored in one directory: two CSV tables with headers and a JSON summary."""

    def __init__(self, spark: SparkSession, report_dir: str):
        self.season_metrics = PublishedTable(
            spark, f"{report_dir}/backtest_season_metrics", "csv"
        )
        self.predictions = PublishedTable(
            spark, f"{report_dir}/backtest_predictions", "csv"
        )
        self.summary = PublishedTable(spark, f"{report_dir}/backtest_summary", "json")

    def write(self, result: Backtest) -> None:
        run_concurrently(
            self.summary.spark,
            lambda: self.season_metrics.replace(
                result.season_metrics.coalesce(1).sortWithinPartitions("test_season")
            ),
            lambda: self.predictions.replace(result.predictions),
            lambda: self.summary.replace(result.summary),
        )


def run_backtest_job(
    spark: SparkSession,
    data_dir: str,
    report_dir: str,
    test_seasons: Iterable[int] | None = None,
) -> BacktestReport:
    """Backtest on the given seasons (the latest five by default) and write the report."""
    report = BacktestReport(spark, report_dir)
    report.write(backtest(build_training_rows(Catalog(spark, data_dir)), test_seasons))
    return report


def run_training_job(
    spark: SparkSession,
    data_dir: str,
    feature_dir: str,
    model_dir: str,
    report_dir: str,
    test_seasons: Iterable[int] | None = None,
) -> DataFrame:
    """Load or build the training table and pass it to `train_on_matchups`."""
    return train_on_matchups(
        load_or_build(spark, data_dir, feature_dir)[0],
        model_dir,
        report_dir,
        test_seasons,
    )


def train_on_matchups(
    matchups: DataFrame,
    model_dir: str,
    report_dir: str,
    test_seasons: Iterable[int] | None = None,
) -> DataFrame:
    """Backtest on a training table, save the final model and report, and return a single-row summary of both.

    The table and all folds are validated before fitting. The summary is read back from the saved outputs.
    """
    spark = matchups.sparkSession
    table = training.TrainingTable(matchups)
    folds = table.folds(test_seasons)
    *fold_models, final_model = table.fit(
        [*build_fold_fit_specs(table, folds), table.final_fit()]
    )
    report = BacktestReport(spark, report_dir)
    run_concurrently(
        spark,
        lambda: report.write(Backtest.of(table, folds, fold_models)),
        lambda: bundles.save_model(spark, final_model, model_dir),
    )
    stored_model = bundles.load_model(spark, model_dir)
    return report.summary.read().selectExpr(
        "*",
        f"{stored_model.training_rows}L AS training_rows",
        f"{stored_model.trained_through_season} AS trained_through_season",
        f"{len(stored_model.terms)} AS feature_count",
    )


def train_on_file(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    test_seasons: Iterable[int] | None = None,
) -> DataFrame:
    """Run `train_on_matchups` on a user-supplied CSV or Parquet table, without reading any raw tables.

    The latest model is saved to `model/current` under `output_dir`, and the report to `report/NAME/current`.
    """
    return train_on_matchups(
        read_training_table(spark, table_path),
        f"{output_dir}/model",
        f"{output_dir}/report",
        test_seasons,
    )


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the win model on all past tournaments, save it, verify that it loads, and return its stored terms."""
    model_dir = create_scratch_dir(spark, "model")
    bundles.save_model(
        spark,
        training.fit_final_model(build_training_rows(Catalog(spark, data_dir))),
        model_dir,
    )
    bundles.load_model(spark, model_dir)
    return bundles.explode_terms(bundles.model_table(spark, model_dir).read())


def backtest_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the latest five tournaments and read per-season accuracy, log loss and Brier score from the report."""
    return run_backtest_job(
        spark, data_dir, create_scratch_dir(spark, "report")
    ).season_metrics.read()


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-sample win probability for every game in the latest five tournaments."""
    catalog = Catalog(spark, data_dir)
    return with_team_names(
        backtest(build_training_rows(catalog)).predictions, catalog["teams"]
    )


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job end to end, starting from empty output directories."""
    work_dir = create_scratch_dir(spark, "training")
    return run_training_job(
        spark,
        data_dir,
        f"{work_dir}/features",
        f"{work_dir}/model",
        f"{work_dir}/report",
    )


def fold_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaling parameters (center and spread) per fold and feature, and the test season's drift."""
    return training.compute_fold_scaling(
        training.TrainingTable(build_training_rows(Catalog(spark, data_dir)))
    )


def check_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile class balance and invalid training rows per season, before any rows are quarantined."""
    return training.profile_seasons(build_matchup_features(Catalog(spark, data_dir)))


def check_backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each season's backtest eligibility and training row count, and flag the five default test seasons."""
    catalog = Catalog(spark, data_dir)
    return training.build_fold_plan(build_training_rows(catalog), catalog["seasons"])


TRAINING_PROFILE_SQL = f"""
    WITH usable AS (SELECT season, count(*) AS complete_rows FROM ({TRAINING_MATCHUPS_SQL}) GROUP BY season)
    SELECT season, count(*) AS matchups, count(*) FILTER (w_team_id <= l_team_id) AS team_a_wins,
           count(*) - coalesce(max(complete_rows), 0) AS incomplete_rows,
           count(*) FILTER (w_team_id IS NULL OR l_team_id IS NULL) AS bad_labels
    FROM tourney_games LEFT JOIN usable USING (season) GROUP BY season
"""

FOLD_SCALING_SQL = f"""
    WITH cells AS (
        UNPIVOT (SELECT season, COLUMNS('^diff_') FROM ({TRAINING_MATCHUPS_SQL}))
        ON COLUMNS('^diff_') INTO NAME feature VALUE x
    ),
    tests AS (SELECT DISTINCT season AS test_season FROM cells ORDER BY 1 DESC LIMIT 5),
    scales AS (
        SELECT test_season, feature, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
        FROM tests JOIN cells ON season < test_season GROUP BY ALL
    )
    SELECT test_season, s.feature, center, spread, avg((x - center) / spread) AS test_mean,
           stddev_pop((x - center) / spread) AS test_deviation, max(abs((x - center) / spread)) AS test_max_abs
    FROM scales s JOIN cells c ON c.season = s.test_season AND c.feature = s.feature GROUP BY ALL
"""

FOLD_PLAN_SQL = f"""
    WITH matchups AS (SELECT season, team_a_win FROM ({TRAINING_MATCHUPS_SQL})),
    candidates AS (SELECT season AS test_season FROM seasons UNION SELECT season FROM matchups),
    counts AS (
        SELECT test_season, count(*) FILTER (season = test_season) AS test_rows,
               count(*) FILTER (season < test_season) AS training_rows,
               count(*) FILTER (season < test_season AND team_a_win = 1) AS training_wins,
               max(season) FILTER (season < test_season) AS train_through_season
        FROM candidates LEFT JOIN matchups ON season <= test_season GROUP BY test_season
    )
    SELECT *, CASE WHEN test_rows = 0 THEN 'unavailable' WHEN training_rows = 0 THEN 'no_past'
                   WHEN training_wins IN (0, training_rows) THEN 'one_label' ELSE 'ok' END AS status,
           test_season IN (SELECT DISTINCT season FROM matchups ORDER BY 1 DESC LIMIT 5) AS is_default
    FROM counts
"""
