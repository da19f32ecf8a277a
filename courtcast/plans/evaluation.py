"""The evaluation job and performance reports for stored models on the holdout tournaments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from courtcast.models import bundles, diagnostics
from courtcast.models.scorers import Scorer
from courtcast.operators import corrections, holdout, quality
from courtcast.operators.team_seasons import team_season_features
from courtcast.plans.checks import HOLDOUT_RULES_SQL, MODEL_VALIDATION_SQL
from courtcast.plans.features import (
    DEDUPLICATED_TEAMS_SQL,
    build_team_seasons,
    build_training_rows,
)
from courtcast.plans.prediction import (
    resolve_model,
    pair_probabilities_sql,
    pair_terms_sql,
)
from courtcast.plans.upkeep import CORRECTED_GAMES_SQL
from courtcast.scaling.concurrent import run_concurrently
from courtcast.schemas import CURRENT_SEASON, TOURNAMENT_GAMES
from courtcast.sources.catalog import Catalog, read_table
from courtcast.sources.published import PublishedTable
from courtcast.sources.workspace import checkpoint, create_scratch_dir

log = logging.getLogger(__name__)


class HoldoutReport:
    """The output tables of a holdout evaluation, stored under one directory."""

    def __init__(self, spark: SparkSession, report_dir: str):
        self.predictions = PublishedTable(
            spark, f"{report_dir}/holdout_predictions", "csv"
        )
        self.round_metrics = PublishedTable(
            spark, f"{report_dir}/holdout_round_metrics", "csv"
        )
        self.summary = PublishedTable(spark, f"{report_dir}/holdout_summary", "json")
        self.quarantine = PublishedTable(
            spark, f"{report_dir}/quarantine/holdout_games", "csv"
        )
        self.broken_rules = PublishedTable(
            spark, f"{report_dir}/findings/holdout_rules", "csv"
        )

    @property
    def tables(self) -> list[PublishedTable]:
        return [
            self.summary,
            self.predictions,
            self.round_metrics,
            self.quarantine,
            self.broken_rules,
        ]

    def write(self, evaluation: holdout.Evaluation, violations: DataFrame) -> None:
        run_concurrently(
            self.summary.spark,
            lambda: self.predictions.replace(evaluation.predictions),
            lambda: self.round_metrics.replace(evaluation.round_metrics),
            lambda: self.summary.replace(evaluation.summary),
            lambda: self.quarantine.replace(evaluation.quarantine),
            lambda: self.broken_rules.replace(violations),
        )


def write_evaluation(
    results: DataFrame,
    teams: DataFrame,
    team_seasons: DataFrame,
    model: Scorer,
    report: HoldoutReport,
    *,
    season: int = CURRENT_SEASON,
    expected_games: int = TOURNAMENT_GAMES,
    strict: bool = False,
) -> None:
    """Validate and score the results, and write the report. With `strict`, raise on any violation before writing."""
    lazy_evaluation = holdout.evaluate(results, teams, team_seasons, model, season)
    violations = holdout.broken_rules(results, season, expected_games)
    if strict:
        quality.fail_on_violations(violations, "The holdout results break rules")
    evaluation = holdout.Evaluation(
        checkpoint(lazy_evaluation.games), season, lazy_evaluation.model_trained_through
    )
    if strict:
        quality.fail_on_violations(
            evaluation.quarantine.select("line_no", "reason"),
            "Holdout games cannot be scored",
        )
    report.write(evaluation, violations)


def run_evaluation_job(
    spark: SparkSession,
    data_dir: str,
    results_path: str,
    report_dir: str,
    model: Scorer | str = bundles.ACTIVE_MODEL_NAME,
    season: int = CURRENT_SEASON,
    *,
    expected_games: int = TOURNAMENT_GAMES,
    strict: bool = False,
) -> HoldoutReport:
    """Evaluate a model on a file of holdout results and write the report.

    An invalid model, or one trained through the holdout season, is rejected before any game is read.
    Invalid games are quarantined with a reason and an unexpected game count is only reported, unless `strict` is set.
    """
    catalog = Catalog(spark, data_dir)
    report = HoldoutReport(spark, report_dir)
    scorer = _load_holdout_model(catalog, model, season)
    results = read_table(spark, results_path, "holdout_games")
    team_seasons = build_team_seasons(catalog, season)
    write_evaluation(
        results,
        catalog["teams"],
        team_seasons,
        scorer,
        report,
        season=season,
        expected_games=expected_games,
        strict=strict,
    )
    return report


def _load_holdout_model(
    catalog: Catalog,
    model: Scorer | str = bundles.ACTIVE_MODEL_NAME,
    season: int = CURRENT_SEASON,
) -> Scorer:
    scorer = resolve_model(catalog, model)
    holdout.require_no_leakage(scorer, season)
    return scorer


def _open_holdout_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    catalog = Catalog(spark, data_dir)
    catalog.tables(
        "holdout_games", "teams", "model_bundles", "regular_games", "tourney_entries"
    )
    return catalog


def _evaluate_holdout(spark: SparkSession, data_dir: str) -> holdout.Evaluation:
    catalog = _open_holdout_catalog(spark, data_dir)
    model = _load_holdout_model(catalog)
    return holdout.evaluate(
        catalog["holdout_games"],
        catalog["teams"],
        build_team_seasons(catalog, CURRENT_SEASON),
        model,
    )


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job on a CSV export of the holdout results, and return its written predictions."""
    scratch_dir = create_scratch_dir(spark, "holdout")
    Catalog(spark, data_dir).export_csv(["holdout_games"], scratch_dir)
    return run_evaluation_job(
        spark, data_dir, f"{scratch_dir}/holdout_games.csv", f"{scratch_dir}/report"
    ).predictions.read()


def holdout_round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's accuracy in each round of the holdout tournaments."""
    return _evaluate_holdout(spark, data_dir).round_metrics


def holdout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's accuracy, log loss and Brier score on the holdout tournaments."""
    return _evaluate_holdout(spark, data_dir).summary


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's holdout probabilities with observed win rates, by probability bin."""
    return diagnostics.calibration(_evaluate_holdout(spark, data_dir).predictions)


def holdout_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for holdout accuracy, log loss and Brier score."""
    return diagnostics.compute_bootstrap_intervals(
        _evaluate_holdout(spark, data_dir).predictions
    )


def explain_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by absolute contribution for each holdout prediction."""
    catalog = _open_holdout_catalog(spark, data_dir)
    model = _load_holdout_model(catalog)
    team_seasons = checkpoint(build_team_seasons(catalog, CURRENT_SEASON))
    evaluation = holdout.evaluate(
        catalog["holdout_games"], catalog["teams"], team_seasons, model
    )
    return diagnostics.get_top_contributions(
        evaluation.predictions, team_seasons, model
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics for each valid stored model not trained on the holdout; log and skip the others."""
    catalog = _open_holdout_catalog(spark, data_dir)
    models = {}
    # Safe to collect: the bundles table has only a few rows, regardless of the number of games.
    for bundle in bundles.with_validation_status(catalog["model_bundles"]).collect():
        if bundle.holdout_safe:
            models[bundle.model_name] = bundles.model_from_row(bundle)
        else:
            reason = (
                f"trained through {bundle.trained_through_season}"
                if bundle.status == "ok"
                else bundle.status
            )
            log.warning("Skipping stored model %s: %s", bundle.model_name, reason)
    games = holdout.validate_holdout_games(
        catalog["holdout_games"], catalog["teams"]
    ).filter("fault IS NULL")
    return diagnostics.compare_models(
        games, checkpoint(build_team_seasons(catalog, CURRENT_SEASON)), models
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout predictions that the game corrections would change, for review before merging."""
    catalog = _open_holdout_catalog(spark, data_dir)
    model = _load_holdout_model(catalog)
    games = catalog["regular_games"].filter(f"season = {CURRENT_SEASON}")
    changes = corrections.filter_valid_corrections(
        catalog["game_corrections"].filter(f"season = {CURRENT_SEASON}")
    )

    def predict_holdout(season_games: DataFrame) -> DataFrame:
        team_seasons = team_season_features(
            season_games, catalog["tourney_entries"], CURRENT_SEASON
        )
        return holdout.evaluate(
            catalog["holdout_games"], catalog["teams"], team_seasons, model
        ).predictions

    before, after = run_concurrently(
        spark,
        lambda: predict_holdout(games),
        lambda: predict_holdout(
            checkpoint(
                corrections.apply_resolved_corrections(
                    games, corrections.latest_per_game(changes)
                )
            )
        ),
    )
    return diagnostics.find_prediction_changes(before, after)


def recalibrate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from the stored model's probabilities to historical tournament win rates."""
    catalog = Catalog(spark, data_dir)
    model = bundles.get_validated_model(catalog["model_bundles"])
    return diagnostics.fit_isotonic_calibration(build_training_rows(catalog), model)


_VALIDATED_GAMES_SQL = f"""
    WITH listed AS ({DEDUPLICATED_TEAMS_SQL})
    SELECT h.*, a.team_id AS lower_id, a.team_name AS team_a_name, b.team_id AS higher_id, b.team_name AS team_b_name,
           (a.team_id = w_team_id)::INT AS team_a_win
    FROM holdout_games h
    JOIN listed a ON a.team_id = least(w_team_id, l_team_id) JOIN listed b ON b.team_id = greatest(w_team_id, l_team_id)
    WHERE h.line_no NOT IN (SELECT line_no FROM ({HOLDOUT_RULES_SQL}) WHERE rule_name != 'game_count')
"""

_SCORED_BY_EACH_MODEL_SQL = f"""
    WITH vetted AS ({_VALIDATED_GAMES_SQL})
    SELECT model_name, line_no, league_id, season, round_name, coalesce(region_name, '') AS region_name,
           lower_id AS team_a_id, team_a_name, higher_id AS team_b_id, team_b_name, w_team_id AS actual_winner_id,
           coalesce(w_team_name, '') AS actual_winner_name, team_a_win, p AS predicted_probability,
           if(p >= 0.5, lower_id, higher_id) AS predicted_winner_id, (predicted_winner_id = w_team_id)::INT AS correct
    FROM vetted JOIN ({pair_probabilities_sql("vetted")}) USING (season, lower_id, higher_id)
"""

_METRICS_SQL = """
    count(s.line_no) AS games, count(*) FILTER (s.correct = 1) AS correct, avg(s.correct) AS accuracy,
    avg(-ln(least(greatest(if(team_a_win = 1, predicted_probability, 1 - predicted_probability), pow(2, -52)),
                  1 - pow(2, -52)))) FILTER (s.line_no IS NOT NULL) AS log_loss,
    avg(pow(predicted_probability - team_a_win, 2)) AS brier_score
"""

HOLDOUT_PREDICTIONS_SQL = f"""
    SELECT * EXCLUDE (model_name) FROM ({_SCORED_BY_EACH_MODEL_SQL}) WHERE model_name = '{bundles.ACTIVE_MODEL_NAME}'
"""

HOLDOUT_ROUND_METRICS_SQL = f"""
    SELECT round_name, row_number() OVER (ORDER BY min(line_no))::INT AS round_order, count(*) AS games,
           sum(s.correct)::BIGINT AS correct, avg(s.correct) AS accuracy
    FROM ({HOLDOUT_PREDICTIONS_SQL}) s GROUP BY round_name
"""

HOLDOUT_SUMMARY_SQL = f"""
    SELECT {CURRENT_SEASON} AS season, {_METRICS_SQL},
           (SELECT trained_through_season FROM model_bundles WHERE model_name = '{bundles.ACTIVE_MODEL_NAME}')
               AS model_trained_through
    FROM ({HOLDOUT_PREDICTIONS_SQL}) s
"""

CALIBRATION_SQL = f"""
    WITH bins AS (
        SELECT range::INT AS bin_no, count(line_no) AS games, count(*) FILTER (team_a_win = 1) AS team_a_wins,
               avg(predicted_probability) AS mean_probability, avg(team_a_win) AS observed_rate
        FROM range(10) LEFT JOIN ({HOLDOUT_PREDICTIONS_SQL}) ON range = least(floor(10 * predicted_probability), 9)
        GROUP BY range
    )
    SELECT *, (SELECT sum(games * abs(observed_rate - mean_probability)) / sum(games) FROM bins) AS calibration_error
    FROM bins
"""

TOP_CONTRIBUTIONS_SQL = f"""
    WITH games AS (
        SELECT line_no, season, team_a_id AS lower_id, team_b_id AS higher_id FROM ({HOLDOUT_PREDICTIONS_SQL})
    )
    SELECT line_no, row_number() OVER (PARTITION BY line_no ORDER BY abs(contribution) DESC, term_no)::INT AS reason_no,
           feature, difference, contribution,
           CASE WHEN contribution > 0 THEN lower_id WHEN contribution < 0 THEN higher_id END AS favors_team_id
    FROM games JOIN ({pair_terms_sql("games")}) USING (season, lower_id, higher_id)
    WHERE model_name = '{bundles.ACTIVE_MODEL_NAME}' QUALIFY reason_no <= 3
"""

MODEL_COMPARISON_SQL = f"""
    WITH scored AS (SELECT *, round(predicted_probability, 9) AS level FROM ({_SCORED_BY_EACH_MODEL_SQL})),
    areas AS (
        SELECT model_name, avg((sign(won.level - lost.level) + 1) / 2) AS auc
        FROM scored won JOIN scored lost USING (model_name)
        WHERE won.team_a_win = 1 AND lost.team_a_win = 0 GROUP BY model_name
    )
    SELECT model_name, {_METRICS_SQL}, any_value(auc) AS auc
    FROM ({MODEL_VALIDATION_SQL}) LEFT JOIN scored s USING (model_name) LEFT JOIN areas USING (model_name)
    WHERE holdout_safe GROUP BY model_name
"""

PREDICTION_CHANGES_SQL = f"""
    SELECT line_no, team_a_id, team_b_id, actual_winner_id,
           old.predicted_probability AS probability_before, old.predicted_winner_id AS winner_id_before,
           new.predicted_probability AS probability_after, new.predicted_winner_id AS winner_id_after,
           winner_id_before IS DISTINCT FROM winner_id_after AS pick_changed
    FROM ({HOLDOUT_PREDICTIONS_SQL}) old
    FULL JOIN (WITH regular_games AS ({CORRECTED_GAMES_SQL}) SELECT * FROM ({HOLDOUT_PREDICTIONS_SQL})) new
    USING (line_no, team_a_id, team_b_id, actual_winner_id)
    WHERE coalesce(abs(probability_after - probability_before) > 1e-9, true)
"""
