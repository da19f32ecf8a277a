"""Tests for holdout evaluation, model diagnostics and the full pipeline."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from courtcast.models import bundles, diagnostics
from courtcast.models.scorers import Term, WinModel
from courtcast.operators import holdout
from courtcast.operators.prediction import predict_requests
from courtcast.operators.team_seasons import FEATURES
from courtcast.plans import evaluation, full_run
from courtcast.sources.local import create_local_dataframe
from tests.brute_force import (
    fit_reference_model,
    compute_reference_metrics,
    compute_pooled_metrics,
)
from tests.builders import (
    RECORD_MODEL,
    build_matchup_request,
    table,
    make_teams,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows
from tests.failures import failing_write


def result(line_no: int, winner: int, loser: int, **overrides) -> dict:
    base_row = {
        "line_no": line_no,
        "league_id": 1,
        "season": 2026,
        "round_name": "Opening",
    }
    return (
        base_row
        | {
            "w_team_id": winner,
            "w_team_name": "As Entered",
            "w_score": 70,
            "l_team_id": loser,
            "l_score": 60,
        }
        | overrides
    )


RESULTS = [
    result(1, 1, 2, season=2025, round_name="Closing"),
    result(2, 1, 2),
    result(3, 1, 2),
    result(4, 2, 1),
    result(5, 2, 1, round_name="Closing"),
    result(6, 2, 2, w_score=None),
    result(7, 1, 9),
    result(8, 1, 3),
    result(9, 1, 4),
]


@pytest.fixture(scope="module")
def lookups(spark):
    teams = table(
        spark, "teams", make_teams((1, "Alder"), (2, None), (3, "Cedar"), (4, "Elder"))
    )
    rows = [(2026, 1, 0.8, 1), (2026, 2, 0.6, 8), (2026, 3, 0.5, None)]
    return teams, create_local_dataframe(
        spark, rows, "season int, team_id bigint, win_pct double, seed_number int"
    )


def test_games_are_scored_or_quarantined(spark, lookups):
    eval_result = holdout.evaluate(
        table(spark, "holdout_games", RESULTS), *lookups, RECORD_MODEL
    )
    assert dict(to_sorted_tuples(eval_result.quarantine, "line_no", "reason")) == {
        1: "wrong_season",
        3: "duplicate",
        6: "same_team",
        7: "unknown_team",
        8: "missing_feature",
        9: "no_season",
    }
    assert to_sorted_tuples(eval_result.round_metrics) == [
        ("Closing", 2, 1, 0, 0.0),
        ("Opening", 1, 2, 1, 0.5),
    ]
    assert to_sorted_tuples(
        eval_result.summary, "season", "games", "correct", "model_trained_through"
    ) == [(2026, 3, 1, 2025)]


def test_season_and_expected_game_count_are_configurable(spark):
    results = table(spark, "holdout_games", RESULTS[:2])
    assert to_sorted_tuples(holdout.broken_rules(results)) == [
        (1, "game_count", 1, 2),
        (1, "wrong_season", 1, 2),
    ]
    assert to_sorted_tuples(
        holdout.broken_rules(results, season=2025, expected_games=2)
    ) == [(2, "wrong_season", 1, 2)]
    with pytest.raises(ValueError, match="l_score, round_name"):
        holdout.broken_rules(results.drop("round_name", "l_score"))


@pytest.mark.parametrize("trained_through", [2026, 2027, None])
def test_rejects_possible_holdout_leakage_before_reading_tables(trained_through):
    with pytest.raises(ValueError, match="no holdout"):
        holdout.evaluate(
            None,
            None,
            None,
            replace(RECORD_MODEL, trained_through_season=trained_through),
        )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [(RESULTS[1:3], "break rules"), (RESULTS[-1:], "cannot be scored")],
)
def test_strict_evaluation_writes_nothing_on_invalid_input(
    spark, lookups, tmp_path, rows, complaint
):
    report = evaluation.HoldoutReport(spark, str(tmp_path))
    with pytest.raises(ValueError, match=complaint):
        evaluation.write_evaluation(
            table(spark, "holdout_games", rows),
            *lookups,
            RECORD_MODEL,
            report,
            expected_games=1,
            strict=True,
        )
    assert not any(tmp_path.iterdir())


def test_reports_without_scored_games(spark, lookups):
    eval_result = holdout.evaluate(
        table(spark, "holdout_games", RESULTS[-2:]), *lookups, RECORD_MODEL
    )
    assert to_sorted_tuples(eval_result.summary) == [
        (2026, 0, 0, None, None, None, 2025)
    ]
    assert to_sorted_tuples(diagnostics.calibration(eval_result.predictions)) == [
        (i, 0, 0, None, None, None) for i in range(10)
    ]
    assert {
        row[1:]
        for row in to_sorted_tuples(
            diagnostics.compute_bootstrap_intervals(eval_result.predictions)
        )
    } == {(0, None, None, None)}
    assert to_sorted_tuples(
        diagnostics.compare_models(eval_result.games, lookups[1], {"m": RECORD_MODEL})
    ) == [("m", 0, 0, *[None] * 4)]
    assert (
        to_sorted_tuples(diagnostics.compare_models(eval_result.games, lookups[1], {}))
        == []
    )
    empty_matchups = create_local_dataframe(
        spark, [], "team_a_win int, diff_win_pct double, diff_seed_number double"
    )
    assert (
        to_sorted_tuples(
            diagnostics.fit_isotonic_calibration(empty_matchups, RECORD_MODEL)
        )
        == []
    )


def test_bootstrap_intervals_match_reference_and_are_deterministic(
    spark, data_dir, frame
):
    games = frame(evaluation.HOLDOUT_PREDICTIONS_SQL)
    game_metrics = pd.DataFrame(
        compute_pooled_metrics(games.iloc[[i]]) for i in range(len(games))
    )
    sample_indices = np.random.default_rng(0).integers(
        len(games), size=(10_000, len(games))
    )
    intervals = (
        evaluation.holdout_metric_intervals(spark, data_dir).toArrow().to_pylist()
    )
    assert [row["metric"] for row in intervals] == list(game_metrics)
    for row in intervals:
        values = game_metrics[row["metric"]].to_numpy()
        bounds = np.percentile(values[sample_indices].mean(axis=1), [2.5, 97.5])
        tolerance = 0.35 * values.std() / len(values) ** 0.5 + 1 / len(values)
        assert (row["games"], row["estimate"]) == pytest.approx(
            (len(values), values.mean())
        )
        assert [row["lower_bound"], row["upper_bound"]] == pytest.approx(
            bounds, abs=tolerance
        )
    assert_same_rows(
        evaluation.holdout_metric_intervals(spark, data_dir), intervals, 1e-12
    )


def test_recalibration_matches_isotonic_regression(
    spark, data_dir, frame, matchup_frame
):
    model = frame("SELECT * FROM model_bundles WHERE model_name = 'baseline'").iloc[0]
    log_odds = model["intercept"] + sum(
        t["weight"] * (matchup_frame[t["feature"]] - t["center"]) / t["spread"]
        for t in model["terms"]
    )
    scored = matchup_frame.assign(
        p=1 / (1 + np.exp(-log_odds)),
        bucket_no=lambda df: (1000 * df["p"]).clip(0, 999).astype(int),
    )
    buckets = scored.groupby("bucket_no").agg(
        games=("p", "size"),
        team_a_wins=("team_a_win", "sum"),
        mean_probability=("p", "mean"),
    )
    cum_games, cum_wins = (
        np.r_[0, buckets[name].cumsum()] for name in ("games", "team_a_wins")
    )
    # Minimax formula: for the ranges containing a bucket, take the max over starts of the min win rate over ends.
    buckets["calibrated_probability"] = [
        ((cum_wins[i:] - cum_wins[:i, None]) / (cum_games[i:] - cum_games[:i, None]))
        .min(axis=1)
        .max()
        for i in range(1, len(cum_games))
    ]
    assert_same_rows(
        evaluation.recalibrate_stored_model(spark, data_dir),
        buckets.reset_index().to_dict("records"),
    )


def test_full_run_scores_holdout_with_newly_trained_model(
    spark, data_dir, frame, matchup_frame, team_season_frame
):
    games = frame(evaluation.HOLDOUT_PREDICTIONS_SQL)
    features = (
        team_season_frame.query("season == 2026")
        .set_index("team_id")[list(FEATURES)]
        .add_prefix("diff_")
    )
    probabilities = fit_reference_model(matchup_frame).predict(
        features.loc[games["team_a_id"]] - features.loc[games["team_b_id"]].to_numpy()
    )
    metrics = compute_reference_metrics(games["team_a_win"], probabilities)
    expected = {
        "season": 2026,
        "games": len(games),
        "correct": round(metrics["accuracy"] * len(games)),
        **metrics,
        "quarantined_games": len(frame("SELECT line_no FROM holdout_games"))
        - len(games),
        "training_rows": len(matchup_frame),
        "model_trained_through": 2025,
    }
    assert_same_rows(full_run.full_run_with_restart(spark, data_dir), [expected], 1e-8)


def test_restart_reruns_only_incomplete_stages(spark, small_dir, tmp_path):
    with failing_write("model"):
        full_run.FullPipeline(spark, small_dir, str(tmp_path)).run()
    assert full_run.FullPipeline(spark, small_dir, str(tmp_path)).run(
        through="training"
    ) == ["training"]
    with pytest.raises(ValueError, match="no holdout"):
        full_run.FullPipeline(
            spark, small_dir, str(tmp_path), holdout_season=2025
        ).run()
    assert [
        full_run.FullPipeline(spark, small_dir, str(tmp_path)).run() for _ in range(2)
    ] == [["evaluation"], []]
    with pytest.raises(ValueError, match="no holdout"):
        full_run.run_all_stages(spark, small_dir, str(tmp_path), holdout_season=2025)
    bundles.save_model(spark, RECORD_MODEL, f"{tmp_path}/model")
    assert full_run.FullPipeline(spark, small_dir, str(tmp_path)).run() == [
        "training",
        "evaluation",
    ]


def test_cancelling_terms_give_exactly_even_odds_in_all_scoring_paths(spark):
    model = WinModel(
        0.0,
        (Term("diff_games", 0.0, 3.0, 0.7), Term("diff_wins", 0.0, 3.0, -0.7)),
        2025,
        100,
    )
    rows = [(2026, n, n + 7, n) for n in range(16)]
    team_seasons = create_local_dataframe(
        spark, rows, "season int, team_id bigint, games int, wins int"
    )
    teams = table(spark, "teams", make_teams(*((n, "Any") for n in range(16))))
    pairs = list(combinations(range(16), 2))
    requests = table(
        spark,
        "matchup_requests",
        [build_matchup_request(i, *map(str, pair)) for i, pair in enumerate(pairs)],
    )
    assert set(
        to_sorted_tuples(
            predict_requests(requests, teams, team_seasons, model), "team_a_probability"
        )
    ) == {(0.5,)}

    results = table(
        spark, "holdout_games", [result(i, *pair) for i, pair in enumerate(pairs)]
    )
    predictions = holdout.evaluate(results, teams, team_seasons, model).predictions
    assert (
        to_sorted_tuples(predictions, "predicted_probability", "correct")
        == [(0.5, 1)] * 120
    )
    comparison = diagnostics.compare_models(
        holdout.validate_holdout_games(results, teams), team_seasons, {"even": model}
    )
    assert to_sorted_tuples(comparison, "games", "correct") == [(120, 120)]
