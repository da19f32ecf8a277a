"""Tests for fitting, backtesting and persisting the win model."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from courtcast.functions.metrics import mean_metric_exprs
from courtcast.models import bundles
from courtcast.models.backtest import backtest
from courtcast.models.logistic import fit_in_task
from courtcast.models.scorers import WinModel
from courtcast.models.training import TrainingTable, fit_final_model, build_fold_plan
from courtcast.operators.matchups import get_feature_columns
from courtcast.plans import training
from courtcast.sources.local import create_local_dataframe
from tests.brute_force import (
    run_reference_backtest,
    fit_reference_model,
    compute_pooled_metrics,
)
from tests.builders import RECORD_MODEL, table, to_sorted_tuples
from tests.compare import assert_same_rows

MATCHUP_SCHEMA = (
    "season int, team_a_win int, diff_win_pct double, diff_seed_number double"
)


@pytest.fixture(scope="module")
def separable(spark):
    """Build six seasons of six linearly separable games, so only regularization keeps the weights finite."""
    rows = [
        (year, int(diff > 0), diff + (year - 2020) / 100, -diff)
        for year in range(2018, 2024)
        for diff in range(-2, 4)
    ]
    return create_local_dataframe(spark, rows, MATCHUP_SCHEMA)


@pytest.fixture(scope="module")
def scored(matchup_frame):
    return run_reference_backtest(matchup_frame)


def test_feature_columns_are_sorted_diff_columns(separable):
    assert get_feature_columns(separable) == ["diff_seed_number", "diff_win_pct"]
    with pytest.raises(ValueError, match="no diff_ column"):
        get_feature_columns(separable.select("season", "team_a_win"))


def test_fit_on_separable_data_reaches_known_optimum(separable):
    model = fit_final_model(separable)
    assert [term.weight for term in model.terms] == pytest.approx(
        [-1.653198, 1.652607], abs=1e-6
    )
    assert (model.training_rows, model.trained_through_season) == (36, 2023)


def test_selected_folds_train_only_on_earlier_seasons(separable):
    result = backtest(separable, [2023, 2022, 2023])
    assert to_sorted_tuples(result.season_metrics) == [
        pytest.approx((2022, 24, 6, 2021, 1.0, 0.151826, 0.032621), abs=1e-6),
        pytest.approx((2023, 30, 6, 2022, 1.0, 0.138238, 0.028996), abs=1e-6),
    ]
    assert to_sorted_tuples(result.summary) == [
        pytest.approx((2, 12, 1.0, 0.145032, 0.030809), abs=1e-6)
    ]


def test_fold_is_unaffected_by_later_seasons_and_partitioning(separable):
    relabeled_df = separable.selectExpr(
        "season",
        "if(season = 2023, 1 - team_a_win, team_a_win) AS team_a_win",
        *separable.columns[2:]
    )
    assert_same_rows(
        backtest(relabeled_df.repartition(5), [2022]).predictions,
        backtest(separable, [2022]).predictions,
    )


def test_fit_matches_mllib(spark, matchup_frame):
    matchups = spark.createDataFrame(
        matchup_frame[
            ["season", "team_a_win", "diff_seed_number", "diff_win_pct", "diff_wins"]
        ]
    )
    model = fit_final_model(matchups)
    n = len(matchup_frame)
    # MLlib averages the loss and scales by the sample standard deviation; this regParam makes the objectives equal.
    regression = LogisticRegression(
        labelCol="team_a_win", regParam=(n - 1) / n**2, tol=1e-12, maxIter=2000
    )
    mllib_model = regression.fit(
        VectorAssembler(inputCols=model.features, outputCol="features")
        .transform(matchups)
        .coalesce(1)
    )
    assert [term.weight / term.spread for term in model.terms] == pytest.approx(
        list(mllib_model.coefficients), abs=1e-5
    )
    assert model.even_log_odds == pytest.approx(mllib_model.intercept, abs=1e-5)


@pytest.mark.parametrize("seed", range(40))
def test_fit_converges_on_ill_conditioned_data(seed):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        rng.standard_cauchy((rng.integers(2, 300), 3)),
        columns=["diff_a", "diff_b", "diff_c"],
    )
    pdf["diff_copy"], pdf["diff_constant"] = pdf["diff_a"], 0.1
    pdf["team_a_win"] = (
        pdf["diff_a"] > pdf["diff_a"].quantile(rng.choice([0.0, 0.5, 0.97]))
    ).astype(int)
    features = list(pdf.columns[:-1])
    c = float(rng.choice([0.001, 1, 1000]))
    model = fit_in_task(pdf.to_numpy(float), features, c)
    assert [model.intercept, *(term.weight for term in model.terms)] == pytest.approx(
        fit_reference_model(pdf, features, c).coefficients, abs=1e-7
    )
    assert model.terms[-1].spread == 1


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([], "is empty"),
        ([(2020, 1, 0.1, 1.0), (2021, 1, 0.2, 2.0)], "both labels"),
        (
            [(2020, 1, 0.1, 1.0), (2020, 0, 0.1, 1.0), (2021, 2, 0.2, 2.0)],
            "both labels",
        ),
        ([(2020, 1, None, 1.0), (2021, 0, 0.2, 2.0)], "missing values"),
        ([(2020, 1, float("nan"), 1.0), (2021, 0, 0.2, 2.0)], "missing values"),
    ],
)
def test_invalid_training_tables_are_rejected(spark, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        fit_final_model(create_local_dataframe(spark, rows, MATCHUP_SCHEMA))


def test_invalid_folds_are_rejected_and_flagged_in_fold_plan(spark):
    df = create_local_dataframe(
        spark,
        [(2018, 1, 0.1, 1.0), (2019, 0, 0.2, 2.0), (2021, 1, 0.3, 1.0)],
        MATCHUP_SCHEMA,
    )
    matchups = TrainingTable(df)
    for seasons, expected_error in [
        ([2030, 2020], "2020, 2030"),
        (None, "no season before 2018"),
        ([2019], "before 2019 do not hold"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            matchups.folds(seasons)
    plan = build_fold_plan(df, table(spark, "seasons", [{"season": 2020}]))
    assert to_sorted_tuples(plan, "test_season", "status", "train_through_season") == [
        (2018, "no_past", None),
        (2019, "one_label", 2018),
        (2020, "unavailable", 2019),
        (2021, "ok", 2019),
    ]


def test_metrics_clip_probabilities_and_resolve_ties_to_team_a(spark):
    games = create_local_dataframe(
        spark, [(1, 0.5), (1, 0.0)], "team_a_win int, predicted_probability double"
    )
    assert games.selectExpr(*mean_metric_exprs()).first() == pytest.approx(
        (0.5, 53 * np.log(2) / 2, 0.625)
    )


def test_saved_model_round_trips_and_overwrites_previous_model(
    spark, separable, tmp_path
):
    bundles.save_model(spark, RECORD_MODEL, str(tmp_path))
    model = fit_final_model(separable)
    bundles.save_model(spark, model, str(tmp_path))
    assert bundles.load_model(spark, str(tmp_path)) == model


def test_load_model_raises_on_missing_model_or_metadata(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        bundles.load_model(spark, str(tmp_path))
    bundles.save_model(spark, WinModel(0.0, RECORD_MODEL.terms), str(tmp_path))
    with pytest.raises(ValueError, match="missing_metadata"):
        bundles.load_model(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no stored model named 'other'"):
        bundles.load_model(spark, str(tmp_path), "other")


def test_bundle_validation_assigns_expected_statuses(spark):
    term = {"feature": "diff_wins", "center": 0.0, "spread": 1.0, "weight": 1.0}
    cases = [
        ({}, "ok", []),
        ({"terms": []}, "missing_metadata", []),
        ({"intercept": float("inf")}, "bad_term", []),
        ({"terms": [term, None]}, "bad_term", []),
        ({"terms": [term | {"weight": float("nan")}]}, "bad_term", []),
        ({"terms": [term | {"feature": None}]}, "bad_term", []),
        ({"terms": [term | {"spread": -1.0, "feature": "wins"}]}, "bad_term", ["wins"]),
        (
            {"terms": [term | {"feature": name} for name in ("z", "Diff_wins", "z")]},
            "unknown_feature",
            ["Diff_wins", "z"],
        ),
    ]
    valid_bundle = {"trained_through_season": 2025, "intercept": 0.0, "terms": [term]}
    rows = [
        valid_bundle | {"model_name": str(i)} | overrides
        for i, (overrides, _, _) in enumerate(cases)
    ]
    actual = to_sorted_tuples(
        bundles.with_validation_status(table(spark, "model_bundles", rows)),
        "model_name",
        "status",
        "unknown_features",
    )
    assert actual == [
        (str(i), status, unknown_features)
        for i, (_, status, unknown_features) in enumerate(cases)
    ]


def test_final_model_matches_reference_model(spark, data_dir, matchup_frame):
    model = fit_reference_model(matchup_frame)
    expected = pd.DataFrame(
        {
            "feature": model.features,
            "feature_no": range(1, 26),
            "center": model.center,
            "spread": model.spread,
            "weight": model.coefficients[1:],
            "intercept": model.coefficients[0],
            "training_rows": len(matchup_frame),
            "trained_through_season": matchup_frame["season"].max(),
            "target_column": "team_a_win",
        }
    )
    assert_same_rows(
        training.train_final_model(spark, data_dir), expected.to_dict("records"), 1e-8
    )


def test_backtest_predictions(spark, data_dir, scored):
    result = training.backtest_predictions(spark, data_dir)
    expected = scored.assign(
        predicted_winner=(scored["predicted_probability"] >= 0.5).astype(int)
    )
    assert_same_rows(result, expected[result.columns].to_dict("records"), 1e-8)


def test_backtest_by_season(spark, data_dir, scored):
    expected = [
        {
            "test_season": int(season),
            "training_rows": int(training_count),
            "test_rows": len(games),
            "train_through_season": int(last_train_season),
        }
        | compute_pooled_metrics(games)
        for (season, training_count, last_train_season), games in scored.groupby(
            ["season", "training_rows", "train_through_season"]
        )
    ]
    assert_same_rows(training.backtest_by_season(spark, data_dir), expected, 1e-8)


def test_training_job_reports_pooled_metrics_and_reruns_without_raw_tables(
    spark, data_dir, matchup_frame, scored, tmp_path
):
    summary = {"test_seasons": 5, "test_rows": len(scored)} | compute_pooled_metrics(
        scored
    )
    model_metadata = {
        "training_rows": len(matchup_frame),
        "trained_through_season": 2025,
        "feature_count": 25,
    }
    output_dirs = [str(tmp_path / name) for name in ("features", "model", "report")]
    for raw_dir in (data_dir, str(tmp_path / "absent")):
        assert_same_rows(
            training.run_training_job(spark, raw_dir, *output_dirs),
            [summary | model_metadata],
            1e-8,
        )
    report = training.BacktestReport(spark, output_dirs[2])
    assert report.predictions.read().count() == len(scored)
    [summary_path] = Path(report.summary.folders()[0]).glob("*.json")
    assert json.loads(summary_path.read_text()) == pytest.approx(summary)
