"""End-to-end CLI tests, from raw CSV input through model evaluation."""

import re

import numpy as np
import pandas as pd
import pytest

from courtcast.cli import main
from courtcast.models.bundles import load_model
from courtcast.sources.catalog import CORE_TABLES, Catalog


def test_end_to_end_from_raw_csv_to_predictions(spark, small_dir, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        main([*args, "--data", f"{tmp_path}/raw"])
        return capsys.readouterr().out

    Catalog(spark, small_dir).export_csv(
        [*CORE_TABLES, "holdout_games", "matchup_requests"], f"{tmp_path}/raw"
    )
    entrants = (
        Catalog(spark, small_dir)["tourney_entries"]
        .select("season", "team_id")
        .distinct()
    )
    extra_features = entrants.selectExpr("*", "team_id % 7 AS coach_years")
    extra_features.toPandas().to_csv(tmp_path / "raw/team_features.csv", index=False)
    out_args = ("--out", str(tmp_path))
    model_args = ("--model", f"{tmp_path}/model")
    assert "2017-2026" in run_cli("check")
    assert "training_matchups" in run_cli("build", *out_args)
    assert "brier_score" in run_cli(
        "train", *out_args, "--test-seasons", "2024", "2025"
    )
    assert "diff_coach_years" in load_model(spark, model_args[1]).features
    assert "round_order" in run_cli(
        "evaluate",
        *out_args,
        *model_args,
        "--results",
        f"{tmp_path}/raw/holdout_games.csv",
    )
    assert "400 rows" in run_cli(
        "answer",
        *out_args,
        *model_args,
        "--requests",
        f"{tmp_path}/raw/matchup_requests.csv",
    )
    assert "100 rows" in run_cli("report", "season_leaders", *out_args)

    game = spark.read.csv(
        f"{tmp_path}/report/holdout_predictions/current", header=True, inferSchema=True
    ).first()
    assert (
        f"{game.predicted_probability:.1%}"
        in run_cli(
            "predict", str(game.team_a_id), str(game.team_b_id), *model_args
        ).splitlines()[0]
    )
    with pytest.raises(SystemExit):
        run_cli("predict", f"{game.team_a_name}x", str(game.team_b_id), *model_args)
    assert re.search("No team matches .* Closest: ", capsys.readouterr().err)


def test_trains_on_external_matchups_csv(spark, tmp_path):
    win_pct_diffs = np.random.default_rng(0).normal(size=200)
    matchups = {
        "Season": [2024, 2025] * 100,
        "TeamAID": 1,
        "TeamAWin": (win_pct_diffs > 0) * 1,
        "Diff_WinPct": win_pct_diffs,
    }
    pd.DataFrame(matchups).to_csv(tmp_path / "own.csv", index=False)
    path_args = ["--data", f"{tmp_path}/absent", "--out", str(tmp_path)]
    main(
        [
            "train",
            *path_args,
            "--matchups",
            f"{tmp_path}/own.csv",
            "--test-seasons",
            "2025",
        ]
    )
    [term] = load_model(spark, f"{tmp_path}/model").terms
    assert term.feature == "diff_win_pct" and term.weight > 1
