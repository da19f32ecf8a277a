"""Test jobs that accept a user-supplied feature table, training file or raw export."""

import numpy as np
import pytest

from courtcast.models.bundles import load_model, save_model
from courtcast.operators.column_profile import profile_integer_columns
from courtcast.plans import own_features
from courtcast.plans.ranking_reports import CONSENSUS_SQL
from courtcast.plans.training import train_on_file
from courtcast.sources.local import create_local_dataframe
from tests.brute_force import fit_reference_model
from tests.builders import (
    RECORD_MODEL,
    make_game,
    build_matchup_request,
    table,
    make_teams,
    to_sorted_tuples,
)


def test_added_rank_feature_is_used_in_training_and_prediction(
    spark, data_dir, frame, matchup_frame, team_season_frame
):
    teams = team_season_frame.merge(frame(CONSENSUS_SQL), "left").set_index(
        ["season", "team_id"]
    )

    def compute_feature_diff(feature, seasons, lower_ids, higher_ids):
        values = teams[feature].astype(float)
        return np.subtract(
            *(
                values.reindex(list(zip(seasons, ids))).to_numpy()
                for ids in (lower_ids, higher_ids)
            )
        )

    games = matchup_frame.copy()
    games["diff_mean_rank"] = compute_feature_diff(
        "mean_rank", games.season, games.team_a_id, games.team_b_id
    )
    model = fit_reference_model(games.dropna(subset="diff_mean_rank"))
    predictions = own_features.predict_with_added_feature(spark, data_dir)
    predictions = predictions.where("status IN ('ok', 'missing_feature')").toPandas()
    sorted_ids = np.sort(predictions[["team_a_id", "team_b_id"]].to_numpy()).T
    for name in model.features:
        predictions[name] = compute_feature_diff(
            name.removeprefix("diff_"), predictions.season, *sorted_ids
        )
    expected = np.where(
        predictions.team_a_id == sorted_ids[0],
        model.predict(predictions),
        1 - model.predict(predictions),
    )
    assert len(model.features) == 26 and set(predictions.status) == {
        "ok",
        "missing_feature",
    }
    assert list(predictions.status == "ok") == list(np.isfinite(expected))
    np.testing.assert_allclose(predictions.team_a_probability, expected, atol=1e-6)


def test_stored_model_predicts_or_reports_missing_features(spark, tmp_path):
    requests = table(
        spark,
        "matchup_requests",
        [build_matchup_request(1, "ash", "2"), build_matchup_request(2, "Ash", "Elm")],
    )
    predict_args = (
        requests,
        table(spark, "teams", make_teams((1, "Ash"), (2, "Oak"))),
        str(tmp_path),
    )
    with pytest.raises(FileNotFoundError):
        own_features.predict_from_stored_model(*predict_args)
    pace_features = create_local_dataframe(
        spark,
        [(2026, 1, 70), (2026, 2, 60), (2026, 3, 80)],
        "season int, team_id bigint, pace int",
    )
    own_features.train_with_features(
        pace_features,
        table(spark, "tourney_games", [make_game(1, 2), make_game(3, 1)]),
        str(tmp_path),
    )
    predictions = own_features.predict_from_stored_model(*predict_args)
    assert to_sorted_tuples(predictions, "status", "predicted_winner") == [
        ("ok", "Ash"),
        ("unknown_team_b", None),
    ]
    save_model(spark, RECORD_MODEL, f"{tmp_path}/model")
    assert to_sorted_tuples(
        own_features.predict_from_stored_model(*predict_args), "status"
    ) == [("missing_feature",), ("unknown_team_b",)]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("season,diff_pace\n2020,1\n", "team_a_win"),
        ("season,team_a_win\n2020,1\n", "no diff_ column"),
        ("season,team_a_win,diff_pace\n", "empty"),
        ("season,team_a_win,diff_pace\n2020,1,\n2020,0,1\n", "missing values"),
        ("season,team_a_win,diff_pace\n2020,1,2\n2021,1,1\n", "both labels"),
    ],
)
def test_invalid_training_file_raises_without_writing_output(
    spark, tmp_path, text, complaint
):
    (tmp_path / "own.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        train_on_file(spark, f"{tmp_path}/own.csv", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_profile_preserves_int64_precision_and_includes_empty_columns(spark):
    int64_max = 2**63 - 1
    ids = [
        int64_max,
        int64_max,
        int64_max - 1,
        -int64_max,
        -int64_max,
        6 - int64_max,
        None,
    ]
    df = create_local_dataframe(
        spark, [(value, None, "x") for value in ids], "id bigint, gap int, name string"
    )
    assert to_sorted_tuples(
        profile_integer_columns({"full": df, "none": df.select("id").limit(0)})
    ) == [
        ("full", "gap", 7, 7, 0, None, None, None),
        ("full", "id", 7, 1, 4, -int64_max, int64_max, 5 / 6),
        ("none", "id", 0, 0, 0, None, None, None),
    ]
