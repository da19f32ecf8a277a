"""Tests for scoring matchup requests and explaining rejected requests."""

import math

import numpy as np
import pytest

from courtcast.models.scorers import CustomScorer, Term, WinModel
from courtcast.operators.prediction import predict_requests, explain_rejections
from courtcast.plans import prediction
from courtcast.sources.local import create_local_dataframe
from tests.builders import (
    RECORD_MODEL,
    build_matchup_request,
    table,
    make_teams,
    to_sorted_tuples,
)
from tests.compare import assert_matches_sql

INVALID_REQUESTS = [
    build_matchup_request(1, "Aldr", "nobody"),
    build_matchup_request(2, "1", None),
    build_matchup_request(3, "1", "99"),
    build_matchup_request(4, "alder", "001"),
    build_matchup_request(5, "Birch", "Alder", 1999),
    build_matchup_request(6, "Cedar", "Alder"),
]


@pytest.fixture(scope="module")
def lookups(spark):
    teams = table(
        spark,
        "teams",
        make_teams((1, "Alder"), (2, "Birch"), (3, "Cedar"), (4, "Elder")),
    )
    rows = [(2026, 1, 0.8, 1), (2026, 2, 0.6, 8), (2026, 3, 0.5, None)]
    return teams.select("team_id", "team_name"), create_local_dataframe(
        spark, rows, "season int, team_id bigint, win_pct double, seed_number int"
    )


@pytest.fixture(scope="module")
def both_ways(spark):
    return table(
        spark,
        "matchup_requests",
        [
            build_matchup_request(1, "alder", "2"),
            build_matchup_request(1, "alder", "2"),
            build_matchup_request(2, "BIRCH", "Alder"),
        ],
    )


def test_swapping_teams_swaps_probabilities(both_ways, lookups):
    p = 1 / (1 + math.exp(-(0.2 + 1.5 * (0.2 - 0.1) / 0.5 - 0.4 * -7 / 4)))
    predictions = predict_requests(both_ways, *lookups, RECORD_MODEL)
    assert to_sorted_tuples(
        predictions,
        "request_id",
        "team_a_probability",
        "team_b_probability",
        "predicted_winner",
    ) == [
        pytest.approx((1, p, 1 - p, "Alder")),
        pytest.approx((2, 1 - p, p, "Alder")),
    ]


def test_tied_probability_predicts_team_a(both_ways, lookups):
    zero_weight_model = WinModel(0.0, (Term("diff_win_pct", 0.0, 1.0, 0.0),))
    assert to_sorted_tuples(
        predict_requests(both_ways, *lookups, zero_weight_model),
        "request_id",
        "predicted_winner",
    ) == [(1, "Alder"), (2, "Birch")]


def test_invalid_requests_get_status_and_message(spark, lookups):
    requests = table(spark, "matchup_requests", INVALID_REQUESTS)
    assert set(
        to_sorted_tuples(
            predict_requests(requests, *lookups, RECORD_MODEL),
            "team_b_probability",
            "predicted_winner",
        )
    ) == {(None, None)}
    assert to_sorted_tuples(
        explain_rejections(requests, *lookups, RECORD_MODEL),
        "request_id",
        "status",
        "message",
    ) == [
        (1, "unknown_team_a", 'No team matches "Aldr". Closest: Alder; Elder.'),
        (2, "unknown_team_b", "A team is not given."),
        (3, "unknown_team_b", 'No team matches "99".'),
        (4, "same_team", "Both sides are the same team."),
        (5, "no_season", "No games in 1999 for team 1 or 2."),
        (6, "missing_feature", "The model needs seed_number."),
    ]


def test_missing_feature_column_raises(both_ways, lookups):
    with pytest.raises(ValueError, match="lacks required columns: pace"):
        predict_requests(
            both_ways, *lookups, WinModel(0.0, (Term("diff_pace", 0.0, 1.0, 1.0),))
        )


def test_custom_model_receives_only_declared_features_in_order_without_nulls(
    spark, both_ways, lookups
):
    class InputValidatingModel:
        def predict_proba(self, features):
            if list(features) != [
                "diff_win_pct",
                "diff_seed_number",
            ] or features.isna().any(axis=None):
                raise TypeError(features)
            return np.where(features[["diff_win_pct"]] > 0, [0.1, 0.9], [0.6, 0.4])

    requests = both_ways.union(table(spark, "matchup_requests", INVALID_REQUESTS[2:]))
    predictions = predict_requests(
        requests,
        *lookups,
        CustomScorer(InputValidatingModel(), ["diff_win_pct", "diff_seed_number"]),
    )
    assert dict(
        to_sorted_tuples(predictions, "request_id", "team_a_probability")
    ) == pytest.approx({1: 0.9, 2: 0.1} | dict.fromkeys([3, 4, 5, 6]))


def test_explanations_match_rejected_requests(spark, data_dir):
    explanations = prediction.explain_refused_requests(spark, data_dir).selectExpr(
        "request_id",
        "status",
        "size(absent_team_ids) > 0 AS absent",
        "size(missing_features) > 0 AS missing",
        "message > '' AS told",
    )
    sql = f"""
        SELECT request_id, status, status = 'no_season' AS absent, status = 'missing_feature' AS missing, true AS told
        FROM ({prediction.PREDICTIONS_SQL}) WHERE status != 'ok'
    """
    assert_matches_sql(explanations, sql, data_dir)
