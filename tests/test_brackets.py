"""Test bracket odds and picks against a recursive reference solver and exhaustive enumeration."""

import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from courtcast.operators import brackets
from courtcast.plans import tournament_reports
from courtcast.sources.local import create_local_dataframe
from tests.builders import RECORD_MODEL, to_sorted_tuples

SEED_ORDER = [1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15]
BRACKET_SLOTS = [
    f"{region}{seed:02d}{suffix}"
    for region, seed, suffix in product("WXYZ", SEED_ORDER, "ab")
]
POINTS_BY_ROUND = {1: 0, 2: 1, 3: 2, 4: 4, 5: 8, 6: 16, 7: 32}


def assign_bracket_slots(seed_codes: dict[int, str | None]) -> list[int | None]:
    """Return the team ID for each of the 128 bracket slots, with None for empty slots."""
    team_by_slot = {
        re.sub(r"(?<=\d)\Z", "a", code or ""): team
        for team, code in sorted(seed_codes.items(), reverse=True)
    }
    return [team_by_slot.get(slot) for slot in BRACKET_SLOTS]


def build_win_probabilities(matchups) -> dict:
    return {
        key: value
        for a, b, p in matchups
        for key, value in (((a, b), p), ((b, a), 1 - p))
    }


def enumerate_outcomes(slots: list, win_probs: dict, round_no: int = 7) -> list[tuple]:
    """Return every outcome of a sub-bracket as its winner, its probability and its (team, round) advancements."""
    if round_no == 0 or not any(slots):
        return [(slots[0], 1.0, ())]
    halves = (
        enumerate_outcomes(half, win_probs, round_no - 1)
        for half in (slots[: len(slots) // 2], slots[len(slots) // 2 :])
    )
    return [
        (
            winner,
            p * q * win_probs.get((winner, loser), 1),
            (*top, *bottom, (winner, round_no)),
        )
        for (a, p, top), (b, q, bottom) in product(*halves)
        for winner, loser in ((a, b), (b, a))
        if winner
    ]


def test_small_brackets_match_exhaustive_enumeration(spark):
    seed_codes = [
        "W01",
        "W16a",
        "W16b",
        "W08",
        "W08a",
        "W02",
        "X01",
        "Z15b",
        "Y03",
        " w5",
        "W17",
        "W01\n",
        None,
    ]
    rng = np.random.default_rng(0)
    leagues = {
        league: dict(
            zip(
                (100 * league + rng.permutation(len(seed_codes))).tolist(),
                seed_codes[:size],
            )
        )
        for league, size in enumerate([1, 3, 13, 13, 13], 1)
    }
    rows = [
        (league, *entrant, rng.random(2))
        for league, teams in leagues.items()
        for entrant in teams.items()
    ]
    entrants = create_local_dataframe(
        spark,
        rows,
        "league_id bigint, team_id bigint, seed_code string, profile array<double>",
    )
    win_probs = build_win_probabilities(
        to_sorted_tuples(
            brackets.predict_possible_games(entrants, RECORD_MODEL).drop("league_id")
        )
    )
    odds = brackets.compute_advancement_probabilities(entrants, RECORD_MODEL).collect()
    picks = brackets.optimize_picks(entrants, RECORD_MODEL).collect()

    for league, teams in leagues.items():
        outcomes, advance_probs = enumerate_outcomes(
            assign_bracket_slots(teams), win_probs
        ), defaultdict(float)
        for _, probability, advancements in outcomes:
            for key in advancements:
                advance_probs[key] += probability
        assert {
            (r.team_id, r.round_no): r.probability
            for r in odds
            if r.league_id == league
        } == pytest.approx(dict(advance_probs))
        scores = {
            frozenset(advancements): sum(
                advance_probs[key] * POINTS_BY_ROUND[key[1]] for key in advancements
            )
            for _, _, advancements in outcomes
        }
        league_picks = [pick for pick in picks if pick.league_id == league]
        picked_outcome = frozenset(
            (pick.team_id, pick.round_no) for pick in league_picks
        )
        assert [scores[picked_outcome], league_picks[0].league_points] == pytest.approx(
            [max(scores.values())] * 2
        )
        assert all(
            pick.block_no
            == (assign_bracket_slots(teams).index(pick.team_id) >> pick.round_no) + 1
            for pick in league_picks
        )


def solve_bracket(
    slots: list, win_probs: dict, advance_probs: dict, round_no: int = 7
) -> dict:
    """Return each team's probability of winning the sub-bracket and the best expected score if it is picked.

    Populates `advance_probs` in place, keyed by (team, round).
    """
    if round_no == 0:
        return {slots[0]: (1.0, 0.0)} if slots[0] else {}
    halves = [
        solve_bracket(half, win_probs, advance_probs, round_no - 1)
        for half in (slots[: len(slots) // 2], slots[len(slots) // 2 :])
    ]
    results = {}
    for team_half, opponent_half in (halves, halves[::-1]):
        for team, (reach_prob, score) in team_half.items():
            advance_probs[team, round_no] = reach_prob * (
                sum(
                    win_probs[team, opponent] * p
                    for opponent, (p, _) in opponent_half.items()
                )
                if opponent_half
                else 1
            )
            best_opponent_score = max(
                (points for _, points in opponent_half.values()), default=0
            )
            results[team] = (
                advance_probs[team, round_no],
                score
                + best_opponent_score
                + POINTS_BY_ROUND[round_no] * advance_probs[team, round_no],
            )
    return results


def test_full_brackets_match_recursive_solver(spark, data_dir, frame):
    win_probs = build_win_probabilities(
        frame(tournament_reports.POSSIBLE_GAMES_SQL).iloc[:, 1:].itertuples(index=False)
    )
    entries = frame("SELECT * FROM tourney_entries WHERE season = 2026")
    advance_probs, best_scores = {}, {}
    for league, league_entries in entries[
        entries["team_id"].isin({team for team, _ in win_probs})
    ].groupby("league_id"):
        results = solve_bracket(
            assign_bracket_slots(
                dict(zip(league_entries["team_id"], league_entries["seed_code"]))
            ),
            win_probs,
            advance_probs,
        )
        best_scores[league] = max(score for _, score in results.values())
    odds = tournament_reports.bracket_advancement_odds(spark, data_dir).collect()
    assert len(odds) == len(advance_probs) and {
        (r.team_id, r.round_no): r.probability for r in odds
    } == pytest.approx(advance_probs)
    picks = tournament_reports.best_bracket_picks(spark, data_dir).collect()
    assert {pick.league_id: pick.league_points for pick in picks} == pytest.approx(
        best_scores
    )
    assert [p.expected_points for p in picks] == pytest.approx(
        [
            advance_probs[p.team_id, p.round_no] * POINTS_BY_ROUND[p.round_no]
            for p in picks
        ]
    )
