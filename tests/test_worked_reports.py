"""Test reports on small synthetic inputs against hand-calculated results, focusing on ties and nulls."""

import pytest

from courtcast.models.bundles import BUNDLE_TABLE, model_to_row
from courtcast.models.scorers import Term, WinModel
from courtcast.plans import (
    checks,
    evaluation,
    game_reports,
    ranking_reports,
    season_reports,
    tournament_reports,
)
from tests.builders import (
    make_correction,
    make_entry,
    make_game,
    make_teams,
    write_tables,
)
from tests.compare import assert_same_rows


def ranks(*rows: tuple[str, int, int, int | None]) -> list[dict]:
    columns = ("system_name", "ranking_day_num", "team_id", "ordinal_rank")
    return [{"season": 2026, **dict(zip(columns, row))} for row in rows]


# Possessions in the default 72:61 game: the mean of the winner's 54 - 11 + 10 + 0.475 * 17 and the loser's equivalent.
PACE = 64.6
# A win rate difference of 1 gives odds of 3 to 1.
THREE_TO_ONE_ODDS_MODEL = WinModel(
    0.0, (Term("diff_win_pct", 0.0, 1.0, 1.0986122886681098),), 2025, 10
)

# Maps each query to its input tables and complete expected output.
CASES = {
    season_reports.season_leaders: (
        {
            "regular_games": [
                make_game(3, 9),
                make_game(3, 9),
                make_game(2, 9, w_score=None),
                make_game(1, None),
                make_game(8, 4),
            ],
            "tourney_entries": [make_entry(2, "W07")],
            "teams": [
                *make_teams((1, "A"), (2, None), (3, "C"), (4, "D"), (1, "Later")),
                {"line_no": 9, "team_id": 9},
            ],
        },
        [
            (2026, 1, 1, 3, "C", 2, 2, 1.0, 11.0, 0.0, None),
            (2026, 1, 2, 1, "A", 1, 1, 1.0, 11.0, None, None),
            (2026, 1, 3, 2, None, 1, 1, 1.0, None, 0.0, 7),
            (2026, 1, 4, 4, "D", 1, 0, 0.0, -11.0, 1.0, None),
        ],
    ),
    season_reports.pregame_form: (
        {
            "regular_games": [
                make_game(1, None, 3, w_score=None, w_fgm=None, w_fga=None),
                make_game(1, None, 5),
                make_game(None, 1, 5),
                make_game(1, None, 9),
            ]
        },
        [
            (2026, 1, 3, 0, 0, None, None, None, None),
            (2026, 1, 5, 1, 1, 1.0, None, None, 2),
            (2026, 1, 9, 3, 2, 2 / 3, 0.0, 48 / 110, 4),
        ],
    ),
    season_reports.rolling_form: (
        {
            "regular_games": [
                make_game(1, 2, 0),
                make_game(None, 1, 27, l_score=None),
                make_game(1, None, 28, w_score=None),
            ]
        },
        [
            (2026, 1, 0, 1, 1, 1.0, 11.0, 11, 1),
            (2026, 1, 27, 2, 1, 0.5, 11.0, 11, 1),
            (2026, 1, 28, 2, 1, 0.5, None, None, 0),
            (2026, 2, 0, 1, 0, 0.0, -11.0, -11, 1),
        ],
    ),
    season_reports.win_streaks: (
        {
            "regular_games": [
                make_game(1, 2, 1),
                make_game(1, 2, 2),
                make_game(1, None, 3),
                make_game(None, 1, 3),
                make_game(1, 2, 4),
            ]
        },
        [(2026, 1, 2, 1, 2, 1, 2), (2026, 2, 0, None, None, 3, -3)],
    ),
    season_reports.location_splits: (
        {
            "regular_games": [
                make_game(1, 2, w_loc="H"),
                make_game(1, None, w_loc="A", w_score=64),
                make_game(1, 2, w_loc="h"),
                make_game(2, 1, w_loc=None),
            ]
        },
        [
            (2026, 1, 1, 1, 1, 1, 0, 0, 2, 11.0, 3.0, 8.0),
            (2026, 2, 0, 0, 1, 0, 0, 0, 2, None, -11.0, None),
        ],
    ),
    season_reports.head_to_head_records: (
        {
            "regular_games": [
                make_game(2, 1, 99, 2024),
                make_game(3, 1, w_score=None),
                make_game(3, 3),
                make_game(1, None),
            ],
            "tourney_games": [make_game(2, 1, 140), make_game(1, 2, 140, w_score=62)],
        },
        [
            (1, 2, 3, 1, 2, -7.0, 2024, 2026, 140, 1),
            (1, 3, 1, 0, 0, None, 2026, 2026, 10, 3),
        ],
    ),
    season_reports.common_opponents: (
        {
            "regular_games": [
                make_game(1, 2),
                make_game(1, 5),
                make_game(1, 5),
                make_game(5, 2),
                make_game(2, 5),
                make_game(1, 6),
                make_game(3, None),
            ],
            "tourney_games": [make_game(2, 1), make_game(1, 2), make_game(3, 1)],
        },
        [(2026, 1, 2, 1, 2, 2, 2, 1, 0.5), (2026, 1, 3, 0, 0, 0, 0, 0, None)],
    ),
    season_reports.rating_percentage_index: (
        {
            "regular_games": [
                make_game(1, 2),
                make_game(2, 3),
                make_game(3, 4),
                make_game(7, 8),
            ]
        },
        [
            (2026, 1, 1.0, 1.0, 1.0, 1.0),
            (2026, 2, 0.5, 1.0, 0.5, 0.75),
            (2026, 3, 0.5, 0.0, 0.5, 0.25),
            (2026, 4, 0.0, 0.0, 0.0, 0.0),
            (2026, 7, 1.0, None, None, None),
            (2026, 8, 0.0, None, None, None),
        ],
    ),
    season_reports.possession_efficiency: (
        {
            "regular_games": [
                make_game(1, None),
                make_game(1, 3, l_dr=None),
                make_game(2, None, w_fga=0, w_or=0, l_dr=0),
            ]
        },
        [
            (
                2026,
                1,
                1,
                PACE,
                7200 / PACE,
                6100 / PACE,
                29.5 / 54,
                10 / PACE,
                11 / 31,
                17 / 54,
            ),
            (2026, 2, 1, 43.1, 7200 / 43.1, 6100 / 43.1, None, 10 / 43.1, None, None),
        ],
    ),
    season_reports.season_over_season_change: (
        {
            "regular_games": [
                make_game(1, None, season=2022, w_score=None),
                make_game(1, 3),
                make_game(2, 3),
            ]
        },
        [
            (2022, 1, 1.0, None, 0.0, None, None, None, None),
            (2026, 1, 1.0, 11.0, 0.5, 2022, 0.0, None, 0.5),
            (2026, 2, 1.0, 11.0, 0.5, None, None, None, None),
            (2026, 3, 0.0, -11.0, 0.0, None, None, None, None),
        ],
    ),
    ranking_reports.consensus_rankings: (
        {
            "rankings": ranks(
                ("a", 100, 1, 1),
                ("a", 133, 1, 9),
                ("a", 133, 1, 4),
                ("a", 134, 1, 2),
                ("A", 50, 1, 7),
                ("A", 60, 1, None),
                ("a", 134, 2, 1),
            )
        },
        [(2026, 1, 2, 5.5, 5.5, 4, 7, 1.5)],
    ),
    ranking_reports.ranks_at_game_time: (
        {
            "regular_games": [
                make_game(1, 2, 5),
                make_game(1, 2, 10),
                make_game(1, 2, 10),
                make_game(1, 2, 11),
                make_game(1, None, 11),
            ],
            "rankings": ranks(
                ("a", 1, 1, 2),
                ("b", 5, 1, 4),
                ("a", 5, 2, 3),
                ("a", 10, 1, 8),
                ("a", 10, 2, None),
            ),
        },
        [
            (2026, 5, 1, 2, 1, 2.0, 0, None, None),
            (2026, 10, 1, 2, 2, 3.0, 1, 3.0, False),
            (2026, 11, 1, 2, 2, 6.0, 1, 3.0, True),
        ],
    ),
    ranking_reports.ranking_system_accuracy: (
        {
            "tourney_games": [make_game(1, 2, 140)],
            "rankings": ranks(
                *((system, 1, 2, 5) for system in "abcd"),
                ("a", 1, 1, 1),
                ("b", 1, 1, 9),
                ("b", 139, 1, 4),
                ("c", 1, 1, 5),
                ("c", 140, 1, 1),
                ("d", 140, 1, 1),
            ),
        },
        [
            (2026, "a", 1, 1, 0, 1.0, 1),
            (2026, "b", 1, 1, 0, 1.0, 1),
            (2026, "c", 1, 0, 1, 0.5, 3),
        ],
    ),
    ranking_reports.ranking_system_agreement: (
        {
            "rankings": ranks(
                ("a", 9, 1, 1),
                ("a", 9, 2, 4),
                ("Z", 9, 1, 3),
                ("Z", 9, 2, 1),
                ("c", 9, 1, 2),
                ("c", 9, 2, 2),
            )
        },
        [
            (2026, "Z", "a", 2, 2.5, -1.0),
            (2026, "Z", "c", 2, 1.0, None),
            (2026, "a", "c", 2, 1.5, None),
        ],
    ),
    ranking_reports.ranking_movers: (
        {
            "rankings": ranks(
                *(("a", 1, team_id, 9) for team_id in (1, 2, 3, 4)),
                ("a", 2, 1, None),
                ("a", 3, 1, 4),
                ("a", 2, 3, 4),
                ("a", 2, 2, 6),
                ("a", 2, 2, 4),
                ("a", 2, 4, 9),
            )
        },
        [
            (2026, "a", 1, 2, 1, 2, 9, 4, 5),
            (2026, "a", 2, 3, 1, 2, 9, 4, 5),
            (2026, "a", 3, 1, 1, 3, 9, 4, 5),
        ],
    ),
    game_reports.monthly_scoring_trends: (
        {
            "regular_games": [
                make_game(1, 2, 0, w_loc="H", num_ot=2),
                make_game(1, 2, 1, w_loc="A", w_score=63),
                make_game(1, 2, 2, w_score=None, num_ot=None),
                make_game(1, 2, 367, w_loc="H"),
            ],
            "seasons": [{"season": 2026, "day_zero": "11/29/2025"}],
        },
        [
            ("2026", "2025-11", 2, 128.5, 6.5, 0.5, 0.5),
            ("2026", "2025-12", 1, None, None, None, None),
            ("2026", "unknown", 1, 133.0, 11.0, 0.0, 1.0),
            ("2026", "all", 4, 130.0, 11.0, 1 / 3, 2 / 3),
            ("all", "all", 4, 130.0, 11.0, 1 / 3, 2 / 3),
        ],
    ),
    tournament_reports.seed_pairing_history: (
        {
            "tourney_games": [
                make_game(1, 2),
                make_game(2, 1, w_score=62),
                make_game(1, 3, w_score=None),
                make_game(2, 4),
                make_game(5, 1),
            ],
            "tourney_entries": [
                make_entry(1, "W01"),
                make_entry(2, "X16a"),
                make_entry(3, " x5"),
                make_entry(4, "X16b"),
                *[make_entry(5, "Y02")] * 2,
            ],
        },
        [(1, 5, 1, 0, 0.0, None, None), (1, 16, 2, 1, 0.5, 5.0, 2026)],
    ),
    tournament_reports.tournament_overachievers: (
        {
            "tourney_games": [
                make_game(1, 3, season=2024),
                make_game(1, 3, season=2024),
                make_game(1, 9, season=2025),
            ],
            "tourney_entries": [
                *(make_entry(1, "W01", season) for season in (2024, 2025, 2026)),
                make_entry(2, "X01", 2024),
                make_entry(3, "W16", 2024),
            ],
        },
        [
            (1, 2, 1, 2, 4 / 3, 1.5, 2025),
            (2, 1, 1, 0, 2 / 3, 0.0, 2024),
            (3, 1, 16, 0, 0.0, None, 2024),
        ],
    ),
    checks.check_box_scores: (
        {
            "regular_games": [
                make_game(1, 2),
                make_game(None, None, w_score=None),
                make_game(1, 1, w_loc="h", w_fgm=None, num_ot=-1),
            ],
            "tourney_games": [make_game(1, 2, w_score=61, w_fta=1, l_fta=1)],
        },
        [
            *(
                ("regular_games", 2026, rule, 1, 3)
                for rule in (
                    "null_team",
                    "null_score",
                    "same_team",
                    "bad_location",
                    "null_stat",
                    "negative",
                )
            ),
            *(
                ("tourney_games", 2026, rule, 1, 1)
                for rule in ("not_winning", "made_over_attempted", "points_mismatch")
            ),
        ],
    ),
    checks.find_repeated_games: (
        {
            "regular_games": [
                *[make_game(1, 2, 1, w_ast=None)] * 2,
                *[make_game(1, None, 1)] * 2,
                make_game(1, 2, 2),
                make_game(2, 1, 2),
                make_game(3, 3, 3),
                make_game(3, 3, 3, l_score=None),
                make_game(1, 2, 4),
            ]
        },
        [
            (2026, 1, 1, 2, 2, 1, False, False),
            (2026, 2, 1, 2, 2, 2, True, False),
            (2026, 3, 3, 3, 2, 2, False, True),
        ],
    ),
    checks.check_tournament_runs: (
        {
            "tourney_games": [
                make_game(1, 2, 136),
                make_game(1, 2, 136),
                make_game(1, 2, 138),
                make_game(3, 4, 136),
                make_game(3, 5, 136),
            ],
            "tourney_entries": [make_entry(team_id, None) for team_id in (1, 2, 4, 5)],
        },
        [
            (2026, 2, 2, 2, 136, 138, ["lost_twice", "played_after_loss"]),
            (2026, 3, 2, 0, None, 136, ["not_entered", "twice_in_a_day"]),
        ],
    ),
    evaluation.correction_impact: (
        {
            "regular_games": [make_game(1, 2), make_game(3, 4), make_game(5, 6)],
            "game_corrections": [
                make_correction(1, 0, "put", make_game(2, 1)),
                make_correction(2, 0, "void", make_game(5, 6)),
            ],
            "holdout_games": [
                make_game(n, n + 1, line_no=n, league_id=1, round_name="Final")
                for n in (1, 3, 5)
            ],
            "teams": make_teams(*((team_id, "Any") for team_id in range(1, 7))),
            "tourney_entries": [],
            "model_bundles": [
                dict(
                    zip(
                        BUNDLE_TABLE.types,
                        model_to_row(THREE_TO_ONE_ODDS_MODEL, "baseline"),
                    )
                )
            ],
        },
        [(1, 1, 2, 1, 0.75, 1, 0.25, 2, True), (5, 5, 6, 5, 0.75, 5, None, None, True)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("worked")
    return side_by_side(
        test_report_gives_the_rows_worked_out_by_hand,
        lambda query: query(
            spark, write_tables(spark, base_dir / query.__name__, **CASES[query][0])
        ).toArrow(),
    )


@pytest.mark.parametrize("query", CASES)
def test_report_gives_the_rows_worked_out_by_hand(results, query):
    result = results[query,].result()
    assert_same_rows(
        result.to_pylist(),
        [dict(zip(result.column_names, row, strict=True)) for row in CASES[query][1]],
    )
