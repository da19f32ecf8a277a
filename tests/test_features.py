"""Test team-season features and training matchups on seasons small enough to verify by hand."""

from pathlib import Path

import pandas as pd
import pytest

from courtcast.operators import matchups
from courtcast.operators.team_games import build_team_games
from courtcast.operators.team_seasons import (
    FEATURES,
    team_season_features,
    get_team_seeds,
)
from courtcast.plans import features
from tests.builders import (
    make_entry,
    make_game,
    table,
    make_teams,
    to_sorted_tuples,
    write_tables,
)
from tests.failures import failing_write

# Team 1 beats team 2 twice and loses to team 3. Teams 2 and 3 beat each other once.
GAMES = [
    make_game(1, 2),
    make_game(1, 2, w_score=90),
    make_game(3, 1),
    make_game(3, 2),
    make_game(2, 3),
]
ENTRIES = [make_entry(1, "W01"), make_entry(2, "X16a")]
TEAMS = make_teams((1, "Alder"), (2, "Birch"), (3, "Cedar"), (1, "Later Name"))


@pytest.fixture(scope="module")
def team_seasons(spark):
    return team_season_features(
        table(spark, "regular_games", GAMES), table(spark, "tourney_entries", ENTRIES)
    ).checkpoint()


def test_computes_all_team_season_features(team_seasons):
    assert team_seasons.where("team_id = 1").first().asDict() == pytest.approx(
        {
            "season": 2026,
            "team_id": 1,
            "games": 3,
            "wins": 2,
            "win_pct": 2 / 3,
            "avg_points": (72 + 90 + 61) / 3,
            "avg_points_allowed": (61 + 61 + 72) / 3,
            "avg_point_margin": 29 / 3,
            "avg_offensive_rebounds": 31 / 3,
            "avg_defensive_rebounds": 68 / 3,
            "avg_total_rebounds": 33,
            "avg_assists": 44 / 3,
            "avg_turnovers": 34 / 3,
            "avg_steals": 17 / 3,
            "avg_blocks": 10 / 3,
            "avg_fouls": 16,
            "total_field_goals_made": 74,
            "total_field_goals_attempted": 164,
            "total_three_pointers_made": 20,
            "total_three_pointers_attempted": 58,
            "total_free_throws_made": 37,
            "total_free_throws_attempted": 49,
            "field_goal_pct": 74 / 164,
            "three_point_pct": 20 / 58,
            "free_throw_pct": 37 / 49,
            "strength_of_schedule": (1 / 4 + 1 / 4 + 2 / 3) / 3,
            "seed_code": "W01",
            "seed_number": 1,
        }
    )
    assert (
        matchups.team_features(team_seasons) == list(FEATURES) and len(FEATURES) == 25
    )


def test_handles_null_stats_and_missing_teams(spark):
    games = table(
        spark,
        "regular_games",
        [make_game(1, None, w_score=None, w_fgm=None, w_fga=None, w_fta=0)],
    )
    [row] = team_season_features(
        games, table(spark, "tourney_entries", [make_entry(9, "W01")])
    ).collect()
    assert (row.team_id, row.total_field_goals_made, row.avg_points_allowed) == (
        1,
        0,
        61,
    )
    assert {
        row[name]
        for name in (
            "avg_point_margin",
            "field_goal_pct",
            "free_throw_pct",
            "strength_of_schedule",
        )
    } == {None}


def test_derives_loser_venue_from_winner_location(spark):
    games = table(
        spark,
        "regular_games",
        [
            make_game(1, 2, day, w_loc=location)
            for day, location in enumerate(["H", "A", "N", "h", None])
        ],
    )
    assert to_sorted_tuples(
        build_team_games(games).where("won = 0"), "day_num", "venue"
    ) == list(enumerate(["A", "H", "N", None, None]))


def test_parses_seed_numbers(spark):
    codes = ["X16a", " x5", "W", None, "1b22", "9" * 12]
    entries = table(
        spark,
        "tourney_entries",
        [make_entry(i, code) for i, code in enumerate(codes)]
        + [make_entry(9, "W01")] * 2,
    )
    assert to_sorted_tuples(get_team_seeds(entries), "team_id", "seed_number") == list(
        enumerate([16, 5, None, None, 1, None])
    )


def test_matchup_diffs_are_lower_id_team_minus_higher_id_team(spark, team_seasons):
    games = table(
        spark,
        "tourney_games",
        [make_game(2, 1, 136), make_game(1, 2, 137), make_game(1, 3, 138)],
    )
    result = matchups.build_training_matchups(
        games,
        team_seasons.selectExpr("*", "10 * team_id AS `odd name`"),
        table(spark, "teams", TEAMS),
    )
    assert to_sorted_tuples(
        result,
        "day_num",
        "team_a_name",
        "team_b_id",
        "team_a_win",
        "diff_seed_number",
        "diff_odd name",
    ) == [
        (136, "Alder", 2, 0, -15, -10),
        (137, "Alder", 2, 1, -15, -10),
    ]


def test_unusable_games_report_rejection_reasons(spark, team_seasons):
    games = table(
        spark,
        "tourney_games",
        [
            make_game(1, None, 1),
            make_game(1, 9, 2),
            make_game(3, 2, 3),
            make_game(1, 1, 4),
        ],
    )
    matchup_features = matchups.compute_matchup_features(
        games, team_seasons.selectExpr("*", "if(team_id = 2, double('nan'), 1) AS pace")
    )
    assert to_sorted_tuples(
        matchups.unusable_games(matchup_features),
        "day_num",
        "reason",
        "missing_features",
    ) == [
        (1, "null_team", []),
        (2, "no_season", []),
        (3, "missing_feature", ["pace", "seed_number"]),
    ]


def test_rejects_invalid_feature_tables(spark, team_seasons):
    games = table(
        spark, "tourney_games", [make_game(1, 3, day) for day in range(130, 140)]
    )
    teams = table(spark, "teams", TEAMS)
    with pytest.raises(ValueError, match="more than one feature row"):
        matchups.build_training_matchups(games, team_seasons.union(team_seasons), teams)
    with pytest.raises(ValueError, match="no numeric feature"):
        matchups.build_training_matchups(
            games, team_seasons.select("season", "team_id", "seed_code"), teams
        )
    with pytest.raises(ValueError, match="lack features") as exc_info:
        matchups.build_training_matchups(games, team_seasons, teams, strict=True)
    assert str(exc_info.value).count("seed_number") == 5
    with pytest.raises(ValueError, match="lacks required columns: l_fga, w_loc"):
        team_season_features(
            games.drop("w_loc", "l_fga"), table(spark, "tourney_entries", [])
        )


@pytest.fixture
def raw_tables() -> dict:
    return {
        "teams": TEAMS,
        "regular_games": GAMES,
        "tourney_entries": ENTRIES,
        "tourney_games": [make_game(2, 1, 136)],
    }


@pytest.mark.parametrize(
    ("flaw", "complaint", "findings"),
    [
        ({"teams": TEAMS[:2]}, "unlisted teams", "unknown_team_ids"),
        (
            {"tourney_entries": ENTRIES * 2},
            "entered more than once",
            "repeated_entries",
        ),
        ({"tourney_games": [make_game(1, 3)]}, "lack features", "unusable_games"),
    ],
)
def test_feature_job_reports_data_quality_issues_or_raises_in_strict_mode(
    spark, tmp_path, raw_tables, flaw, complaint, findings
):
    raw_dir = write_tables(spark, tmp_path / "raw", **raw_tables | flaw)
    with pytest.raises(ValueError, match=complaint):
        features.run_feature_job(spark, raw_dir, f"{tmp_path}/strict", strict=True)
    assert not features.FeatureStore(spark, f"{tmp_path}/strict").matchups.exists()
    assert (
        getattr(
            features.run_feature_job(spark, raw_dir, f"{tmp_path}/lenient"), findings
        )
        .read()
        .count()
        > 0
    )


@pytest.mark.parametrize(
    "output",
    [
        "training_matchups",
        "team_season_features",
        "tourney_games",
        "repeated_entries",
        "unknown_team_ids",
    ],
)
def test_features_are_rebuilt_after_partial_write(spark, tmp_path, raw_tables, output):
    raw_dir = write_tables(spark, tmp_path / "raw", **raw_tables)
    feature_dir = f"{tmp_path}/features"
    with failing_write(output):
        features.load_or_build(spark, raw_dir, feature_dir)
    built, first_origin = features.load_or_build(spark, raw_dir, feature_dir)
    stored, second_origin = features.load_or_build(
        spark, f"{tmp_path}/absent", feature_dir
    )
    assert (first_origin, second_origin) == ("built", "stored")
    assert not any(file.endswith(".csv") for file in built.inputFiles())
    assert features.FeatureStore(spark, feature_dir).team_seasons.read().count() == 3
    assert stored.dtypes == built.dtypes and to_sorted_tuples(
        stored, "team_a_id", "team_a_win"
    ) == [(1, 0)]


def test_features_are_written_as_sorted_csv_and_overwritten_on_rerun(
    spark, small_dir, tmp_path, raw_tables
):
    store = features.run_feature_job(spark, small_dir, str(tmp_path))
    for stored_table, sort_columns in (
        (store.team_seasons, ["season", "team_id"]),
        (store.matchups, features.MATCHUP_ORDER),
    ):
        written = pd.concat(
            map(pd.read_csv, sorted(Path(stored_table.folders()[0]).glob("*.csv")))
        )
        assert (
            len(written) > 50
            and written.set_index(sort_columns).index.is_monotonic_increasing
        )
    assert (
        features.run_team_season_job(
            spark, write_tables(spark, tmp_path / "raw", **raw_tables), str(tmp_path)
        ).count()
        == 3
    )
