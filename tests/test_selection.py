import pytest

from courtcast.models.selection import PRE_SEEDING_FEATURES
from courtcast.plans.experiments import project_tournament_field
from tests.brute_force import fit_reference_model
from tests.builders import (
    make_entry,
    make_game,
    make_teams,
    to_sorted_tuples,
    write_tables,
)
from tests.compare import assert_same_rows


def test_entry_probabilities_match_reference_model(
    spark, data_dir, frame, team_season_frame
):
    leagues = frame(
        "SELECT team_id, first(league_id ORDER BY line_no) AS league_id FROM teams GROUP BY ALL"
    )
    entries = frame(
        "SELECT DISTINCT season, team_id, 1 AS team_a_win FROM tourney_entries WHERE season < 2026"
    )
    features = team_season_frame.merge(leagues).dropna(
        subset=[*PRE_SEEDING_FEATURES, "league_id"]
    )
    training_data = (
        features[features.season.isin(entries.season)]
        .merge(entries, "left")
        .fillna({"team_a_win": 0})
    )
    expected = features[features.season == 2026].assign(
        entry_probability=fit_reference_model(
            training_data, PRE_SEEDING_FEATURES
        ).predict
    )
    expected = expected.sort_values(
        ["entry_probability", "team_id"], ascending=[False, True]
    ).astype({"league_id": int})
    expected["place"] = expected.groupby("league_id").cumcount() + 1
    result = project_tournament_field(spark, data_dir)
    assert_same_rows(result, expected[result.columns].to_dict("records"), 1e-6)


def test_ties_break_by_team_id_and_training_excludes_target_season(spark, tmp_path):
    tables = {
        "teams": make_teams(*((team_id, None) for team_id in range(1, 5))),
        "regular_games": [
            make_game(*pair, season=season)
            for season in (2025, 2026)
            for pair in ((4, 1), (3, 2), (8, 9))
        ],
    }
    entries = [
        make_entry(1, "W01"),
        make_entry(3, None, 2025),
        make_entry(4, "W01", 2025),
        make_entry(4, "W02", 2025),
    ]
    result = project_tournament_field(
        spark, write_tables(spark, tmp_path / "past", tourney_entries=entries, **tables)
    )
    assert to_sorted_tuples(result, "place", "team_id") == [
        (1, 3),
        (2, 4),
        (3, 1),
        (4, 2),
    ]
    with pytest.raises(ValueError, match="no earlier tournament"):
        project_tournament_field(
            spark,
            write_tables(
                spark, tmp_path / "none", tourney_entries=entries[:1], **tables
            ),
        )
