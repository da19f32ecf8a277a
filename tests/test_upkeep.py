"""Tests for applying corrections and deliveries to stored tables, including reruns and write failures."""

import pytest

from courtcast.operators import corrections
from courtcast.operators.team_seasons import team_season_features
from courtcast.plans import upkeep
from courtcast.schemas import RESULT_COLUMNS
from tests.builders import (
    make_correction,
    delivery,
    make_entry,
    make_game,
    make_timestamp,
    table,
    to_sorted_tuples,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.failures import failing_write

GAMES = [
    make_game(1, 2),
    make_game(1, 2),
    make_game(2, 3, 11),
    make_game(4, None, 12),
    make_game(1, 2, season=2025),
    make_game(8, 9, season=2024),
]
CORRECTIONS = [
    make_correction(2, 5, "put", make_game(2, 1, w_score=99)),
    make_correction(1, 5, "void", make_game(1, 2)),
    make_correction(3, 9, "void", make_game(3, 2, 11)),
    make_correction(4, 1, "put", make_game(3, 2, 11)),
    make_correction(5, 1, "put", make_game(5, 1, 13)),
    make_correction(6, 1, "void", make_game(4, 4, 12)),
    make_correction(7, 1, "void", make_game(9, 8, season=2024)),
    make_correction(8, 1, "void", make_game(4, None, 12)),
    make_correction(9, 1, "PUT", make_game(1, 2, season=2025)),
]
COMPARED_COLUMNS = ("season", "day_num", "w_team_id", "l_team_id", "correction_id")
EXPECTED_CORRECTED_ROWS = [
    (2025, 10, 1, 2, None),
    (2026, 10, 2, 1, 2),
    (2026, 12, 4, None, None),
    (2026, 13, 5, 1, 5),
]


def test_merge_corrections_is_order_independent_and_idempotent(spark, tmp_path):
    store = upkeep.GameStore(spark, str(tmp_path))
    store.load_games(table(spark, "regular_games", GAMES))
    for batch in (CORRECTIONS[::2], CORRECTIONS[1::2], CORRECTIONS[1::2]):
        store.merge_corrections(table(spark, "game_corrections", batch))
    assert (
        to_sorted_tuples(store.games.read(), *COMPARED_COLUMNS)
        == EXPECTED_CORRECTED_ROWS
    )
    assert to_sorted_tuples(
        store.ignored_corrections.read(), "correction_id", "reason"
    ) == [(8, "null_team"), (9, "unknown_kind")]


def test_refresh_recovers_from_failed_writes_and_skips_unaffected_seasons(
    spark, tmp_path
):
    raw_dir = write_tables(
        spark,
        tmp_path / "raw",
        regular_games=GAMES,
        tourney_entries=[make_entry(5, "W03")],
        game_corrections=[],
    )
    store = upkeep.run_refresh_job(spark, raw_dir, str(tmp_path))
    unaffected_partitions = store.games.folders([2025]), store.team_seasons.folders(
        [2025]
    )
    assert store.team_seasons.read().count() == 8
    write_tables(spark, tmp_path / "raw", game_corrections=CORRECTIONS)
    for table_name in ("games", "team_season_features"):
        with failing_write(table_name):
            upkeep.run_refresh_job(spark, raw_dir, str(tmp_path))
    upkeep.run_refresh_job(spark, raw_dir, str(tmp_path))
    assert (
        to_sorted_tuples(store.games.read(), *COMPARED_COLUMNS)
        == EXPECTED_CORRECTED_ROWS
    )
    refreshed_df = store.team_seasons.read([2024, 2026])
    assert to_sorted_tuples(
        refreshed_df, "team_id", "win_pct", "strength_of_schedule", "seed_number"
    ) == [
        (1, 0.0, 1.0, None),
        (2, 1.0, 0.0, None),
        (4, 1.0, None, None),
        (5, 1.0, 0.0, 3),
    ]
    assert (
        store.games.folders([2025]),
        store.team_seasons.folders([2025]),
    ) == unaffected_partitions


def test_refresh_includes_games_appended_between_runs(spark, tmp_path):
    files = [delivery(1, f"{','.join(RESULT_COLUMNS)}\n2025,20,6,70,7,60,H,0")]
    tables = {
        "regular_games": GAMES,
        "tourney_entries": [],
        "game_corrections": CORRECTIONS[:1],
        "result_files": files,
    }
    raw_dir = write_tables(spark, tmp_path / "raw", **tables)
    for job in (
        upkeep.run_refresh_job,
        upkeep.run_delivery_job,
        upkeep.run_refresh_job,
    ):
        store = job(spark, raw_dir, str(tmp_path))
    assert to_sorted_tuples(store.team_seasons.read([2025]), "team_id") == [
        (1,),
        (2,),
        (6,),
        (7,),
    ]
    rebuilt_df = team_season_features(
        store.games.read(), table(spark, "tourney_entries", [])
    )
    assert_same_rows(store.team_seasons.read(), rebuilt_df)


def test_append_deliveries_deduplicates_and_skips_voided_games(spark, tmp_path):
    def make_result_file(file_id: int, hours: int, *lines: str) -> dict:
        return delivery(file_id, "\n".join([",".join(RESULT_COLUMNS), *lines]), hours)

    files_df = table(
        spark,
        "result_files",
        [
            make_result_file(
                1,
                9,
                "2026,20,6,70,7,60,H,0",
                "2026,10,2,70,1,60,H,0",
                "2026,11,2,70,3,60,H,0",
            ),
            make_result_file(
                2,
                3,
                "2026,20,,70,7,60,H,0",
                "2026,20,7,71,6,60,H,0",
                "2026,20,6,72,7,60,H,0",
            ),
            delivery(3, None),
        ],
    )
    store = upkeep.GameStore(spark, str(tmp_path))
    store.load_games(table(spark, "regular_games", GAMES))
    store.merge_corrections(table(spark, "game_corrections", CORRECTIONS[2:3]))
    with failing_write("deliveries"):
        store.append_deliveries(files_df)
    store.append_deliveries(files_df)
    assert to_sorted_tuples(store.games.read(), "file_id", "line_no", "w_score") == [
        (None, None, 72)
    ] * 5 + [(2, 3, 71)]
    assert to_sorted_tuples(
        store.rejected_deliveries.read(), "file_id", "line_no", "reason"
    ) == [(2, 2, "null_team"), (3, None, "no_header")]


@pytest.mark.parametrize(
    ("hours", "in_force"), [(0, []), (1, [4]), (5, [2, 4]), (9, [2, 3])]
)
def test_get_versions_as_of_returns_corrections_effective_at_timestamp(
    spark, hours, in_force
):
    history_df = corrections.build_version_history(
        table(spark, "game_corrections", CORRECTIONS[:4] * 2)
    )
    assert to_sorted_tuples(
        corrections.get_versions_as_of(history_df, make_timestamp(hours)),
        "correction_id",
    ) == [(i,) for i in in_force]
