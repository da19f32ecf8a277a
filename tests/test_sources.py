"""Tests for reading input directories and writing output tables."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from courtcast.plans.loading import run_setup_check
from courtcast.schemas import TableSchema
from courtcast.sources.catalog import Catalog, read_table
from courtcast.sources.csv import read_csv
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.published import PublishedTable
from courtcast.sources.stored import StoredTable
from courtcast.sources.workspace import create_scratch_dir, get_shared_dir
from tests.builders import to_sorted_tuples
from tests.failures import failing_write

SCORE_SCHEMA = TableSchema(
    {"season": "int", "name": "string", "score": "int"}, optional=("score",)
)

# Synthetic data in the single-league layout.
SINGLE_LEAGUE_FILES = {
    "MTeams.csv": 'TeamName,TeamID,FirstD1Season,LastD1Season\n"Alder, ""Old""\nTown",1,1990,2026\nBirch,2,NA,2026\n',
    "MRegularSeasonDetailedResults.csv": "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT,WAst\n"
    + "".join(f"{2014 + i},5,{20 - i},70,2,60,H,0,9\n" for i in range(12))
    + "2026,5,,70,,60,H,0,9\n",
    "MNCAATourneyDetailedResults.csv": "Season,DayNum,WTeamID,WScore,LTeamID,LScore\n",
    "MNCAATourneySeeds.csv": "Season,Seed,TeamID\n2026,W01,1\n",
    "MSeasons.csv": "Season,DayZero,RegionW,RegionX,RegionY,RegionZ\n2026,11/03/2025,a,b,c,d\n",
}


@pytest.fixture
def league_dir(tmp_path) -> str:
    for name, text in SINGLE_LEAGUE_FILES.items():
        (tmp_path / name).write_text(text)
    return str(tmp_path)


def test_csv_matches_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_text(
        'score,extra.note,name,season\r\nNA,x,"a,""b""",2026\r\n7,,NA,2025\r\n',
        encoding="utf-8-sig",
    )
    df = read_csv(spark, str(path), SCORE_SCHEMA)
    assert df.dtypes == [
        ("season", "int"),
        ("name", "string"),
        ("score", "int"),
        ("extra.note", "string"),
    ]
    assert to_sorted_tuples(df) == [(2025, None, 7, None), (2026, 'a,"b"', None, "x")]


def test_csv_ignores_unnamed_and_duplicate_extra_columns(spark, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_text(",season,note,name,note\n0,2026,x,a,y\n")
    assert to_sorted_tuples(
        read_csv(spark, str(path), SCORE_SCHEMA).select("season", "name")
    ) == [(2026, "a")]


def test_csv_raises_on_missing_columns_invalid_values_and_header_mismatch(
    spark, tmp_path
):
    (tmp_path / "upper.csv").write_text("SEASON,Name\n2026,a\n")
    with pytest.raises(
        ValueError, match="upper.csv lacks required columns: name, season"
    ):
        read_csv(spark, str(tmp_path / "upper.csv"), SCORE_SCHEMA)
    (tmp_path / "letters.csv").write_text("season,name\n20x6,a\n")
    with pytest.raises(Exception, match="20x6"):
        read_csv(spark, str(tmp_path / "letters.csv"), SCORE_SCHEMA).collect()
    parts_dir = tmp_path / "parts.csv"
    parts_dir.mkdir()
    (parts_dir / "1.csv").write_text("season,score,name\n2026,7,a\n")
    (parts_dir / "2.csv").write_text("score,season,name\n7,2026,a\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(parts_dir), SCORE_SCHEMA).collect()


@pytest.mark.parametrize(
    "line",
    ['2026,"a,7', '2026,a,"7', "2026,a", "2026,a,7,8", '2026,"a"b,7', "2026,a,7.5"],
)
def test_malformed_line_raises_with_file_name(spark, tmp_path, line):
    path = tmp_path / "scores.csv"
    path.write_text("\n".join(["season,name,score", line, *["2026,fine,70"] * 1_000]))
    with pytest.raises(Exception, match="scores.csv"):
        read_csv(spark, str(path), SCORE_SCHEMA, check_all_values=True).count()


def test_integer_columns_accept_decimal_notation(spark, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_text('season,name,score\n2026.0,1.0,70.00\n2026,5" tall,\n')
    assert to_sorted_tuples(read_csv(spark, str(path), SCORE_SCHEMA)) == [
        (2026, "1.0", 70),
        (2026, '5" tall', None),
    ]


def test_large_files_are_split_unless_they_contain_multiline_values(spark, tmp_path):
    input_dir = tmp_path / "scores.csv"
    input_dir.mkdir()
    (input_dir / "plain.csv").write_text(
        "season,name,score\n" + '2026,"a,b",70\n' * 5_000
    )
    (input_dir / "with breaks.csv").write_text(
        "season,name,score\n" + '2025,"a\n2025,b,1\n",70\n' * 5_000
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        rows = (
            read_csv(spark, str(input_dir), SCORE_SCHEMA)
            .selectExpr("name", "spark_partition_id() AS task")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(name for name, _ in rows) == {"a,b": 5_000, "a\n2025,b,1\n": 5_000}
    assert Counter(name for name, _ in set(rows)) == {"a,b": 4, "a\n2025,b,1\n": 1}


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_line_numbers_are_ordered_by_part_file_name_not_size(
    spark, tmp_path, file_format
):
    input_dir = tmp_path / f"teams.{file_format}"
    input_dir.mkdir()
    names = [f"name {number}" for number in range(500)]
    for part, team_names in (("part 0", names[:2]), ("part 1+", names[2:])):
        teams = pd.DataFrame(
            {
                "team_id": 1,
                "team_name": team_names,
                "first_d1_season": 1990,
                "last_d1_season": 2026,
            }
        )
        getattr(teams, f"to_{file_format}")(
            input_dir / f"{part}.{file_format}", index=False
        )
    name_by_line_no = dict(
        to_sorted_tuples(
            read_table(spark, str(input_dir), "teams"), "line_no", "team_name"
        )
    )
    assert list(name_by_line_no.values()) == names and min(name_by_line_no) > 0


def test_setup_check_fails_on_non_numeric_value_in_unused_column(spark, league_dir):
    games_path = Path(league_dir, "MRegularSeasonDetailedResults.csv")
    games_path.write_text(games_path.read_text() + "2026,5,1,abc,2,60,H,0,9\n")
    with pytest.raises(
        Exception, match="Results.csv has no int in column `WScore`: abc"
    ):
        run_setup_check(spark, league_dir).collect()


def test_holdout_csv_keeps_blanks_and_na_as_text(spark, tmp_path):
    path = tmp_path / "results.csv"
    path.write_text(
        "Season,Round,Region,WTeamID,WTeamName,WScore,LTeamID,LTeamName,LScore\n2026,Final,,1,NA,70,2,Birch,\n"
    )
    results = read_table(spark, str(path), "holdout_games")
    assert to_sorted_tuples(
        results, "line_no", "league_id", "region_name", "w_team_name", "l_score"
    ) == [(1, 1, "", "NA", None)]


def test_setup_check_summarizes_single_league_directory(spark, league_dir):
    assert to_sorted_tuples(run_setup_check(spark, league_dir)) == [
        ("regular_games", 13, 2014, 2026, "2014-2026", 12, 1),
        ("seasons", 1, 2026, 2026, "2026-2026", None, None),
        ("teams", 2, None, None, None, None, None),
        ("tourney_entries", 1, 2026, 2026, "2026-2026", 0, 0),
        ("tourney_games", 0, None, None, None, 0, 0),
    ]
    Catalog(spark, league_dir).create_views(["teams"])
    assert to_sorted_tuples(spark.sql("SELECT line_no, team_name FROM teams")) == [
        (1, 'Alder, "Old"\nTown'),
        (2, "Birch"),
    ]


def test_setup_check_raises_descriptive_errors(spark, league_dir):
    with pytest.raises(ValueError, match=": 9; 10; 11; 12; 13; 14; 15; 16; 17; 18$"):
        run_setup_check(spark, league_dir, strict=True)
    with pytest.raises(FileNotFoundError, match="rankings.csv"):
        run_setup_check(spark, league_dir, include_rankings=True)
    with pytest.raises(FileNotFoundError, match="folder not found.*elsewhere"):
        run_setup_check(spark, f"{league_dir}/elsewhere")


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_stored_table_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        "NA",
        " padded ",
        'a,"b"',
        '""',
        "back\\",
        "#hash",
        "two\nlines",
        "dos\r\nlines",
        "lone\rreturn",
        "ß😀",
        "\uffff",
    ]
    df = create_local_dataframe(
        spark,
        [(text, 2**62 + i, 1 / (i + 3)) for i, text in enumerate(texts)],
        "text string, id bigint, x double",
    )
    stored_table = StoredTable(spark, str(tmp_path), file_format)
    stored_table.replace(df)
    assert stored_table.read().dtypes == df.dtypes and to_sorted_tuples(
        stored_table.read()
    ) == to_sorted_tuples(df)


def test_partitions_are_overwritten_cleared_and_appended_independently(spark, tmp_path):
    def make_df(*rows):
        return create_local_dataframe(spark, rows, "season int, name string")

    stored_table = StoredTable(spark, str(tmp_path), partition_by="season")
    stored_table.replace(make_df((1, "a"), (2, "b"), (3, "c")))
    unchanged_dirs = stored_table.folders([1])
    stored_table.replace(make_df((2, "new")), [2, 3])
    stored_table.append(make_df((4, "d")), batch_id=0)
    assert (
        to_sorted_tuples(stored_table.read()) == [(1, "a"), (2, "new"), (4, "d")]
        and stored_table.folders([1]) == unchanged_dirs
    )
    assert to_sorted_tuples(stored_table.read([3])) == [] and (
        stored_table.has_batch(0),
        stored_table.has_batch(1),
    ) == (True, False)


def test_failed_write_leaves_table_unchanged_and_cleanup_removes_only_own_directories(
    spark, tmp_path
):
    previous_run_table = StoredTable(spark, f"{tmp_path}/numbers")
    previous_run_table.replace(spark.range(1))
    with failing_write("numbers"):
        previous_run_table.replace(spark.range(2))
    stored_table = StoredTable(spark, f"{tmp_path}/numbers")
    assert stored_table.read().count() == 1
    for count in (3, 4):
        stored_table.replace(spark.range(count))
    assert len(stored_table.unused_folders()) == 3
    stored_table.remove_own_unused()
    assert len(stored_table.unused_folders()) == 2 and stored_table.read().count() == 4


def test_published_path_is_stable_and_failed_write_is_not_committed(spark, tmp_path):
    def open_published_table():
        return PublishedTable(spark, f"{tmp_path}/numbers", "csv")

    for count in (1, 3):
        open_published_table().replace(spark.range(count))
        assert (
            spark.read.csv(f"{tmp_path}/numbers/current", header=True).count() == count
        )
        with failing_write("numbers"):
            open_published_table().replace(spark.range(count + 1))
        assert open_published_table().read().count() == count
    assert len(open_published_table().unused_folders()) == 2


def test_scratch_dir_is_under_shared_dir_and_cluster_requires_checkpoint_dir(spark):
    assert Path(create_scratch_dir(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
