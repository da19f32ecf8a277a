"""Catalog and readers for the input tables in a data directory."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from courtcast.scaling.concurrent import map_concurrently
from courtcast.schemas import TABLES, TableSchema, require_columns
from courtcast.sources.csv import line_number_sql, read_csv, write_csv
from courtcast.sources.files import Location

CORE_TABLES = ("teams", "regular_games", "tourney_games", "tourney_entries", "seasons")
RAW_TABLES = (*CORE_TABLES, "rankings")

# File and column names of the widely used single-league CSV layout, which loads without conversion.
SINGLE_LEAGUE_FILES = {
    "teams": "MTeams.csv",
    "regular_games": "MRegularSeasonDetailedResults.csv",
    "tourney_games": "MNCAATourneyDetailedResults.csv",
    "tourney_entries": "MNCAATourneySeeds.csv",
    "seasons": "MSeasons.csv",
    "rankings": "MMasseyOrdinals.csv",
}
SINGLE_LEAGUE_STATS = (
    "FGM",
    "FGA",
    "FGM3",
    "FGA3",
    "FTM",
    "FTA",
    "OR",
    "DR",
    "Ast",
    "TO",
    "Stl",
    "Blk",
    "PF",
)
SINGLE_LEAGUE_COLUMNS = {
    "TeamID": "team_id",
    "TeamName": "team_name",
    "FirstD1Season": "first_d1_season",
    "LastD1Season": "last_d1_season",
    "Season": "season",
    "DayNum": "day_num",
    "WTeamID": "w_team_id",
    "WTeamName": "w_team_name",
    "WScore": "w_score",
    "LTeamID": "l_team_id",
    "LTeamName": "l_team_name",
    "LScore": "l_score",
    "WLoc": "w_loc",
    "NumOT": "num_ot",
    "Seed": "seed_code",
    "DayZero": "day_zero",
    "RegionW": "region_w",
    "RegionX": "region_x",
    "RegionY": "region_y",
    "RegionZ": "region_z",
    "RankingDayNum": "ranking_day_num",
    "SystemName": "system_name",
    "OrdinalRank": "ordinal_rank",
    "Round": "round_name",
    "Region": "region_name",
} | {
    side + stat: f"{side}_{stat}".lower()
    for side in "WL"
    for stat in SINGLE_LEAGUE_STATS
}

_TRAINING_TABLE_SCHEMA = TableSchema(
    {
        "season": "int",
        "day_num": "int",
        "team_a_id": "bigint",
        "team_a_name": "string",
        "team_b_id": "bigint",
        "team_b_name": "string",
        "team_a_win": "int",
    },
    optional=("day_num", "team_a_id", "team_a_name", "team_b_id", "team_b_name"),
    others="double",
)


def read_table(
    spark: SparkSession, path: str, name: str, *, check_all_values: bool = False
) -> DataFrame:
    """Read input table `name` as CSV with a header if `path` ends in .csv, otherwise as Parquet.

    Blanks and NA stay strings in the hand-entered holdout results and are read as null in other CSV tables. A table
    without `league_id` is treated as a single league. Without `line_no`, rows are numbered in file name order.
    """
    schema = TABLES[name]
    options = {
        "rename": lambda column: SINGLE_LEAGUE_COLUMNS.get(column, column),
        "check_all_values": check_all_values,
    }
    if not str(path).rstrip("/").endswith(".csv"):
        df = _read_parquet(spark, path, schema)
    elif name == "holdout_games":
        df = read_csv(spark, path, schema, text_nulls=(), **options).fillna("")
    else:
        df = read_csv(spark, path, schema, **options)
    if "league_id" in schema.optional and "league_id" not in df.columns:
        return df.selectExpr("*", "1L AS league_id")
    return df


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read externally prepared matchups with `season`, `team_a_win` and `diff_` columns from CSV or Parquet.

    CSV headers may also use PascalCase, such as TeamAWin and Diff_WinPct, and are converted to snake_case.
    """
    if not str(path).rstrip("/").endswith(".csv"):
        return _read_parquet(spark, path, _TRAINING_TABLE_SCHEMA)
    word_boundary = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]|ID\Z)")
    return read_csv(
        spark,
        path,
        _TRAINING_TABLE_SCHEMA,
        rename=lambda column: word_boundary.sub("_", column).lower(),
    )


def _read_parquet(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"Input not found: {path}")
    df = spark.read.parquet(str(path))
    require_columns(df, schema.required, str(path))
    if "line_no" in schema.optional and "line_no" not in df.columns:
        return df.selectExpr(
            "*", f"{line_number_sql(location, '_metadata.row_index')} AS line_no"
        )
    return df


class Catalog:
    """A data directory that holds each table as NAME.parquet or NAME.csv, either a file or a directory of files.

    `catalog["teams"]` opens a table and validates its columns. Tables are opened lazily, on first access. With
    `check_all_values`, a malformed CSV value fails the job even if the job does not use that column.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, *, check_all_values: bool = False
    ):
        self.spark = spark
        self._check_all_values = check_all_values
        self._folder = Location(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(
                self.spark,
                self._find(name),
                name,
                check_all_values=self._check_all_values,
            )
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return any(
            (self._folder / file_name).exists()
            for file_name in _candidate_file_names(name)
        )

    def version(self, name: str) -> list[int] | None:
        """Return a fingerprint that changes whenever the table's files do, or None if the table does not exist."""
        return (
            Location(self.spark, self._find(name)).version() if name in self else None
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Open several tables concurrently."""
        return map_concurrently(self.spark, self.__getitem__, names)

    def create_views(self, names: Iterable[str] = CORE_TABLES) -> None:
        """Register each table as a temporary view of the same name for use in `spark.sql`."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def export_csv(self, names: Iterable[str], output_dir: str) -> None:
        """Export tables to a new data directory as CSV with headers, leaving values unchanged."""
        map_concurrently(
            self.spark,
            lambda name: write_csv(self[name], f"{output_dir}/{name}.csv"),
            names,
        )

    def _find(self, name: str) -> str:
        file_names = _candidate_file_names(name)
        for file_name in file_names:
            if (self._folder / file_name).exists():
                return str(self._folder / file_name)
        if not self._folder.exists():
            raise FileNotFoundError(f"Data folder not found: {self._folder}")
        raise FileNotFoundError(f"{self._folder} holds no {' or '.join(file_names)}")


def _candidate_file_names(name: str) -> list[str]:
    return [
        f"{name}.parquet",
        f"{name}.csv",
        *([SINGLE_LEAGUE_FILES[name]] if name in SINGLE_LEAGUE_FILES else []),
    ]


def open_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Open the named tables from `data_dir` and return them in the order given."""
    return Catalog(spark, data_dir).tables(*names)
