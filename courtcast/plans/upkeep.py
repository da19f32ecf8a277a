"""Incremental maintenance of stored games and features as deliveries and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import corrections, deliveries
from courtcast.operators.team_seasons import team_season_features
from courtcast.plans.deliveries import append_new_rows
from courtcast.plans.features import TEAM_SEASON_FEATURES_SQL
from courtcast.scaling.concurrent import run_concurrently
from courtcast.scaling.sizes import estimate_partition_count
from courtcast.schemas import GAME_COLUMNS
from courtcast.sources.catalog import Catalog, open_tables
from courtcast.sources.receipts import CompletionMarkers
from courtcast.sources.stored import StoredTable
from courtcast.sources.workspace import checkpoint, create_scratch_dir

# The correction or delivered line that a stored game came from. Null for games from the initial load.
_LINEAGE_COLUMNS = {"correction_id": "bigint", "file_id": "bigint", "line_no": "int"}


class GameStore:
    """Regular-season games and their features, partitioned by season so updates rewrite only affected partitions.

    Every step is idempotent, so an interrupted job can safely be rerun.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.games = StoredTable(spark, f"{store_dir}/games", partition_by="season")
        self.team_seasons = StoredTable(
            spark, f"{store_dir}/team_season_features", partition_by="season"
        )
        # The latest correction per game. Voids are kept as tombstones so older records cannot restore their games.
        self.rulings = StoredTable(spark, f"{store_dir}/rulings", partition_by="season")
        self.ignored_corrections = StoredTable(
            spark, f"{store_dir}/quarantine/corrections"
        )
        self.rejected_deliveries = StoredTable(
            spark, f"{store_dir}/quarantine/deliveries"
        )
        self._receipts = CompletionMarkers(spark, f"{store_dir}/receipts")

    def load_games(self, games: DataFrame) -> None:
        """Write the initial load of games, unless the games table already exists."""
        if not self.games.exists():
            # Bound the partition size, since each task sorts all its rows by season before writing.
            repartitioned = games.repartition(
                estimate_partition_count(games),
                "season",
                "day_num",
                "w_team_id",
                "l_team_id",
            )
            self.games.replace(_to_storage_schema(repartitioned))

    def merge_corrections(self, changes: DataFrame) -> None:
        """Merge corrections into the stored games. The result is independent of arrival order and batching."""
        valid_corrections = corrections.filter_valid_corrections(changes)
        seasons = self.rulings.partitions_of(valid_corrections)
        if self.rulings.exists():
            valid_corrections = valid_corrections.unionByName(
                self.rulings.read(seasons)
            )
        run_concurrently(
            self.spark,
            lambda: self.rulings.replace(
                corrections.latest_per_game(valid_corrections), seasons
            ),
            lambda: append_new_rows(
                self.ignored_corrections,
                corrections.ignored_corrections(changes),
                "correction_id",
            ),
        )
        self.games.replace(
            corrections.apply_resolved_corrections(
                self.games.read(seasons), self.rulings.read(seasons)
            ),
            seasons,
        )

    def refresh_features(
        self, entries: DataFrame, entries_version: object = None
    ) -> None:
        """Recompute features for seasons whose games were changed, by any job, since the last refresh.

        Whole seasons are recomputed, since one result affects the schedule strength of every opponent of both teams. A
        new `entries_version` invalidates all seasons.
        """

        def get_fingerprint(season: int) -> list:
            return [
                season,
                entries_version,
                self.games.contents([season]),
                self.team_seasons.contents([season]),
            ]

        stored_seasons = {
            *self.games.contents().values(),
            *self.team_seasons.contents().values(),
        }
        stale_seasons = sorted(
            season
            for season in stored_seasons
            if get_fingerprint(season) not in self._receipts
        )
        if stale_seasons or not self.team_seasons.exists():
            season_entries = entries.filter(entries["season"].isin(stale_seasons))
            self.team_seasons.replace(
                team_season_features(self.games.read(stale_seasons), season_entries),
                stale_seasons,
            )
        for season in stale_seasons:
            self._receipts.add(get_fingerprint(season))

    def append_deliveries(self, files: DataFrame) -> None:
        """Append delivered games that are neither already stored nor voided. Existing rows are never rewritten."""
        parsed = checkpoint(deliveries.parse_files(files))
        seasons = self.games.partitions_of(deliveries.get_accepted_games(parsed))
        known_games = self.games.read(seasons)
        if self.rulings.exists():
            known_games = known_games.unionByName(
                self.rulings.read(seasons), allowMissingColumns=True
            )
        rejected = deliveries.get_rejected_records(parsed).unionByName(
            deliveries.get_lines_missing_team_id(parsed)
        )
        run_concurrently(
            self.spark,
            lambda: self.games.append(
                _to_storage_schema(deliveries.find_new_games(parsed, known_games))
            ),
            lambda: append_new_rows(self.rejected_deliveries, rejected, "file_id"),
        )


def _to_storage_schema(games: DataFrame) -> DataFrame:
    lineage_exprs = (
        name if name in games.columns else f"cast(NULL AS {dtype}) AS {name}"
        for name, dtype in _LINEAGE_COLUMNS.items()
    )
    return games.selectExpr(*GAME_COLUMNS, *lineage_exprs)


def run_correction_job(spark: SparkSession, data_dir: str, store_dir: str) -> GameStore:
    """Run the initial load if needed, then merge the corrections from `data_dir` into the stored games."""
    games, changes = open_tables(spark, data_dir, "regular_games", "game_corrections")
    store = GameStore(spark, store_dir)
    store.load_games(games)
    store.merge_corrections(changes)
    return store


def run_refresh_job(spark: SparkSession, data_dir: str, store_dir: str) -> GameStore:
    """Merge corrections as `run_correction_job` does, and keep the stored features in sync with the games."""
    catalog = Catalog(spark, data_dir)
    store = GameStore(spark, store_dir)
    games, entries, changes = catalog.tables(
        "regular_games", "tourney_entries", "game_corrections"
    )
    store.load_games(games)
    if not store.team_seasons.exists():
        store.refresh_features(entries, catalog.version("tourney_entries"))
    store.merge_corrections(changes)
    store.refresh_features(entries, catalog.version("tourney_entries"))
    return store


def run_delivery_job(spark: SparkSession, data_dir: str, store_dir: str) -> GameStore:
    """Run the initial load if needed, then append new games from the delivered files in `data_dir`."""
    games, files = open_tables(spark, data_dir, "regular_games", "result_files")
    store = GameStore(spark, store_dir)
    store.load_games(games)
    store.append_deliveries(files)
    return store


def run_history_job(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of all corrected games and return the stored table."""
    history = StoredTable(spark, f"{store_dir}/game_versions", partition_by="season")
    history.replace(
        corrections.build_version_history(
            *open_tables(spark, data_dir, "game_corrections")
        )
    )
    return history.read()


def merge_game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored games after merging corrections, each with the ID of the correction applied, if any."""
    return (
        run_correction_job(spark, data_dir, create_scratch_dir(spark, "games"))
        .games.read()
        .drop("file_id", "line_no")
    )


def refresh_team_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored team-season features after merging corrections."""
    return run_refresh_job(
        spark, data_dir, create_scratch_dir(spark, "games")
    ).team_seasons.read()


def append_delivered_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games appended from delivered files, each with its source file ID and line number."""
    stored_games = run_delivery_job(
        spark, data_dir, create_scratch_dir(spark, "games")
    ).games.read()
    return stored_games.filter("file_id IS NOT NULL").select(
        *deliveries.LINE_KEY, *GAME_COLUMNS
    )


def game_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected game with its validity interval."""
    return run_history_job(spark, data_dir, create_scratch_dir(spark, "games"))


_VALID_CORRECTIONS_SQL = """
    SELECT DISTINCT *, least(w_team_id, l_team_id) AS team_a_id, greatest(w_team_id, l_team_id) AS team_b_id
    FROM game_corrections WHERE change_kind IN ('put', 'void') AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL
"""

CORRECTED_GAMES_SQL = f"""
    WITH rulings AS (
        SELECT * FROM ({_VALID_CORRECTIONS_SQL})
        QUALIFY row_number() OVER (
            PARTITION BY season, day_num, team_a_id, team_b_id ORDER BY issued_at DESC, correction_id DESC
        ) = 1
    )
    SELECT {", ".join(GAME_COLUMNS)}, correction_id FROM rulings WHERE change_kind = 'put'
    UNION ALL
    SELECT {", ".join(GAME_COLUMNS)}, NULL FROM main.regular_games g
    WHERE NOT EXISTS (
        SELECT 1 FROM rulings r
        WHERE r.season = g.season AND r.day_num = g.day_num AND g.w_team_id IS NOT NULL AND g.l_team_id IS NOT NULL
          AND team_a_id = least(g.w_team_id, g.l_team_id) AND team_b_id = greatest(g.w_team_id, g.l_team_id)
    )
"""

CORRECTED_FEATURES_SQL = f"WITH regular_games AS ({CORRECTED_GAMES_SQL}) SELECT * FROM ({TEAM_SEASON_FEATURES_SQL})"

GAME_VERSIONS_SQL = f"""
    SELECT correction_id, season, day_num, team_a_id, team_b_id, (row_number() OVER game)::INT AS version_no,
           change_kind, winner_id, if(change_kind = 'put', w_score, NULL) AS w_score,
           if(change_kind = 'put', l_score, NULL) AS l_score,
           issued_at AS valid_from, lead(issued_at) OVER game AS valid_to, valid_to IS NULL AS is_current,
           coalesce(winner_id != lag(winner_id) OVER game, false) AS overturned
    FROM (SELECT *, if(change_kind = 'put', w_team_id, NULL) AS winner_id FROM ({_VALID_CORRECTIONS_SQL}))
    WINDOW game AS (PARTITION BY season, day_num, team_a_id, team_b_id ORDER BY issued_at, correction_id)
"""
