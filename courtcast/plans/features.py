"""The feature job: build and store team-season features and training matchups from the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions.sql import exprs, quoted, string
from courtcast.operators import matchups, quality
from courtcast.operators.team_games import build_team_games
from courtcast.operators.team_seasons import (
    AVG_COLUMNS,
    FEATURES,
    SUM_COLUMNS,
    team_season_features,
)
from courtcast.operators.teams import with_team_names
from courtcast.plans.loading import validate_team_ids
from courtcast.scaling.concurrent import run_concurrently
from courtcast.schemas import STATS, TEAM_SEASON_KEY
from courtcast.sources.catalog import Catalog
from courtcast.sources.published import PublishedTable
from courtcast.sources.stored import StoredTable
from courtcast.sources.workspace import checkpoint, create_scratch_dir

MATCHUP_ORDER = ["season", "day_num", "team_a_id", "team_b_id"]


class FeatureStore:
    """The output tables of the feature job, stored under one directory."""

    def __init__(self, spark: SparkSession, feature_dir: str):
        self.team_seasons = PublishedTable(
            spark, f"{feature_dir}/team_season_features", "csv"
        )
        self.matchups = PublishedTable(spark, f"{feature_dir}/training_matchups", "csv")
        self.unusable_games = StoredTable(
            spark, f"{feature_dir}/quarantine/tourney_games"
        )
        self.repeated_entries = PublishedTable(
            spark, f"{feature_dir}/findings/repeated_entries", "csv"
        )
        self.unknown_team_ids = PublishedTable(
            spark, f"{feature_dir}/findings/unknown_team_ids", "csv"
        )

    @property
    def built_tables(self) -> list[StoredTable]:
        """The tables written by `build_features`."""
        return [
            self.team_seasons,
            self.matchups,
            self.unusable_games,
            self.repeated_entries,
        ]

    def is_complete(self) -> bool:
        return all(
            table.exists() for table in (*self.built_tables, self.unknown_team_ids)
        )


def build_team_seasons(
    catalog: Catalog, season: int | None = None, games: DataFrame | None = None
) -> DataFrame:
    """Build team-season features from `games` (default: all regular-season games), optionally for a single season.

    If the catalog has a `team_features` table, its columns are joined in, and the numeric ones become model inputs.
    """
    all_games, entries = catalog.tables("regular_games", "tourney_entries")
    team_seasons = team_season_features(
        all_games if games is None else games, entries, season
    )
    if "team_features" not in catalog:
        return team_seasons
    extra_features = catalog["team_features"]
    if conflicts := sorted(
        set(extra_features.columns)
        .intersection(team_seasons.columns)
        .difference(TEAM_SEASON_KEY)
    ):
        raise ValueError(
            f"team_features repeats built-in columns: {', '.join(conflicts)}"
        )
    matchups.require_unique_team_seasons(extra_features)
    return team_seasons.join(extra_features, TEAM_SEASON_KEY, "left")


def build_matchup_features(catalog: Catalog) -> DataFrame:
    """Compute feature differences for every tournament game in the catalog, including invalid games."""
    games, _, _ = catalog.tables("tourney_games", "regular_games", "tourney_entries")
    return matchups.compute_matchup_features(
        games, checkpoint(build_team_seasons(catalog))
    )


def build_training_rows(catalog: Catalog, extra_exprs: Sequence[str] = ()) -> DataFrame:
    """Build the training matchups without joining team names or writing output tables."""
    games, _, _ = catalog.tables("tourney_games", "regular_games", "tourney_entries")
    seeded_teams = checkpoint(
        build_team_seasons(catalog).filter("seed_number IS NOT NULL")
    )
    return matchups.filter_valid_matchups(
        matchups.compute_matchup_features(games, seeded_teams, extra_exprs)
    )


def _build_validated_team_seasons(
    catalog: Catalog, store: FeatureStore, strict: bool
) -> DataFrame:
    duplicates = quality.find_duplicate_keys(
        catalog["tourney_entries"], TEAM_SEASON_KEY
    )
    if strict:
        quality.fail_on_violations(
            duplicates, "Team-seasons are entered more than once"
        )
    team_seasons, _ = run_concurrently(
        catalog.spark,
        lambda: checkpoint(build_team_seasons(catalog)),
        lambda: store.repeated_entries.replace(duplicates),
    )
    return team_seasons


def build_features(
    catalog: Catalog, store: FeatureStore, *, strict: bool = False
) -> DataFrame:
    """Store both feature tables, setting aside the tournament games that lack features, and return the matchups."""
    team_seasons = _build_validated_team_seasons(catalog, store, strict)
    matchup_features = checkpoint(
        matchups.compute_matchup_features(catalog["tourney_games"], team_seasons)
    )
    if strict:
        matchups.require_complete_features(matchup_features)
    training_matchups = with_team_names(
        matchups.filter_valid_matchups(matchup_features), catalog["teams"]
    )
    run_concurrently(
        catalog.spark,
        lambda: store.team_seasons.replace(team_seasons.orderBy(TEAM_SEASON_KEY)),
        lambda: store.matchups.replace(training_matchups.orderBy(MATCHUP_ORDER)),
        lambda: store.unusable_games.replace(matchups.unusable_games(matchup_features)),
    )
    return training_matchups


def _validate_and_build(
    catalog: Catalog, store: FeatureStore, strict: bool
) -> DataFrame:
    catalog.tables("teams", *quality.TEAM_COLUMNS)
    if strict:
        validate_team_ids(catalog, store.unknown_team_ids, strict=True)
        return build_features(catalog, store, strict=True)
    training_matchups, _ = run_concurrently(
        catalog.spark,
        lambda: build_features(catalog, store),
        lambda: validate_team_ids(catalog, store.unknown_team_ids),
    )
    return training_matchups


def run_team_season_job(
    spark: SparkSession, data_dir: str, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write the team-season features as sorted CSV, overwriting earlier output, and return the stored table.

    Team-seasons with duplicate tournament entries are reported and get no seed; with `strict` they raise an error.
    """
    store = FeatureStore(spark, output_dir)
    store.team_seasons.replace(
        _build_validated_team_seasons(Catalog(spark, data_dir), store, strict).orderBy(
            TEAM_SEASON_KEY
        )
    )
    return store.team_seasons.read()


def run_feature_job(
    spark: SparkSession, data_dir: str, output_dir: str, *, strict: bool = False
) -> FeatureStore:
    """Validate the raw tables and write both feature tables as sorted CSV, overwriting earlier output.

    Unknown team ids, duplicate entries and invalid games are written to data quality tables. With `strict`, each
    raises an error before either feature table is overwritten.
    """
    store = FeatureStore(spark, output_dir)
    _validate_and_build(Catalog(spark, data_dir), store, strict)
    return store


def load_or_build(
    spark: SparkSession, data_dir: str, feature_dir: str
) -> tuple[DataFrame, str]:
    """Load or build the training table, and return it with its origin, 'stored' or 'built'.

    The stored table is reused only if every output of the feature job exists. In that case the raw tables are not
    read, so there is no staleness check.
    """
    store = FeatureStore(spark, feature_dir)
    if store.is_complete():
        return store.matchups.read(), "stored"
    return _validate_and_build(Catalog(spark, data_dir), store, strict=False), "built"


def team_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each regular-season game into one row for the winner and one for the loser."""
    return build_team_games(Catalog(spark, data_dir)["regular_games"])


def build_team_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the team-season job and return the 25 stored features for each team and season."""
    return run_team_season_job(spark, data_dir, create_scratch_dir(spark, "features"))


def build_training_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the stored label and feature differences for each valid past tournament game."""
    return run_feature_job(
        spark, data_dir, create_scratch_dir(spark, "features")
    ).matchups.read()


def load_or_build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call `load_or_build` twice in a new directory and return both runs' per-season totals, which should match."""
    feature_dir = create_scratch_dir(spark, "features")

    def compute_totals(run_no: int) -> DataFrame:
        table, origin = load_or_build(spark, data_dir, feature_dir)
        features = matchups.get_feature_columns(table)
        return table.groupBy(*exprs(f"{run_no} AS run_no"), "season").agg(
            *exprs(
                f"{string(origin)} AS origin",
                "count(*) AS matchups",
                "sum(team_a_win) AS team_a_wins",
                f"{len(features)} AS feature_count",
                f"sum({' + '.join(f'abs({quoted(name)})' for name in features)}) AS abs_diff_sum",
            )
        )

    return compute_totals(1).unionByName(compute_totals(2))


def _side_sql(side: str, opponent_side: str, won: int, venue_expr: str) -> str:
    return f"""
        SELECT season, day_num, num_ot, {side}_team_id AS team_id, {opponent_side}_team_id AS opponent_id, {won} AS won,
               {side}_score AS points, {opponent_side}_score AS points_allowed, {venue_expr} AS venue,
               {", ".join(f"{side}_{stat} AS {name}" for stat, name in STATS.items())},
               {side}_score::BIGINT - {opponent_side}_score AS point_margin, {side}_or::BIGINT + {side}_dr AS total_rebounds
        FROM regular_games"""


TEAM_GAMES_SQL = f"""
    {_side_sql("w", "l", 1, "w_loc")}
    UNION ALL
    {_side_sql("l", "w", 0, "CASE w_loc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END")}
"""

TEAM_SEEDS_SQL = """
    SELECT season, team_id, league_id, seed_code, try_cast(regexp_extract(seed_code, '[0-9]+') AS INT) AS seed_number
    FROM tourney_entries QUALIFY count(*) OVER (PARTITION BY season, team_id) = 1
"""

TEAM_SEASON_FEATURES_SQL = f"""
    WITH sides AS (SELECT * FROM ({TEAM_GAMES_SQL}) WHERE team_id IS NOT NULL),
    stats AS (
        SELECT season, team_id, count(*) AS games, sum(won)::BIGINT AS wins, wins / games AS win_pct,
               {", ".join(f"sum({name})::DOUBLE / count({name}) AS avg_{name}" for name in AVG_COLUMNS)},
               {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS total_{name}" for name in SUM_COLUMNS)},
               total_field_goals_made / nullif(total_field_goals_attempted, 0) AS field_goal_pct,
               total_three_pointers_made / nullif(total_three_pointers_attempted, 0) AS three_point_pct,
               total_free_throws_made / nullif(total_free_throws_attempted, 0) AS free_throw_pct
        FROM sides GROUP BY season, team_id
    ),
    schedules AS (
        SELECT s.season, s.team_id, avg(o.win_pct) AS strength_of_schedule
        FROM sides s LEFT JOIN stats o ON o.season = s.season AND o.team_id = s.opponent_id GROUP BY ALL
    )
    SELECT stats.*, strength_of_schedule, seed_code, seed_number
    FROM stats JOIN schedules USING (season, team_id) LEFT JOIN ({TEAM_SEEDS_SQL}) USING (season, team_id)
"""

DEDUPLICATED_TEAMS_SQL = "SELECT * FROM teams QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY line_no) = 1"

TRAINING_MATCHUPS_SQL = f"""
    WITH complete AS (SELECT * FROM ({TEAM_SEASON_FEATURES_SQL}) WHERE {" + ".join(FEATURES)} IS NOT NULL),
    listed AS ({DEDUPLICATED_TEAMS_SQL})
    SELECT g.season, g.day_num, a.team_id AS team_a_id, na.team_name AS team_a_name,
           b.team_id AS team_b_id, nb.team_name AS team_b_name, (a.team_id = g.w_team_id)::INT AS team_a_win,
           {", ".join(f"a.{name}::DOUBLE - b.{name} AS diff_{name}" for name in FEATURES)}
    FROM tourney_games g
    JOIN complete a ON a.season = g.season AND a.team_id = least(w_team_id, l_team_id)
    JOIN complete b ON b.season = g.season AND b.team_id = greatest(w_team_id, l_team_id)
    LEFT JOIN listed na ON na.team_id = a.team_id
    LEFT JOIN listed nb ON nb.team_id = b.team_id
    WHERE w_team_id IS NOT NULL AND l_team_id IS NOT NULL
"""

TRAINING_TABLE_TOTALS_SQL = f"""
    SELECT unnest([1, 2]) AS run_no, season, unnest(['built', 'stored']) AS origin, count(*) AS matchups,
           sum(team_a_win)::BIGINT AS team_a_wins, {len(FEATURES)} AS feature_count,
           sum({" + ".join(f"abs(diff_{name})" for name in FEATURES)}) AS abs_diff_sum
    FROM ({TRAINING_MATCHUPS_SQL}) GROUP BY season
"""
