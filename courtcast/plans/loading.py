"""The setup job: load, validate and summarize the tables in a raw data directory."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import quality
from courtcast.operators.column_profile import profile_integer_columns
from courtcast.session import session_settings
from courtcast.sources.catalog import CORE_TABLES, RAW_TABLES, Catalog
from courtcast.sources.stored import StoredTable
from courtcast.sources.workspace import checkpoint, create_scratch_dir

_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def unknown_team_ids(catalog: Catalog) -> DataFrame:
    table_names = ("teams", *quality.TEAM_COLUMNS)
    return quality.unknown_team_ids(
        dict(zip(table_names, catalog.tables(*table_names)))
    )


def _require_known_teams(unknown_ids: DataFrame) -> None:
    quality.fail_on_violations(
        unknown_ids.select("team_id"),
        "Games or entries name unlisted teams",
        quality.UNKNOWN_ID_PREVIEW_LIMIT,
    )


def validate_team_ids(
    catalog: Catalog, violations_table: StoredTable, *, strict: bool = False
) -> None:
    """Write the team ids missing from the teams table. With `strict`, raise if any exist, listing the ten smallest."""
    violations_table.replace(unknown_team_ids(catalog))
    if strict:
        _require_known_teams(violations_table.read())


def run_setup_check(
    spark: SparkSession,
    raw_dir: str,
    *,
    include_rankings: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load the raw tables and summarize each: row count, season range, and unknown or null team ids.

    Raises on a missing directory, file or required column, or a malformed record or value. Unknown team ids raise
    only with `strict`. The rankings table is by far the largest, so it is read only with `include_rankings`.
    """
    catalog = Catalog(spark, raw_dir, check_all_values=True)
    table_names = RAW_TABLES if include_rankings else CORE_TABLES
    tables = dict(zip(table_names, catalog.tables(*table_names)))
    if strict:
        _require_known_teams(unknown_team_ids(catalog))
    return quality.summarize_tables(tables)


def run_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile every integer column in the raw tables, including the rankings if present.

    Every value in these columns is cast, so 70.5 or abc fails the job with an error naming the file and column.
    """
    catalog = Catalog(spark, raw_dir)
    table_names = RAW_TABLES if "rankings" in catalog else CORE_TABLES
    # Whole-stage codegen fuses a wide table's casts into one method that is too large for the JVM to JIT-compile.
    with session_settings(spark, _CODEGEN_SETTINGS):
        return checkpoint(
            profile_integer_columns(
                dict(zip(table_names, catalog.tables(*table_names)))
            )
        )


def load_and_validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six raw tables as CSV, and run the setup check on that export."""
    raw_dir = create_scratch_dir(spark, "raw")
    Catalog(spark, data_dir).export_csv(RAW_TABLES, raw_dir)
    return run_setup_check(spark, raw_dir, include_rankings=True)


def _summary_sql(table: str, season: str = "season") -> str:
    id_columns = quality.TEAM_COLUMNS.get(table)
    id_checks = "NULL::BIGINT AS unknown_team_ids, NULL::BIGINT AS null_team_rows"
    if id_columns:
        id_checks = f"""
            (SELECT count(DISTINCT id) FROM (SELECT unnest([{", ".join(id_columns)}]) AS id FROM {table})
             WHERE id NOT IN (SELECT team_id FROM teams)) AS unknown_team_ids,
            count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in id_columns)}) AS null_team_rows"""
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, min({season})::BIGINT AS first_season,
               max({season})::BIGINT AS last_season, first_season || '-' || last_season AS season_span, {id_checks}
        FROM {table}"""


CATALOG_SUMMARY_SQL = " UNION ALL ".join(
    [
        _summary_sql("teams", "NULL::INT"),
        *map(_summary_sql, (*quality.TEAM_COLUMNS, "seasons", "rankings")),
    ]
)
