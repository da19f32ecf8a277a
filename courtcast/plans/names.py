"""Reports on team names: name lookup, fuzzy matching and entity resolution of team ids."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions.text import WHITE_SPACE
from courtcast.operators import identities, lookalikes, suggestions, teams
from courtcast.plans.features import DEDUPLICATED_TEAMS_SQL
from courtcast.sources.catalog import open_tables


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team, with its first listed name, its aliases and whether that name resolves to it."""
    return teams.build_team_directory(*open_tables(spark, data_dir, "teams"))


def resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested name or id to a team, ignoring case."""
    return teams.resolve_requested_teams(
        *open_tables(spark, data_dir, "matchup_requests", "teams")
    )


def suggest_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three similar names from the teams table for each unresolved name in the requests."""
    requests, teams_df = open_tables(spark, data_dir, "matchup_requests", "teams")
    suggestions_df = suggestions.suggest_for_unresolved_names(
        teams.get_requested_team_texts(requests), teams_df
    )
    return suggestions_df.selectExpr("team_text", "inline(matches)")


def approx_most_requested_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently requested teams."""
    return teams.find_most_requested_teams(
        *open_tables(spark, data_dir, "matchup_requests", "teams")
    )


def approx_lookalike_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of teams with names similar enough to be confused in requests."""
    return lookalikes.find_similar_team_names(*open_tables(spark, data_dir, "teams"))


def reconcile_team_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team id to its canonical club, with the evidence for merging it or keeping it separate."""
    return identities.reconcile_team_ids(
        *open_tables(spark, data_dir, "teams", "regular_games", "holdout_games")
    )


def _casefold_sql(text_expr: str) -> str:
    # DuckDB has no case folding; this expression is equivalent for Latin letters.
    return f"replace(lower({text_expr}), 'ß', 'ss')"


def _resolution_sql(team_texts_sql: str) -> str:
    return f"""
        WITH listed AS ({DEDUPLICATED_TEAMS_SQL}),
        names AS (
            SELECT {_casefold_sql("team_name")} AS folded, max_by(team_id, line_no) AS named_id
            FROM teams WHERE team_name IS NOT NULL GROUP BY 1
        ),
        typed AS (
            SELECT team_text, count(*) AS mentions,
                   trim(team_text, {" || ".join(f"chr({ord(space)})" for space in WHITE_SPACE)}) AS stripped,
                   regexp_full_match(stripped, '[0-9]+') AS is_id
            FROM ({team_texts_sql}) WHERE team_text IS NOT NULL GROUP BY team_text
        )
        SELECT team_text, if(team_id IS NULL, 'unknown_', 'by_') || if(is_id, 'id', 'name') AS status,
               team_id, team_name, mentions
        FROM typed LEFT JOIN names ON folded = {_casefold_sql("stripped")}
        LEFT JOIN listed ON team_id = if(is_id, try_cast(stripped AS BIGINT), named_id)
    """


RESOLVED_NAMES_SQL = _resolution_sql(
    "SELECT unnest([team_a, team_b]) AS team_text FROM matchup_requests"
)

TEAM_DIRECTORY_SQL = f"""
    SELECT f.team_id, f.team_name, f.league_id, f.first_d1_season, f.last_d1_season, count(*) AS listings,
           coalesce(list_sort(list(DISTINCT t.team_name)
                    FILTER (t.team_name IS NOT NULL AND t.team_name IS DISTINCT FROM f.team_name)), []) AS other_names,
           coalesce(bool_or(r.status = 'by_name' AND r.team_id = f.team_id), false) AS found_by_name
    FROM ({DEDUPLICATED_TEAMS_SQL}) f JOIN teams t USING (team_id)
    LEFT JOIN ({_resolution_sql("SELECT team_name AS team_text FROM teams")}) r ON r.team_text = f.team_name
    GROUP BY 1, 2, 3, 4, 5
"""

MOST_REQUESTED_TEAMS_SQL = f"""
    SELECT row_number() OVER (ORDER BY sum(mentions) DESC, team_id)::INT AS place, team_id,
           sum(mentions)::BIGINT AS estimated_mentions, sum(sum(mentions)) OVER ()::BIGINT AS total_mentions
    FROM ({RESOLVED_NAMES_SQL}) WHERE team_id IS NOT NULL GROUP BY team_id QUALIFY place <= 100
"""
