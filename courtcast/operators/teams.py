"""Deduplicate the teams table and resolve user-entered names or ids against it.

The table may contain duplicate ids and names. An id takes its attributes from its first row; a name resolves to
its last row.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.sql import exprs, first_matching_label
from courtcast.functions.text import casefold, is_digits, strip
from courtcast.scaling.lookup import join_lookup, join_lookup_on_keys
from courtcast.scaling.sizes import checkpoint_for_sizing
from courtcast.schemas import require_columns
from courtcast.sources.workspace import checkpoint


def _with_line_numbers(teams: DataFrame) -> DataFrame:
    """Add a `line_no` sort key of (id, name) if the column is missing."""
    return (
        teams
        if "line_no" in teams.columns
        else teams.selectExpr("*", "struct(team_id, team_name) AS line_no")
    )


def deduplicate_teams(teams: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by team id, taking `columns` from the first row even if they are null."""
    require_columns(teams, ["team_id", "team_name", *columns], "teams")
    return (
        _with_line_numbers(teams)
        .groupBy("team_id")
        .agg(*exprs(*(f"min_by({name}, line_no) AS {name}" for name in columns)))
    )


def with_team_names(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `team_a_name` and `team_b_name` after their id columns. Names are null for unknown ids."""
    names = deduplicate_teams(teams, "team_name").withColumnRenamed("team_name", "name")
    column_order = list(pairs.columns)
    for side in ("team_a", "team_b"):
        column_order.insert(column_order.index(f"{side}_id") + 1, f"{side}_name")
    return join_lookup(
        pairs, names, {"team_a_id": "team_a_", "team_b_id": "team_b_"}
    ).select(column_order)


def build_name_lookup(teams: DataFrame) -> DataFrame:
    """Map each distinct case-folded name (`folded`) to the id and original spelling from its last row."""
    return (
        _with_line_numbers(teams)
        .filter("team_name IS NOT NULL")
        .selectExpr(
            "line_no", "team_id", "team_name", f"{casefold('team_name')} AS folded"
        )
        .groupBy("folded")
        .agg(
            *exprs(
                "max_by(team_id, line_no) AS team_id",
                "max_by(team_name, line_no) AS team_name",
            )
        )
    )


def build_team_index(teams: DataFrame) -> DataFrame:
    """Build a lookup table from `search_key` to the team's `id` and `name`.

    Ids and names share one key space, so that resolving a text takes a single join.
    """
    unique_teams = deduplicate_teams(teams, "team_name")
    by_name = join_lookup_on_keys(
        build_name_lookup(teams).drop("team_name"), unique_teams, ["team_id"]
    )
    value_exprs = ("team_id AS id", "team_name AS name")
    return unique_teams.selectExpr(
        "concat('#', team_id) AS search_key", *value_exprs
    ).unionByName(by_name.selectExpr("concat('=', folded) AS search_key", *value_exprs))


def resolve_teams(
    df: DataFrame, team_index: DataFrame, prefixes: Mapping[str, str]
) -> DataFrame:
    """For each text column in `prefixes`, add the matching team's `id` and `name` under that column's prefix.

    Values are stripped first. All-digit values match only ids; anything else matches names case-insensitively.
    """
    # Strip in a separate projection so Spark does not re-evaluate it for every reference in the key expression.
    stripped = df.selectExpr(
        "*", *(f"{strip(f'string({column})')} AS _{column}" for column in prefixes)
    )
    keyed = stripped.selectExpr(
        *df.columns,
        *(f"{_search_key_sql(f'_{column}')} AS _{column}" for column in prefixes),
    )
    join_keys = {f"_{column}": prefix for column, prefix in prefixes.items()}
    return join_lookup(keyed, team_index, join_keys, key="search_key").drop(*join_keys)


def _search_key_sql(column: str) -> str:
    return f"if({is_digits(column)}, concat('#', try_cast({column} AS bigint)), concat('=', {casefold(column)}))"


def get_requested_team_texts(requests: DataFrame) -> DataFrame:
    """Unpivot the requests' non-null `team_a` and `team_b` values into a `team_text` column."""
    return requests.selectExpr("explode(array(team_a, team_b)) AS team_text").filter(
        "team_text IS NOT NULL"
    )


def resolve_requested_teams(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each distinct requested `team_text` with its resolution status, matched team and mention count."""
    text_counts = checkpoint_for_sizing(
        get_requested_team_texts(requests)
        .groupBy("team_text")
        .agg(*exprs("count(*) AS mentions"))
    )
    is_id = is_digits(strip("team_text"))
    status_expr = first_matching_label(
        {
            "unknown_id": f"team_id IS NULL AND {is_id}",
            "unknown_name": "team_id IS NULL",
            "by_id": is_id,
        },
        "by_name",
    )
    return resolve_teams(
        text_counts, build_team_index(teams), {"team_text": "team_"}
    ).selectExpr(
        "team_text", f"{status_expr} AS status", "team_id", "team_name", "mentions"
    )


def find_most_requested_teams(
    requests: DataFrame, teams: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` teams by mention count. Aggregating texts before resolving them makes exact counts cheap."""
    mention_counts = checkpoint(
        resolve_requested_teams(requests, teams)
        .filter("team_id IS NOT NULL")
        .groupBy("team_id")
        .agg(*exprs("sum(mentions) AS estimated_mentions"))
    )
    total_mentions = mention_counts.selectExpr(
        "coalesce(sum(estimated_mentions), 0)"
    ).first()[0]
    return (
        mention_counts.orderBy(F.desc("estimated_mentions"), "team_id")
        .limit(top_n)
        .selectExpr(
            "row_number() OVER (ORDER BY estimated_mentions DESC, team_id) AS place",
            "team_id",
            "estimated_mentions",
            f"{total_mentions}L AS total_mentions",
        )
    )


def build_team_directory(teams: DataFrame) -> DataFrame:
    """Return one row per team with its first row's attributes, its aliases and whether its name resolves to it."""
    attribute_columns = ("team_name", "league_id", "first_d1_season", "last_d1_season")
    entries = teams.groupBy("team_id").agg(
        *exprs(
            *(f"min_by({name}, line_no) AS {name}" for name in attribute_columns),
            "count(*) AS listings",
            "collect_set(team_name) AS names",
        )
    )
    return resolve_teams(
        entries, build_team_index(teams), {"team_name": "found_"}
    ).selectExpr(
        "team_id",
        *attribute_columns,
        "listings",
        "sort_array(array_except(names, array(team_name))) AS other_names",
        f"found_id <=> team_id AND NOT {is_digits(strip('team_name'))} AS found_by_name",
    )
