"""Data quality checks for input tables. Each returns a DataFrame; `fail_on_violations` raises on any violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.games import (
    HAS_BOTH_TEAM_IDS,
    GAME_KEY,
    TEAM_PAIR_EXPRS,
    HAS_DISTINCT_TEAMS,
)
from courtcast.functions.sql import exprs, matching_labels, string
from courtcast.operators.tables import union_by_name
from courtcast.operators.team_games import unpivot_non_null_teams
from courtcast.scaling.lookup import join_lookup_on_keys
from courtcast.scaling.sizes import estimate_partition_count, checkpoint_for_sizing
from courtcast.schemas import GAME_COLUMNS, STAT_COLUMNS, TEAM_SEASON_KEY

UNKNOWN_ID_PREVIEW_LIMIT = 10

# Foreign keys to the teams table, by table. Rankings are exempt and may reference any team.
TEAM_COLUMNS = {
    "regular_games": ("w_team_id", "l_team_id"),
    "tourney_games": ("w_team_id", "l_team_id"),
    "tourney_entries": ("team_id",),
}

# The join key and value column of each lookup table.
LOOKUP_KEYS = {
    "teams": (("team_id",), "team_name"),
    "tourney_entries": (("season", "team_id"), "seed_code"),
    "rankings": (
        ("season", "ranking_day_num", "team_id", "system_name"),
        "ordinal_rank",
    ),
}


def _either_side_sql(condition: str) -> str:
    return " OR ".join(condition.replace("@", prefix) for prefix in ("w_", "l_"))


# Bitwise OR of all statistics: null if any is null, otherwise negative if any is negative.
_ALL_STATS = f"({' | '.join(STAT_COLUMNS)})"

# Predicates that mark a game row as invalid. A predicate that evaluates to null is not a violation.
BOX_SCORE_RULES = {
    "null_team": _either_side_sql("@team_id IS NULL"),
    "same_team": "w_team_id = l_team_id",
    "null_score": _either_side_sql("@score IS NULL"),
    "not_winning": "w_score <= l_score",
    "bad_location": "w_loc IS NULL OR w_loc NOT IN ('H', 'A', 'N')",
    "null_stat": f"{_ALL_STATS} IS NULL",
    "negative": f"least(w_score, l_score, num_ot, {', '.join(STAT_COLUMNS)}) < 0",
    "made_over_attempted": _either_side_sql(
        "@fgm > @fga OR @fgm3 > @fga3 OR @ftm > @fta"
    ),
    "points_mismatch": _either_side_sql("@score != 2L * @fgm + @fgm3 + @ftm"),
}


def fail_on_violations(
    violations: DataFrame, message: str, max_examples: int = 5
) -> None:
    """Raise a ValueError if there are violations, listing the first `max_examples` rows sorted by all columns."""
    examples = violations.orderBy(violations.columns).limit(max_examples).collect()
    if examples:
        examples_text = "; ".join(", ".join(map(str, row)) for row in examples)
        raise ValueError(
            f"{message} ({', '.join(violations.columns)}): {examples_text}"
        )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*keys).agg(*exprs("count(*) AS row_count")).filter("row_count > 1")
    )


def find_duplicate_lookup_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys in the `LOOKUP_KEYS` tables, which would fan out a join, and flag conflicting values."""

    def find_table_duplicates(name: str) -> DataFrame:
        keys, value_column = LOOKUP_KEYS[name]
        return (
            tables[name]
            # Nearly all keys are unique, so map-side aggregation would only hold a scan task's entire input in memory.
            .repartition(estimate_partition_count(tables[name]), *keys)
            .groupBy(*keys, value_column)
            .agg(*exprs("count(*) AS copies"))
            .groupBy(*keys)
            .agg(*exprs("sum(copies) AS row_count", "count(*) AS distinct_values"))
            .filter("row_count > 1")
            .selectExpr(
                f"{string(name)} AS table_name",
                f"concat_ws('/', {', '.join(keys)}) AS key_text",
                "row_count",
                "distinct_values",
                "distinct_values > 1 AS conflicting",
            )
        )

    return union_by_name([find_table_duplicates(name) for name in tables])


def unpivot_team_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the `TEAM_COLUMNS` tables to one row per source row and team column.

    `opens_row` flags the first reference of each source row; `opens_faulty_row` does so for rows with a null team id.
    """

    def unpivot_table(name: str, columns: Sequence[str]) -> DataFrame:
        has_null_sql = " OR ".join(f"{column} IS NULL" for column in columns)
        return (
            tables[name]
            .selectExpr(
                "season",
                f"{has_null_sql} AS has_null",
                f"posexplode(array({', '.join(columns)})) AS (side, team_id)",
            )
            .selectExpr(
                f"{string(name)} AS table_name",
                "season",
                "team_id",
                "side = 0 AS opens_row",
                "side = 0 AND has_null AS opens_faulty_row",
            )
        )

    return union_by_name(
        [unpivot_table(name, columns) for name, columns in TEAM_COLUMNS.items()]
    )


def unknown_team_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ids in games or entries that are missing from the teams table, with reference counts and season range."""
    return (
        unpivot_team_references(tables)
        .filter("team_id IS NOT NULL")
        .groupBy("team_id")
        .agg(
            *exprs(
                "count_if(table_name = 'regular_games') AS regular_refs",
                "count_if(table_name = 'tourney_games') AS tourney_refs",
                "count_if(table_name = 'tourney_entries') AS entry_refs",
                "min(season) AS first_season",
                "max(season) AS last_season",
            )
        )
        .join(tables["teams"].select("team_id").distinct(), "team_id", "left_anti")
    )


def with_preview_flag(
    unknown_ids: DataFrame, limit: int = UNKNOWN_ID_PREVIEW_LIMIT
) -> DataFrame:
    """Add `in_preview` to flag the `limit` smallest ids, which are the ones shown in error messages."""
    preview = (
        unknown_ids.orderBy("team_id")
        .limit(limit)
        .selectExpr("team_id", "true AS in_preview")
    )
    return unknown_ids.join(F.broadcast(preview), "team_id", "left").fillna(
        {"in_preview": False}
    )


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and season range, plus unknown and null team id counts for games and entries.

    The large tables are scanned only once, which matters for CSV sources.
    """
    known_teams = (
        tables["teams"]
        .select("team_id")
        .distinct()
        .selectExpr("team_id", "true AS listed")
    )
    reference_stats = (
        unpivot_team_references(tables)
        .groupBy("table_name", "team_id")
        .agg(
            *exprs(
                "count_if(opens_row) AS row_count",
                "count_if(opens_faulty_row) AS null_team_rows",
                "min(season) AS first_season",
                "max(season) AS last_season",
            )
        )
        .join(known_teams, "team_id", "left")
        .selectExpr(
            "* EXCEPT (team_id, listed)",
            "bigint(team_id IS NOT NULL AND listed IS NULL) AS unknown_team_ids",
        )
    )

    def summarize_table(name: str) -> DataFrame:
        season_sql = "NULL" if name == "teams" else "season"
        return tables[name].selectExpr(
            f"{string(name)} AS table_name",
            "count(*) AS row_count",
            f"min(bigint({season_sql})) AS first_season",
            f"max(bigint({season_sql})) AS last_season",
        )

    # Add a zero-count row per table so that empty tables still appear in the summary.
    zero_counts = (
        tables["teams"]
        .sparkSession.range(1)
        .selectExpr(
            f"explode(array({', '.join(map(string, TEAM_COLUMNS))})) AS table_name",
            *(
                f"0L AS {column}"
                for column in ("row_count", "unknown_team_ids", "null_team_rows")
            ),
        )
    )
    other_table_stats = union_by_name(
        [summarize_table(name) for name in tables if name not in TEAM_COLUMNS]
    )
    return (
        reference_stats.unionByName(zero_counts, allowMissingColumns=True)
        .unionByName(other_table_stats, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *exprs(
                "sum(row_count) AS row_count",
                "min(first_season) AS first_season",
                "max(last_season) AS last_season",
                "concat(min(first_season), '-', max(last_season)) AS season_span",
                "sum(unknown_team_ids) AS unknown_team_ids",
                "sum(null_team_rows) AS null_team_rows",
            )
        )
    )


def with_rule_violations(game_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the game tables, adding `table_name` and the violated `BOX_SCORE_RULES` as `broken_rules`."""
    labeled_tables = [
        games.selectExpr(f"{string(name)} AS table_name", *GAME_COLUMNS)
        for name, games in game_tables.items()
    ]
    return union_by_name(labeled_tables).selectExpr(
        "*", f"{matching_labels(BOX_SCORE_RULES)} AS broken_rules"
    )


def find_invalid_games(game_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows that violate a rule. One predicate covers two rules to keep the filter small enough to compile."""
    predicates = BOX_SCORE_RULES | {
        "null_stat": f"({_ALL_STATS} >= 0) IS NOT TRUE",
        "negative": "least(w_score, l_score, num_ot) < 0",
    }
    return with_rule_violations(game_tables).filter(" OR ".join(predicates.values()))


def count_rule_violations(
    game_tables: Mapping[str, DataFrame], invalid_games: DataFrame
) -> DataFrame:
    """Count violations per table, season and rule, alongside the total row count for that table and season."""
    keys = ["table_name", "season"]
    row_counts = (
        with_rule_violations(game_tables)
        .groupBy(keys)
        .agg(*exprs("count(*) AS season_rows"))
    )
    return (
        invalid_games.selectExpr(*keys, "explode(broken_rules) AS rule_name")
        .groupBy(*keys, "rule_name")
        .agg(*exprs("count(*) AS bad_rows"))
        .join(row_counts, keys)
    )


def find_duplicate_games(games: DataFrame) -> DataFrame:
    """Find duplicate games and flag conflicting winners or scores.

    Duplicates are rare, so they are detected on the four key columns alone and only those rows are compared in full.
    """
    keyed_games = games.filter(HAS_BOTH_TEAM_IDS).selectExpr(
        *GAME_COLUMNS, *TEAM_PAIR_EXPRS
    )
    versions = (
        join_lookup_on_keys(
            keyed_games,
            checkpoint_for_sizing(find_duplicate_keys(keyed_games, GAME_KEY)),
            GAME_KEY,
            "inner",
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(STAT_COLUMNS)})",
            f"to_json(struct({', '.join(STAT_COLUMNS)})) AS stats",
        )
        .distinct()
    )
    score_conflict_sql = " OR ".join(
        f"NOT (min({score}) <=> max({score})) OR count({score}) NOT IN (0, count(*))"
        for score in ("w_score", "l_score")
    )
    return versions.groupBy(GAME_KEY).agg(
        *exprs(
            "max(row_count) AS reports",
            "count(*) AS versions",
            "min(w_team_id) != max(w_team_id) AS winner_disputed",
            f"{score_conflict_sql} AS score_disputed",
        )
    )


def find_knockout_violations(tourney_games: DataFrame, entries: DataFrame) -> DataFrame:
    """Find teams whose results are impossible in a single-elimination tournament, indicating a bad training label.

    The rules are 'not_entered', 'twice_in_a_day', 'lost_twice' and 'played_after_loss'. Results are
    deduplicated first.
    """
    tourney_records = (
        unpivot_non_null_teams(
            tourney_games.filter(HAS_DISTINCT_TEAMS), "day_num", "opponent_id", "won"
        )
        .distinct()
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                "count(*) AS games",
                "count_if(won = 0) AS losses",
                "count(DISTINCT day_num) AS days",
                "min(day_num) FILTER (WHERE won = 0) AS first_loss_day",
                "max(day_num) AS last_day",
            )
        )
    )
    rules = {
        "not_entered": "entered IS NULL",
        "twice_in_a_day": "games > days",
        "lost_twice": "losses > 1",
        "played_after_loss": "last_day > first_loss_day",
    }
    return (
        tourney_records.join(
            entries.select(TEAM_SEASON_KEY)
            .distinct()
            .selectExpr("*", "true AS entered"),
            TEAM_SEASON_KEY,
            "left",
        )
        .filter(" OR ".join(rules.values()))
        .selectExpr(
            "* EXCEPT (days, entered)", f"{matching_labels(rules)} AS broken_rules"
        )
    )
