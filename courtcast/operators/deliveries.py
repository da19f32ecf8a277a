"""Header validation and line parsing for delivered game CSV files. All parsing runs in the JVM."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from courtcast.functions import csv_lines
from courtcast.functions.games import HAS_BOTH_TEAM_IDS, GAME_KEY, TEAM_PAIR_EXPRS
from courtcast.functions.sql import exprs, first_matching_label, string
from courtcast.scaling.sizes import estimate_partition_count, get_cpu_bound_partitions
from courtcast.schemas import GAME_COLUMNS, RESULT_COLUMNS

LINE_KEY = ["file_id", "line_no"]
LINES_PER_CHUNK = 1_000

# Cast columns of the same type together as an array. 34 separate casts generate a method too large to compile.
_COLUMNS_BY_TYPE = {
    dtype: [name for name in GAME_COLUMNS if GAME_COLUMNS[name] == dtype]
    for dtype in ("int", "bigint", "string")
}


def _names(names: Iterable[str]) -> str:
    return f"array({', '.join(map(string, names))})"


def _with_header(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "*", f"{csv_lines.extract_header_line('csv_text')} AS header"
    ).selectExpr("*", f"coalesce({csv_lines.fields('header')}, array()) AS names")


def validate_headers(files: DataFrame) -> DataFrame:
    """Return each file's header status, the columns missing for loading and for features, and any extra columns."""
    status_expr = first_matching_label(
        {
            "rejected": "size(missing_for_load) > 0",
            "load_only": "size(missing_for_features) > 0",
        },
        "complete",
    )
    return (
        _with_header(files)
        .selectExpr(
            "file_id",
            f"array_except({_names(sorted(RESULT_COLUMNS))}, names) AS missing_for_load",
            f"array_except({_names(sorted(GAME_COLUMNS))}, names) AS missing_for_features",
            f"sort_array(array_except(names, {_names(GAME_COLUMNS)})) AS extra_columns",
        )
        .selectExpr("file_id", f"{status_expr} AS status", "* EXCEPT (file_id)")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after a valid header into a typed row, matching columns by name.

    Rejected rows include a `reason` and the raw `line`. Each file also produces one file-level row (`is_header`),
    with a reason if the whole file is rejected. Checkpoint the result before deriving multiple outputs from it.
    """
    # Keep only the header of a rejected file so that its body is never split into lines.
    numbered_lines = (
        _with_header(files)
        .selectExpr(
            "*", f"size(array_except({_names(RESULT_COLUMNS)}, names)) = 0 AS loadable"
        )
        .selectExpr(
            "file_id",
            "file_name",
            "delivered_at",
            "loadable",
            f"if(loadable, {csv_lines.header_line_no('csv_text')}, 1) AS header_line_no",
            "size(names) AS width",
            *(
                f"transform({_names(columns)}, name -> int(array_position(names, name)) - 1) AS {dtype}_places"
                for dtype, columns in _COLUMNS_BY_TYPE.items()
            ),
            f"if(loadable, {csv_lines.lines('csv_text')}, array(header)) AS lines",
        )
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (position, line)")
        .selectExpr(
            "* EXCEPT (position, header_line_no)",
            "position + 1 AS line_no",
            "line_no = header_line_no AS is_header",
        )
        .filter("is_header OR (line_no > header_line_no AND line != '')")
    )
    cell_expr = f"if(get(fields, place) IN ({', '.join(map(string, csv_lines.NULL_TOKENS))}), NULL, get(fields, place))"
    return (
        # Repartition by chunk to avoid skew, since one file may contain most of the lines.
        numbered_lines.repartition(
            get_cpu_bound_partitions(files),
            "file_id",
            *exprs(f"line_no DIV {LINES_PER_CHUNK}"),
        )
        .selectExpr("*", f"{csv_lines.fields('line')} AS fields")
        .selectExpr(
            "*",
            *(
                f"transform({dtype}_places, place -> {cell_expr}) AS {dtype}_cells"
                for dtype in _COLUMNS_BY_TYPE
            ),
        )
        .selectExpr(
            "*",
            *(
                f"try_cast({dtype}_cells AS array<{dtype}>) AS {dtype}_values"
                for dtype in _COLUMNS_BY_TYPE
            ),
        )
        .selectExpr("*", f"{_rejection_reason_expr()} AS reason")
        .selectExpr(
            *LINE_KEY,
            "file_name",
            "delivered_at",
            "is_header",
            "reason",
            "if(reason IS NULL, NULL, line) AS line",
            *(f"{_parsed_value_expr(name)} AS {name}" for name in GAME_COLUMNS),
        )
    )


def _parsed_value_expr(column: str) -> str:
    dtype = GAME_COLUMNS[column]
    return f"{dtype}_values[{_COLUMNS_BY_TYPE[dtype].index(column)}]"


def _rejection_reason_expr() -> str:
    # Casts tolerate whitespace and a plus sign. The regex rejects those, leaving only digits with an optional minus.
    bad_number_condition = " OR ".join(
        f"concat_ws('', {dtype}_cells) RLIKE '[^-0-9]'"
        f" OR size(array_compact({dtype}_values)) < size(array_compact({dtype}_cells))"
        for dtype in ("int", "bigint")
    )
    file_reason_expr = first_matching_label(
        {"no_header": "line IS NULL", "missing_columns": "NOT loadable"}
    )
    line_reason_expr = first_matching_label(
        {
            "broken_quoting": "fields IS NULL",
            "wrong_field_count": "size(fields) != width",
            "bad_number": bad_number_condition,
            "no_date": f"{_parsed_value_expr('season')} IS NULL OR {_parsed_value_expr('day_num')} IS NULL",
        }
    )
    return f"if(is_header, {file_reason_expr}, {line_reason_expr})"


def get_accepted_games(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    return parsed.filter("NOT is_header AND reason IS NULL").select(
        *LINE_KEY, *GAME_COLUMNS, *extra_columns
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected lines and files. File-level rejections have a null line number."""
    return parsed.filter("reason IS NOT NULL").selectExpr(
        "file_id", "if(is_header, NULL, line_no) AS line_no", "reason", "line"
    )


def build_ledger_entries(parsed: DataFrame) -> DataFrame:
    """Summarize each file's load status, accepted and rejected line counts, and accepted day range."""
    is_accepted = "NOT is_header AND reason IS NULL"
    return parsed.groupBy("file_id", "file_name", "delivered_at").agg(
        *exprs(
            "if(bool_or(is_header AND reason IS NOT NULL), 'rejected', 'loaded') AS status",
            f"count_if({is_accepted}) AS accepted_rows",
            "count_if(NOT is_header AND reason IS NOT NULL) AS rejected_lines",
            f"min(day_num) FILTER (WHERE {is_accepted}) AS first_day",
            f"max(day_num) FILTER (WHERE {is_accepted}) AS last_day",
        )
    )


def get_lines_missing_team_id(parsed: DataFrame) -> DataFrame:
    """Return well-formed lines with a missing team id, using the same schema as `get_rejected_records`."""
    return (
        get_accepted_games(parsed)
        .filter(f"NOT ({HAS_BOTH_TEAM_IDS})")
        .selectExpr(
            *LINE_KEY,
            "'null_team' AS reason",
            f"to_csv(struct({', '.join(GAME_COLUMNS)})) AS line",
        )
    )


def find_new_games(parsed: DataFrame, known_games: DataFrame) -> DataFrame:
    """Return games not in `known_games`, deduplicated by keeping the earliest delivered line."""
    # A full parsed row is about eight times as wide as a key.
    num_partitions = max(
        estimate_partition_count(parsed, 8), estimate_partition_count(known_games)
    )
    known_keys = (
        known_games.selectExpr("season", "day_num", *TEAM_PAIR_EXPRS)
        .repartition(num_partitions, *GAME_KEY)
        .distinct()
    )
    return (
        get_accepted_games(parsed, "delivered_at")
        .filter(HAS_BOTH_TEAM_IDS)
        .selectExpr("*", *TEAM_PAIR_EXPRS)
        .repartition(num_partitions, *GAME_KEY)
        .groupBy(GAME_KEY)
        .agg(
            *exprs(
                f"min(struct(delivered_at, {', '.join([*LINE_KEY, *GAME_COLUMNS])})) AS earliest"
            )
        )
        .join(known_keys.hint("merge"), GAME_KEY, "left_anti")
        .select("earliest.*")
        .drop("delivered_at")
    )
