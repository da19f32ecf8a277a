"""Lossless writes and strict, name-based reads of CSV files with headers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.csv_lines import NULL_TOKENS
from courtcast.functions.sql import exprs, quoted, string
from courtcast.schemas import TableSchema, require_columns
from courtcast.sources.files import Location

# Files with multiline values are not splittable, so cap each file at a size that suits one task.
ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    # With Unicode noncharacters as the null marker, an empty field reads as null while "" stays an empty string.
    "nullValue": chr(0xFFFF) + "null" + chr(0xFFFE),
    # Fail on records with the wrong field count, which Spark detects only when column pruning is disabled.
    "mode": "FAILFAST",
    "columnPruning": False,
}

_FILE_NAME_COLUMN = "_metadata.file_name"
# Matches a line whose quoted fields are all closed. A quote inside an unquoted field is treated as a literal.
_COMPLETE_RECORD_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)(?:,|\z))++\z'
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    *,
    rename: Callable[[str], str] = str,
    text_nulls: Sequence[str] = NULL_TOKENS,
    check_all_values: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, matching columns to the schema by header name.

    Spark applies an explicit schema by position, so fields are read as strings and then cast. Integers may be
    formatted like 70.0, and extra columns are preserved. `rename` maps header aliases to schema column names, and
    `text_nulls` lists the null tokens for string columns. If `line_no` is optional and absent from the files, it is
    generated in order of file name, then row position.

    Large files are split across tasks unless they contain multiline records. Invalid quoting, a wrong field count or
    a malformed value raises an error that names the file. Only the columns a job uses are cast and validated, unless
    `check_all_values` is set.
    """
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"Input not found: {path}")

    def read_raw(multiline: bool) -> DataFrame:
        # For a directory, fail on mismatched headers rather than matching columns by position.
        return spark.read.options(**READ_OPTIONS).csv(
            str(path),
            multiLine=multiline,
            enforceSchema=location.is_file(),
            unescapedQuoteHandling="RAISE_ERROR",
        )

    multiline_files = _find_multiline_files(spark, str(path))
    raw_df = read_raw(multiline=bool(multiline_files) or "line_no" in schema.optional)
    source_cols = {
        name if rename(name) in raw_df.columns else rename(name): quoted(name)
        for name in raw_df.columns
    }
    dtypes = {
        name: dtype for name, dtype in schema.types.items() if name in source_cols
    }
    column_exprs = {
        name: _cast_field_sql(source_cols[name], dtype, text_nulls)
        for name, dtype in dtypes.items()
    }
    column_exprs |= {
        name: _cast_field_sql(source_cols[name], schema.others)
        for name in source_cols
        if name not in dtypes
    }
    if "line_no" in schema.optional and "line_no" not in column_exprs:
        column_exprs["line_no"] = line_number_sql(
            location, f"monotonically_increasing_id() % {_ROWS_PER_TASK}L"
        )

    def apply_schema(df: DataFrame) -> DataFrame:
        for dtype in (
            sorted(set(dtypes.values()) - {"string"}) if check_all_values else ()
        ):
            df = df.filter(
                _validate_casts_sql(
                    [source_cols[name] for name in dtypes if dtypes[name] == dtype],
                    dtype,
                )
            )
        return df.selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
        )

    if multiline_files and "line_no" not in schema.optional:
        is_multiline = F.col(_FILE_NAME_COLUMN).isin(multiline_files)
        typed_df = apply_schema(raw_df.filter(is_multiline)).union(
            apply_schema(read_raw(multiline=False).filter(~is_multiline))
        )
    else:
        typed_df = apply_schema(raw_df)
    require_columns(typed_df, schema.required, str(path))
    return typed_df


def line_number_sql(location: Location, row_index_expr: str) -> str:
    """Return SQL for a 1-based line number, ordered by file name and then row index. The sequence may have gaps."""
    if location.is_file():
        return f"{row_index_expr} + 1"
    file_names = ", ".join(map(string, location.children()))
    file_name_expr = f"url_decode(replace({_FILE_NAME_COLUMN}, '+', '%2B'))"
    return f"(array_position(array({file_names}), {file_name_expr}) - 1) * {_ROWS_PER_TASK}L + {row_index_expr} + 1"


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the names of files with multiline records. Raise ValueError if a file has invalid quoting."""

    def is_record_sql(prefix: str = "", suffix: str = "") -> str:
        return (
            f"concat('{prefix}', value, '{suffix}') RLIKE r'{_COMPLETE_RECORD_PATTERN}'"
        )

    # A fragment of a multiline record parses as a full record once the missing quotes are added at either end.
    is_fragment = " OR ".join(
        is_record_sql(prefix, suffix) for prefix in ("", '"') for suffix in ("", '"')
    )
    quote_count = """sum(length(value) - length(replace(value, '"')))"""
    quoted_lines_df = spark.read.text(path).filter(F.col("value").contains('"'))
    if quoted_lines_df.filter(f"NOT {is_record_sql()}").isEmpty():
        return []
    files = (
        quoted_lines_df.groupBy(_FILE_NAME_COLUMN)
        .agg(
            *exprs(
                f"bool_and({is_record_sql()}) AS splittable",
                f"bool_and({is_fragment}) AND {quote_count} % 2 = 0 AS sound",
            )
        )
        .filter("NOT splittable")
        .collect()
    )
    if malformed_files := sorted(file.file_name for file in files if not file.sound):
        raise ValueError(
            f"{path} has an unclosed or misplaced quote in {', '.join(malformed_files)}"
        )
    return [file.file_name for file in files]


def _cast_field_sql(
    field: str, dtype: str, text_nulls: Sequence[str] = (), name: str | None = None
) -> str:
    """Return SQL that casts `field` to `dtype`. `name` is a SQL expression for the column name in error messages."""
    expr = field
    null_tokens = text_nulls if dtype == "string" else NULL_TOKENS
    if dtype in ("int", "bigint"):
        # Strip the common ".0" suffix with substr, which is much cheaper than the regex.
        expr = rf"""CASE
            WHEN endswith({field}, '.0') THEN substr({field}, 1, length({field}) - 2)
            WHEN contains({field}, '.') THEN regexp_replace({field}, r'\.0*\z', '')
            ELSE {field} END"""
    if dtype != "string":
        error_msg = f"concat({_FILE_NAME_COLUMN}, ' has no {dtype} in column ', {name or string(field)}, ': ', {field})"
        expr = f"coalesce(try_cast({expr} AS {dtype}), raise_error({error_msg}))"
    return (
        f"if({field} NOT IN ({', '.join(map(string, null_tokens))}), {expr}, NULL)"
        if null_tokens
        else expr
    )


def _validate_casts_sql(fields: Sequence[str], dtype: str) -> str:
    """Return a SQL predicate that raises an error if any field cannot be cast to `dtype`, and is otherwise true."""
    cast_expr = _cast_field_sql(
        "field", dtype, name=f"array({', '.join(map(string, fields))})[place]"
    )
    return f"size(transform(array({', '.join(fields)}), (field, place) -> {cast_expr})) > 0"
