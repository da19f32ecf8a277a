"""Helpers for building SQL literals, identifiers and expression strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL strings to Columns for `agg`, which has no `selectExpr`-style variant."""
    return [F.expr(sql_expr) for sql_expr in sql_exprs]


def double(value: float) -> str:
    """Format a finite number as an exact double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def uniform(*columns: str) -> str:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across reruns and task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(columns)}), 11) / {double(2**53)})"


def matching_labels(conditions: dict[str, str]) -> str:
    """Build an array of the labels whose condition is true, in the given order."""
    labels = ", ".join(
        f"if({condition}, {string(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({labels}))"


def first_matching_label(
    conditions: dict[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {string(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {'NULL' if otherwise is None else string(otherwise)} END"


def case_by_key(key: str, branches: dict[int, str]) -> str:
    """Build a CASE expression that selects a branch by integer key. Unmatched keys evaluate to null."""
    when_clauses = " ".join(
        f"WHEN {int(value)} THEN {result}" for value, result in branches.items()
    )
    return f"CASE {key} {when_clauses} END" if branches else "NULL"
