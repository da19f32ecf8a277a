"""Many-to-one joins that handle skew from hot keys, such as the pooled outside opponent or a popular team."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.sql import quoted
from courtcast.scaling.sizes import (
    has_small_inputs,
    has_small_checkpoints,
    get_shuffle_partitions,
)
from courtcast.sources.workspace import checkpoint

TEAM_PAIR_PREFIXES = {"team_a_id": "a_", "team_b_id": "b_"}
WINNER_LOSER_PREFIXES = {"w_team_id": "w_", "l_team_id": "l_"}

# A key with at least this many rows is hot. No key outside the top 1,000 can hold more than 0.1% of the rows.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.01


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    to: Mapping[str, str],
    *,
    key: str = "team_id",
    within: Sequence[str] = (),
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup`, which must be unique on `within` and `key`.

    `to` maps each join key column of `df` to the prefix for the lookup columns it adds, so
    `TEAM_PAIR_PREFIXES` looks up both teams in a game. `how` is "left" or "inner". If given, `tasks` overrides the
    session's shuffle partition count for shuffle joins of large inputs.

    The lookup is broadcast only if its measured size is small. Otherwise, hot keys are detected by sampling, their
    rows are salted across all reducers, and their lookup rows are replicated per salt. Sampling affects only
    partitioning, never the result. Small inputs cannot overload a task, so they skip sampling and salting.
    """
    value_columns = [
        name for name in lookup.columns if name != key and name not in within
    ]
    is_large, hot_hashes = not has_small_inputs(df), []
    if is_large and has_small_inputs(lookup) and not has_small_checkpoints(lookup):
        lookup = checkpoint(lookup)
    if has_small_checkpoints(lookup):
        lookup, tasks = F.broadcast(lookup), None
    elif is_large:
        hot_hashes = _find_hot_key_hashes(df, within, list(to))
    salt_columns = ["_salt"] if hot_hashes else []
    num_salts = get_shuffle_partitions(df)

    def is_hot_sql(column: str) -> str:
        return _key_hash_in_sql(within, column, hot_hashes)

    if hot_hashes:
        lookup = lookup.selectExpr(
            "*",
            f"explode(sequence(0, if({is_hot_sql(key)}, {num_salts - 1}, 0))) AS _salt",
        )
    for column, prefix in to.items():
        if hot_hashes:
            # Salting by partition ID spreads even exact duplicates and, unlike a random salt, is stable across retries.
            df = df.withColumn(
                "_salt",
                F.expr(
                    f"if({is_hot_sql(column)}, spark_partition_id() % {num_salts}, 0)"
                ),
            )
        aliases = (
            f"{quoted(name)} AS {quoted(prefix + name)}" for name in value_columns
        )
        right_df = lookup.selectExpr(
            *within, f"{key} AS {column}", *salt_columns, *aliases
        )
        if tasks and is_large:
            df, right_df = (
                side.repartition(tasks, *within, column, *salt_columns)
                for side in (df, right_df.hint("merge"))
            )
        df = df.join(right_df, [*within, column, *salt_columns], how)
    return df.drop("_salt") if hot_hashes else df


def join_lookup_on_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply `join_lookup` on join keys that have the same names on both sides."""
    return join_lookup(
        df, lookup, {keys[-1]: ""}, key=keys[-1], within=keys[:-1], how=how
    )


def join_partitioned_lookup(
    df: DataFrame,
    lookup: DataFrame,
    column: str,
    *,
    key: str = "team_id",
    within: Sequence[str] = (),
    tasks: int,
    distinct: bool = False,
) -> DataFrame:
    """Apply `join_lookup` on one `column` against a pre-partitioned lookup.

    `lookup` must be a `partitioned_checkpoint` with `tasks` partitions by `within` and `key`. It is not reshuffled:
    `df` is co-partitioned with it. Rows with hot keys would overload a partition, so they are joined separately to
    only the lookup rows they need. `df` is read more than once and should come from `checkpoint_for_sizing`.
    With `distinct`, the join's shuffle and sort are reused to deduplicate rows.
    """

    def join_subset(subset: DataFrame, lookup_subset: DataFrame) -> DataFrame:
        subset = (
            subset.repartition(tasks, *subset.columns).distinct()
            if distinct
            else subset
        )
        return join_lookup(
            subset, lookup_subset, {column: ""}, key=key, within=within, tasks=tasks
        )

    if has_small_checkpoints(lookup):
        return join_subset(df, lookup)
    keys = [*within, column]
    hot_hashes = _find_hot_key_hashes(df, within, [column])
    is_hot_sql = _key_hash_in_sql(within, column, hot_hashes)
    hot_lookup = checkpoint(lookup.filter(_key_hash_in_sql(within, key, hot_hashes)))
    non_hot_df = df.filter(f"NOT ({is_hot_sql})").repartition(tasks, *keys)
    if distinct:
        dedup_window = Window.partitionBy(
            *keys, *(name for name in df.columns if name not in keys)
        ).orderBy(column)
        non_hot_df = (
            non_hot_df.withColumn("_copy", F.row_number().over(dedup_window))
            .filter("_copy = 1")
            .drop("_copy")
        )
    joined = non_hot_df.join(
        lookup.withColumnRenamed(key, column).hint("merge"), keys, "left"
    )
    return joined.unionByName(join_subset(df.filter(is_hot_sql), hot_lookup))


def skew_safe_anti_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` with no match in `lookup`, handling hot keys. `lookup` must be unique on `keys`."""
    flagged = join_lookup_on_keys(df, lookup.selectExpr(*keys, "true AS _known"), keys)
    return flagged.filter("_known IS NULL").selectExpr(*map(quoted, df.columns))


def sample_for_hot_keys(df: DataFrame) -> DataFrame:
    """Return a sample large enough to detect hot keys."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def find_hot_keys(sample: DataFrame, column: str) -> list:
    """Return the hot values of `column` in a `sample_for_hot_keys` result, or in a DataFrame derived from one."""
    counts = (
        sample.groupBy(column)
        .count()
        .filter(f"count >= {HOT_KEY_ROWS * SAMPLE_FRACTION}")
    )
    return [
        row[column]
        for row in counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def _key_hash_in_sql(within: Sequence[str], column: str, hashes: Sequence[int]) -> str:
    return (
        f"{_key_hash_sql(within, column)} IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )


def _key_hash_sql(within: Sequence[str], column: str) -> str:
    # Cast to string so that equal int and bigint keys hash the same on both sides of the join.
    return f"xxhash64({', '.join(f'string({name})' for name in (*within, column))})"


def _find_hot_key_hashes(
    df: DataFrame, within: Sequence[str], columns: Sequence[str]
) -> list[int]:
    hashes_sql = ", ".join(_key_hash_sql(within, column) for column in columns)
    sample = sample_for_hot_keys(df.select(*within, *columns))
    return find_hot_keys(
        sample.selectExpr(f"explode(array({hashes_sql})) AS key_hash"), "key_hash"
    )
