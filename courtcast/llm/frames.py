"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from courtcast.session import SHUFFLE_CLEANUP_SETTINGS, session_settings
from courtcast.sources.workspace import checkpoint, write_scratch_table


def wrap_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add the working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items())
    )


def unwrap_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and add the result columns, overwriting any columns with the same names."""
    row = F.col("row")
    for name in result_columns:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def group_for_cogroup(df: DataFrame, num_partitions: int, *keys: str) -> GroupedData:
    """Repartition and group one side of a cogroup. Columns are re-aliased so both sides can share a source."""
    return df.toDF(*df.columns).repartition(num_partitions, *keys).groupBy(*keys)


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and release its shuffle files without waiting for garbage collection."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        # The setting only applies to plans created while it is active.
        return checkpoint(df.select("*"))


def materialize_to_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Write to a scratch table and release the shuffle files. Use for large rows and iterative self-joins."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return write_scratch_table(df.select("*"), purpose)
