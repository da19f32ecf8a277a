"""Input size estimates and partition counts for DataFrames."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame

from courtcast.sources.files import Location
from courtcast.sources.workspace import checkpoint

ROWS_PER_TASK = 500_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_cpu_bound_partitions(df: DataFrame) -> int:
    """Return an explicit partition count for small but CPU-intensive data, which Spark would otherwise coalesce."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores if has_small_inputs(df) else max(cores, get_shuffle_partitions(df))


def estimate_partition_count(df: DataFrame, weight: float = 1) -> int:
    """Return a partition count that bounds the rows each task sorts or hashes, counting each row `weight` times.

    Spark splits scans by compressed size, so one split can hold tens of millions of rows. This triggers a count, so
    `df` should be a scan or a checkpoint.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() * weight / ROWS_PER_TASK),
    )


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every input of `df` is within the session's broadcast join threshold."""
    return all(size <= _get_broadcast_threshold(df) for size, _ in _inputs(df))


def has_small_checkpoints(df: DataFrame) -> bool:
    """Return whether all inputs of `df` are checkpoints with a total file size within the broadcast join threshold."""
    inputs = list(_inputs(df))
    return all(is_checkpoint for _, is_checkpoint in inputs) and sum(
        size for size, _ in inputs
    ) <= _get_broadcast_threshold(df)


def checkpoint_for_sizing(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow result of large inputs, so that a join can size or sample it without recomputing it."""
    return df if has_small_inputs(df) else checkpoint(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _inputs(df: DataFrame) -> Iterator[tuple[int, bool]]:
    """Yield the size in bytes of each leaf of the analyzed plan, and whether that leaf is a checkpoint."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        # A checkpoint inherits the size estimate of the plan that produced it, so measure its files instead.
        if (
            leaf.nodeName() == "LogicalRDD"
            and (checkpoint_dir := leaf.rdd().getCheckpointFile()).isDefined()
        ):
            yield Location(df.sparkSession, checkpoint_dir.get()).size(), True
        else:
            yield int(leaf.computeStats().sizeInBytes()), False
