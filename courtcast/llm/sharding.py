"""Split rows into contiguous, byte-balanced shards using global prefix sums."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.functions.sql import exprs
from courtcast.llm.arrays import counts_to_offsets
from courtcast.llm.frames import (
    checkpoint_and_release_shuffle,
    unwrap_columns,
    wrap_columns,
)

# Per-record storage overhead in addition to the text, such as a length prefix.
RECORD_OVERHEAD_BYTES = 8

_PLACEMENT_SCHEMA = "shard int, number bigint"


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the per-record overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add `shard`, from 0 to `n_shards` - 1, and `slot`, a consecutive zero-based row index within the shard.

    Rows are sorted by `order_by`, and each is assigned to the shard whose byte range contains its midpoint, so a shard
    deviates from its target size by at most the largest row. `size` defaults to `record_size()`. Only the totals of
    the sorted partitions are collected; no task has to hold a whole shard.

    Null keys sort first. Ties are broken by size and then by a row hash, and duplicate rows each get a slot. Null and
    negative sizes count as 0. Rows are never split, so a very long text or a small input can leave shards empty. Empty
    input yields empty output. Existing `shard` and `slot` columns are replaced; all other columns pass through.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.greatest(record_size() if size is None else size.cast("bigint"), F.lit(0))
    # The input partition id is the last sort key, so that many identical rows can spread over several range partitions.
    sort_keys = ["key", "size", "tie", "origin"]
    sorted_df = checkpoint_and_release_shuffle(
        wrap_columns(
            df, key=F.struct(*order_by), size=size, origin=F.spark_partition_id()
        )
        .withColumn("tie", F.xxhash64(F.col("row").cast("string")))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("row", "size", F.spark_partition_id().alias("part"))
    )
    assign = _build_shard_assigner(sorted_df, n_shards)
    shard_offsets = (
        assign(sorted_df.drop("row"))
        .groupBy("shard")
        .agg(F.min("number").alias("first_number"))
    )
    # The offsets are small enough to broadcast: one row per shard.
    assigned_df = (
        assign(sorted_df)
        .join(F.broadcast(shard_offsets), "shard")
        .withColumn("slot", F.expr("number - first_number"))
    )
    return unwrap_columns(assigned_df, "shard", "slot")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _build_shard_assigner(
    sorted_df: DataFrame, n_shards: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds `shard` and the global row `number`, using running sums from partition offsets."""
    totals = sorted(
        sorted_df.groupBy("part")
        .agg(*exprs("sum(size) AS bytes", "count(*) AS rows"))
        .collect()
    )
    partition_ids, partition_bytes, partition_rows = (
        np.array(totals, np.int64).reshape(-1, 3).T
    )
    byte_offsets = counts_to_offsets(partition_bytes)
    row_offsets = counts_to_offsets(partition_rows)
    # Shard boundaries and row midpoints are doubled to keep them integers.
    boundaries = np.array(
        [
            -(-2 * int(byte_offsets[-1]) * shard // n_shards)
            for shard in range(1, n_shards)
        ],
        np.int64,
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_seen = rows_seen = 0
        for batch in batches:
            partition_idx = np.searchsorted(partition_ids, batch["part"][0].as_py())
            sizes = batch["size"].to_numpy()
            end_offsets = byte_offsets[partition_idx] + bytes_seen + np.cumsum(sizes)
            shard = np.searchsorted(
                boundaries, 2 * end_offsets - sizes, "right"
            ).astype(np.int32)
            row_number = row_offsets[partition_idx] + rows_seen + np.arange(len(sizes))
            yield batch.append_column("shard", pa.array(shard)).append_column(
                "number", pa.array(row_number)
            )
            bytes_seen = bytes_seen + sizes.sum()
            rows_seen = rows_seen + len(sizes)

    return lambda df: df.mapInArrow(
        assign_batches, StructType([*df.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    )
