"""A request/response shuffle for comparing keys across a corpus that has about one key per word.

One Spark row per key would shuffle many times the size of the text. Instead, texts are hash-partitioned into small
shards. Each shard pre-aggregates its keys to one record per distinct key and serializes them into one row per bucket.
Each bucket responds to the relevant records, and a cogroup joins the responses back to the texts. Even a hot key is
sent to its bucket only once per shard.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtcast.llm.arrays import counts_to_offsets, expand, hash_to_slot, run_start_mask
from courtcast.scaling.sizes import get_shuffle_partitions

SHARD_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 32
_SHARDS_PER_TASK = 8
_PACKED_SCHEMA = "address int, sender int, records binary"


class Records(NamedTuple):
    """A NumPy record array with each record's destination or source (a shard or bucket id)."""

    peers: np.ndarray
    values: np.ndarray


class ShardResponses(NamedTuple):
    """Serialized response rows addressed to shards, and the dtype of their records."""

    rows: DataFrame
    fields: np.dtype


class TextShards:
    """A DataFrame with a `text` column, hash-partitioned by `key_columns` into shards of about `shard_bytes`."""

    def __init__(
        self, df: DataFrame, key_columns: Sequence[str], shard_bytes: int = SHARD_BYTES
    ):
        total_bytes = (
            df.selectExpr(
                f"sum(coalesce(octet_length(text), 0) + {_ROW_OVERHEAD_BYTES}L)"
            ).first()[0]
            or 1
        )
        self.count = math.ceil(total_bytes / shard_bytes)
        self._tasks = max(get_shuffle_partitions(df), self.count // _SHARDS_PER_TASK)
        shard_id = F.pmod(F.xxhash64(*key_columns), F.lit(self.count)).cast("int")
        self._rows = df.withColumn("address", shard_id)

    def consult(
        self,
        request_fn: Callable[..., Records],
        request_dtype: np.dtype,
        response_fn: Callable[[Records], Records],
        response_dtype: np.dtype,
        prior_responses: ShardResponses | None = None,
    ) -> ShardResponses:
        """Shuffle the records from `request_fn(shard)` into `count` buckets and apply `response_fn` to each bucket.

        If `prior_responses` from an earlier exchange is given, `request_fn` receives the shard's responses as a second
        argument.
        """

        def process_shard(shard: pa.Table, *shard_responses: Records) -> pa.Table:
            return _serialize_records(
                request_fn(shard, *shard_responses), shard["address"][0].as_py()
            )

        def process_bucket(packed: pa.Table) -> pa.Table:
            return _serialize_records(
                response_fn(_deserialize_records(packed, request_dtype)),
                packed["address"][0].as_py(),
            )

        if prior_responses is None:
            requests_df = self._grouped(self._rows).applyInArrow(
                lambda shard: process_shard(shard), _PACKED_SCHEMA
            )
        else:
            requests_df = self.apply(process_shard, _PACKED_SCHEMA, prior_responses)
        return ShardResponses(
            self._grouped(requests_df).applyInArrow(process_bucket, _PACKED_SCHEMA),
            response_dtype,
        )

    def apply(
        self,
        shard_fn: Callable[[pa.Table, Records], pa.Table],
        schema: str,
        responses: ShardResponses,
    ) -> DataFrame:
        """Call `shard_fn(shard, shard_responses)` on each shard. Row order within a shard is not guaranteed."""
        dtype = responses.fields
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        cogrouped = self._grouped(self._rows).cogroup(self._grouped(responses.rows))
        return cogrouped.applyInArrow(
            lambda shard, packed: shard_fn(
                shard, _deserialize_records(packed, dtype)
            ).cast(arrow_schema),
            schema,
        )

    def _grouped(self, df: DataFrame) -> GroupedData:
        # A fixed partitioning lets Spark reuse one shuffle of the texts, however often the plan reads them.
        return df.repartition(self._tasks, "address").groupBy("address")


def shorten_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce hashes to a bucket id and a 32-bit fingerprint, for filters that tolerate false positives.

    The number of buckets grows with the corpus.
    """
    return pack_key(hash_to_slot(hashes, num_buckets), hashes.astype(np.uint32))


def pack_key(bucket: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    return bucket.astype(np.int64) << 32 | low_bits


def unpack_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> 32, keys.astype(np.uint32)


def records(peers: np.ndarray, dtype: np.dtype, *columns: np.ndarray) -> Records:
    return Records(
        peers, np.rec.fromarrays(columns, dtype=dtype).view(dtype, np.ndarray)
    )


def _byte_stream_split_layout(
    counts: np.ndarray, record_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each record's first byte and the stride between its bytes.

    A row stores the first byte of every record, then the second byte, and so on, like Parquet's BYTE_STREAM_SPLIT
    encoding. The high-order bytes of counts, ids and sorted keys then form runs that compress well in the shuffle.
    """
    row_indices, positions = expand(counts)
    return (counts_to_offsets(counts) * record_size)[row_indices] + positions, counts[
        row_indices
    ]


def _serialize_records(outgoing: Records, sender: int) -> pa.Table:
    order = np.argsort(outgoing.peers, kind="stable")
    peers = outgoing.peers[order]
    record_size = outgoing.values.itemsize
    row_offsets = np.append(np.flatnonzero(run_start_mask(peers)), len(peers))
    byte_offsets, strides = _byte_stream_split_layout(np.diff(row_offsets), record_size)
    data = np.empty(len(peers) * record_size, np.uint8)
    for byte_plane in (
        outgoing.values.take(order).view(np.uint8).reshape(-1, record_size).T
    ):
        data[byte_offsets] = byte_plane
        byte_offsets += strides
    buffers = [
        None,
        pa.py_buffer((row_offsets * record_size).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.table(
        {
            "address": peers[row_offsets[:-1]].astype(np.int32),
            "sender": np.full(len(row_offsets) - 1, sender, np.int32),
            "records": pa.Array.from_buffers(
                pa.binary(), len(row_offsets) - 1, buffers
            ),
        }
    )


def _deserialize_records(packed: pa.Table, dtype: np.dtype) -> Records:
    data = np.frombuffer(b"".join(packed["records"].to_pylist()), np.uint8)
    counts = (
        pc.binary_length(packed["records"]).to_numpy().astype(np.int64)
        // dtype.itemsize
    )
    byte_offsets, strides = _byte_stream_split_layout(counts, dtype.itemsize)
    values = np.empty(len(byte_offsets), dtype)
    for byte_plane in values.view(np.uint8).reshape(-1, dtype.itemsize).T:
        byte_plane[:] = data[byte_offsets]
        byte_offsets += strides
    return Records(np.repeat(packed["sender"].to_numpy(), counts), values)
