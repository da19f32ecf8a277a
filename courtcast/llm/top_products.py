"""Exact top-k inner product search, with norm-based bucketing and pruning as in LEMP (Teflioudi and Gemulla).

Candidates are sorted by L2 norm and partitioned into bounded-size slabs, and queries into blocks. The slab with the
largest norms gives each query a threshold, its k-th best score so far. A query then searches only the slabs whose norms
are large enough to reach that threshold. Within a slab, the threshold is updated after each bucket. Dividing it by the
norms gives a local lower bound on cosine similarity, which determines whether a bucket is pruned by norm or by
coordinates. Exact inner products are computed for the remaining pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.sql import double
from courtcast.llm.arrays import expand, flatten_list_array, slice_by_weight
from courtcast.llm.frames import group_for_cogroup, checkpoint_and_release_shuffle
from courtcast.llm.sharding import assign_shards
from courtcast.scaling.lookup import join_lookup_on_keys
from courtcast.scaling.sizes import get_cpu_bound_partitions

SLAB_ROWS = 16_384
BLOCK_ROWS = 2_048
BUCKET_ROWS = 512

_FOCUS_COORDINATES = 3
# Approximate cost of an inner product of two gathered vectors, relative to one within a matrix multiplication.
_GATHER_COST = 16
# Widen floating-point bounds by this tolerance so that rounding never prunes a top-k result.
_PRUNING_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize (`vec_id`, `embedding`) rows to (`vec_id`, `vector`), mapping each component x to floor(scale * x).

    Rows with a null id or vector, or with a null, infinite or NaN component, are dropped.
    """
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return vectors.filter(f"vec_id IS NOT NULL AND {all_finite}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({double(scale)} * double(x))) AS vector",
    )


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slab_rows: int = SLAB_ROWS,
    block_rows: int = BLOCK_ROWS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return the top `k` inner products per query as (`query_id`, 1-based `rank`, `vec_id`, `score`).

    Both inputs need `vec_id` and an integer `vector`, as produced by `quantize`; other columns are ignored. Candidates
    with the query's own id are excluded, all candidates are returned if there are fewer than `k`, and ties are broken
    by ascending `vec_id`. Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones,
    are zero-padded, and scores are clamped to the int64 range. Duplicate candidates are ranked separately, while
    queries are deduplicated by id, keeping the smallest vector. An empty input yields an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = checkpoint_and_release_shuffle(
        _with_l2_norm(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
    )
    candidates = _with_l2_norm(_filter_valid_vectors(candidates)).withColumn(
        "shortness", -F.col("length")
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_slabs = max(1, math.ceil(candidates.count() / slab_rows))
    candidates = checkpoint_and_release_shuffle(
        assign_shards(candidates, num_slabs, ["shortness", "vec_id"], F.lit(1))
    )
    queries = queries.selectExpr(
        "vec_id AS query_id",
        "vector",
        "length",
        f"pmod(hash(vec_id), {num_blocks}) AS block",
    )

    def search(probes: DataFrame) -> DataFrame:
        """Replicate each slab to the query blocks that probe it and search each (slab, block) pair."""
        blocks_by_shard = probes.groupBy("shard").agg(
            F.collect_set("block").alias("blocks")
        )
        replicated_candidates = join_lookup_on_keys(
            candidates,
            checkpoint_and_release_shuffle(blocks_by_shard),
            ["shard"],
            "inner",
        ).selectExpr("shard", "explode(blocks) AS block", "vec_id", "vector")
        left, right = (
            group_for_cogroup(
                df, get_cpu_bound_partitions(candidates), "shard", "block"
            )
            for df in (probes, replicated_candidates)
        )
        return left.cogroup(right).applyInArrow(
            lambda block, slab: _search_slab(block, slab, k, bucket_rows),
            "query_id bigint, vec_id bigint, score bigint",
        )

    initial_matches = checkpoint_and_release_shuffle(
        search(
            queries.selectExpr("*", "0 AS shard", f"{_INT64_INFO.min}L AS threshold")
        )
    )
    thresholds = initial_matches.groupBy("query_id").agg(
        F.expr(f"if(count(*) = {k}, min(score), NULL) AS threshold")
    )
    max_norms = checkpoint_and_release_shuffle(
        candidates.groupBy("shard").agg(F.max("length").alias("longest"))
    )
    probes = (
        queries.join(thresholds, "query_id", "left")
        .withColumn("threshold", F.coalesce("threshold", F.lit(_INT64_INFO.min)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_slabs - 1))))
        .filter("shard > 0")
    )
    probes = join_lookup_on_keys(probes, max_norms, ["shard"], "inner").filter(
        f"length * longest * {1 + _PRUNING_TOLERANCE}D >= threshold"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    matches = initial_matches.unionByName(search(probes))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )


def _with_l2_norm(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "length",
        F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
    )


class _Vectors:
    """A matrix of integer vectors with their L2 norms (`lengths`) and unit vectors (`directions`)."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.lengths = np.linalg.norm(matrix, axis=1)
        self.directions = matrix / np.maximum(self.lengths, 1)[:, None]

    def __getitem__(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[rows], self.matrix[rows])


def _search_slab(block: pa.Table, slab: pa.Table, k: int, bucket_rows: int) -> pa.Table:
    """Return each query's top `k` matches in one slab, excluding scores below its threshold."""
    flattened = [
        flatten_list_array(block["vector"]),
        flatten_list_array(slab["vector"]),
    ]
    num_dims = max(sizes.max(initial=1) for _, sizes in flattened)
    matrices = [np.zeros((len(sizes), num_dims), np.int64) for _, sizes in flattened]
    for matrix, (values, sizes) in zip(matrices, flattened):
        matrix[np.arange(num_dims) < sizes[:, None]] = values
    queries, candidates = map(
        _Vectors, [block["query_id"].to_numpy(), slab["vec_id"].to_numpy()], matrices
    )
    norm_order = np.argsort(-candidates.lengths)

    thresholds = block["threshold"].to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    for start in range(0, len(slab), bucket_rows):
        matches = _search_bucket(
            queries, thresholds, candidates[norm_order[start : start + bucket_rows]], k
        )
        query_idx, vec_id, score = top_k = np.hstack([top_k, matches])
        rank = expand(np.bincount(query_idx))[1]
        # Sort scores descending by bitwise complement, which cannot overflow as negation can.
        top_k = top_k[:, np.lexsort((vec_id, ~score, query_idx))]
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return pa.table(
        {
            "query_id": queries.ids[top_k[0]],
            "vec_id": top_k[1].copy(),
            "score": top_k[2].copy(),
        }
    )


def _search_bucket(
    queries: _Vectors, thresholds: np.ndarray, bucket: _Vectors, k: int
) -> np.ndarray:
    """Return all potential top-k matches in a bucket as a 3 x n array of (query index, vector id, score).

    `bucket` must be sorted by descending norm.
    """
    norm_bounds = np.maximum(queries.lengths, _PRUNING_TOLERANCE) * (
        1 + _PRUNING_TOLERANCE
    )
    prefix_sizes = np.searchsorted(
        -bucket.lengths, -(thresholds / norm_bounds), "right"
    )
    min_cosine = thresholds / (norm_bounds * max(bucket.lengths[0], 1))
    # Doubles are exact up to 2 ** 53, and no partial sum exceeds the product of the norms.
    dtype = (
        float if queries.lengths.max(initial=0) * bucket.lengths[0] < 2**52 else object
    )

    def clamp_to_int64(scores: np.ndarray) -> np.ndarray:
        return (
            scores if dtype is float else scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        ).astype(np.int64)

    prunable_idx = np.flatnonzero((prefix_sizes > 0) & (min_cosine > 0))
    gather_mask, row, column = _prune_by_coordinates(
        queries.directions[prunable_idx],
        min_cosine[prunable_idx],
        prefix_sizes[prunable_idx],
        bucket.directions,
    )
    matches = []
    for chunk in slice_by_weight(
        np.full(len(row), bucket.matrix.shape[1]), bucket.matrix.size
    ):
        query_idx = prunable_idx[row[chunk]]
        vector_idx = column[chunk]
        scores = clamp_to_int64(
            (
                queries.matrix[query_idx].astype(dtype)
                * bucket.matrix[vector_idx].astype(dtype)
            ).sum(axis=1)
        )
        matches.append(
            np.stack([query_idx, bucket.ids[vector_idx], scores])[
                :, scores >= thresholds[query_idx]
            ]
        )

    scan_idx = np.setdiff1d(np.flatnonzero(prefix_sizes), prunable_idx[gather_mask])
    prefix = bucket.matrix[: prefix_sizes[scan_idx].max(initial=0)]
    scores, min_scores = (
        clamp_to_int64(queries.matrix[scan_idx].astype(dtype) @ prefix.astype(dtype).T),
        thresholds[scan_idx],
    )
    if len(prefix) > k:
        scores[queries.ids[scan_idx, None] == bucket.ids[: len(prefix)]] = (
            _INT64_INFO.min
        )
        min_scores = np.maximum(min_scores, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero(scores >= min_scores[:, None])
    matches = np.hstack(
        [*matches, np.stack([scan_idx[row], bucket.ids[column], scores[row, column]])]
    )
    return matches[:, queries.ids[matches[0]] != matches[1]]


def _prune_by_coordinates(
    queries: np.ndarray,
    min_cosine: np.ndarray,
    prefix_sizes: np.ndarray,
    bucket: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of queries cheaper to prune by coordinate than by norm, and their remaining (query, vector) pairs.

    If two unit vectors are within a given angle of each other, their angles to any axis differ by at most that angle.
    Each of a query's largest coordinates therefore bounds the same coordinate of its candidates to an interval.
    """
    focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(np.take_along_axis(queries, focus_dims, axis=1).clip(-1, 1))
    max_angle = np.arccos(min_cosine.clip(0, 1))[:, None]
    low = np.cos(np.minimum(axis_angles + max_angle, np.pi)) - _PRUNING_TOLERANCE
    high = np.cos(np.maximum(axis_angles - max_angle, 0)) + _PRUNING_TOLERANCE

    # Coordinates lie in [-1, 1], so offsetting successive axes by 4 combines their sorted lists into one sorted array.
    order = np.argsort(bucket.T, axis=1)
    sorted_coordinates = (
        np.take_along_axis(bucket.T, order, axis=1)
        + 4 * np.arange(bucket.shape[1])[:, None]
    ).ravel()
    starts, ends = (
        np.searchsorted(sorted_coordinates, bound[:, 0] + 4 * focus_dims[:, 0])
        for bound in (low, high)
    )
    gather_mask = (ends - starts) * _GATHER_COST < prefix_sizes
    row, offset = expand(np.where(gather_mask, ends - starts, 0))
    column = order.ravel()[starts[row] + offset]
    coordinates = bucket[column[:, None], focus_dims[row]]
    feasible = ((low[row] <= coordinates) & (coordinates <= high[row])).all(axis=1) & (
        column < prefix_sizes[row]
    )
    return gather_mask, row[feasible], column[feasible]
