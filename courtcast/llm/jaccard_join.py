"""Exact Jaccard self-join on word shingles, and near-duplicate removal built on it.

Identical texts are deduplicated first. The partition filter in `pigeonhole` then selects the inverted lists each set
must probe. Indexed sets are grouped into bins of bounded size, so probing yields candidate bins rather than pairs. Each
tile computes exact intersection sizes between a bin and the sets probing it, and returns a spanning forest and link
counts instead of the full edge list.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.sql import exprs
from courtcast.llm.arrays import (
    counts_to_offsets,
    expand,
    find_indices,
    flatten_list_array,
    slice_by_weight,
)
from courtcast.llm.exchange import SHARD_BYTES, TextShards
from courtcast.llm.frames import (
    group_for_cogroup,
    checkpoint_and_release_shuffle,
    unwrap_columns,
    wrap_columns,
    materialize_to_scratch,
)
from courtcast.llm.pigeonhole import (
    LIST_LENGTHS_DTYPE,
    PROBE_PLAN_SCHEMA,
    POSTINGS_DTYPE,
    PartitionFilter,
    measure_lists,
)
from courtcast.llm.union_find import find_roots, replace_with_roots
from courtcast.scaling.components import label_local_components
from courtcast.scaling.lookup import join_lookup_on_keys
from courtcast.scaling.sizes import get_cpu_bound_partitions

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80
# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 400_000

# Minimum weight per set, which also bounds the number of sets in a tile.
_MIN_WEIGHT = 200
_CELLS_PER_BATCH = 1_000_000
# Shingles shared by more than this fraction of a tile's pairs are counted by matrix multiplication.
_DENSITY_THRESHOLD = 0.002


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_percent: int = SIMILARITY_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link rows (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `threshold_percent`.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. Adds `n_shingles`,
    `n_links` (the number of other rows linked to this one) and `component_id` (the smallest id in the row's connected
    component, including its own). Existing columns with these names are overwritten.

    A text with fewer than `shingle_words` words is a single shingle, and long texts are not truncated. Null and blank
    texts have no shingles and never match. The threshold is inclusive. Each row is a separate document, even if the row
    or its id is duplicated. A component with only null ids gets a null id. Empty input produces empty output.
    """
    texts = _deduplicate_texts(docs.select("doc_id", "text"))
    clusters = _cluster_texts(
        texts, shingle_words, threshold_percent, shard_bytes, tile_shingles
    ).drop("node", "keeper")
    result = join_lookup_on_keys(
        wrap_columns(docs, digest=_text_digest()), clusters, ["digest"]
    ).selectExpr(
        "row",
        "coalesce(n_shingles, 0) AS n_shingles",
        "coalesce(component_id, row.doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return unwrap_columns(result, "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_percent: int = SIMILARITY_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_similar_documents` component, with its columns unchanged.

    Null ids sort last, and ties on id are broken by text digest. Rows without words are always kept.
    """
    texts = _deduplicate_texts(docs)
    duplicates = _cluster_texts(
        texts, shingle_words, threshold_percent, shard_bytes, tile_shingles
    ).where("digest != keeper")
    return unwrap_columns(texts.join(duplicates, "node", "left_anti")).union(
        docs.where(~_has_words())
    )


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the lowest-id `row`, `digest`, number of `copies` and a `node` id for each distinct non-blank text."""
    distinct_texts = (
        wrap_columns(docs.where(_has_words()), digest=_text_digest())
        .groupBy("digest")
        .agg(
            *exprs(
                "min_by(row, struct(row.doc_id IS NULL, row.doc_id)) AS row",
                "count(*) AS copies",
            )
        )
    )
    # Sort each partition by digest so that retried tasks assign the same node ids.
    return materialize_to_scratch(
        distinct_texts.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "texts",
    )


def _cluster_texts(
    texts: DataFrame,
    shingle_words: int,
    threshold_percent: int,
    shard_bytes: int,
    tile_shingles: int,
) -> DataFrame:
    """Return each distinct text's counts, `component_id` and `keeper` (the digest of the text with that id)."""
    if shingle_words < 1 or not 0 < threshold_percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the threshold is from 1 to 100 percent"
        )
    shards = TextShards(
        texts.select("node", "copies", "row.text"), ["node"], shard_bytes
    )
    partition_filter = PartitionFilter(shingle_words, threshold_percent, shards.count)
    list_lengths = shards.consult(
        partition_filter.post, POSTINGS_DTYPE, measure_lists, LIST_LENGTHS_DTYPE
    )
    shingle_sets = materialize_to_scratch(
        shards.apply(partition_filter.allocate, PROBE_PLAN_SCHEMA, list_lengths), "sets"
    )

    forest = _verify_candidates(
        shingle_sets.where("size(probes) > 0"), threshold_percent, tile_shingles
    )
    roots = find_roots(forest.selectExpr("node AS a", "root AS b"))
    nodes = (
        texts.select("node", "digest", "copies", "row.doc_id")
        .join(shingle_sets.select("node", "n_shingles"), "node")
        .join(forest.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "* EXCEPT (copies, links)",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "node AS root",
        )
    )
    nodes = checkpoint_and_release_shuffle(
        replace_with_roots(checkpoint_and_release_shuffle(nodes), roots, "root")
    )
    representatives = (
        nodes.groupBy("root")
        .agg(F.expr("min(struct(doc_id IS NULL, doc_id, digest)) AS first"))
        .selectExpr("root", "first.doc_id AS component_id", "first.digest AS keeper")
    )
    return join_lookup_on_keys(
        nodes, checkpoint_and_release_shuffle(representatives), ["root"]
    ).drop("root", "doc_id")


def _verify_candidates(
    shingle_sets: DataFrame, threshold_percent: int, tile_shingles: int
) -> DataFrame:
    """Return one row per tile and linked `node`, with its tile-local `root` and matching document count (`links`)."""
    shingle_sets = shingle_sets.withColumn(
        "weight", F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    )
    num_bins = math.ceil(
        (shingle_sets.select(F.sum("weight")).first()[0] or 1) / tile_shingles
    )
    # Sets on the same inverted list share a bin. Oversized lists are salted across as many bins as needed.
    salt_sql = f"pmod(xxhash64(node), ceil(greatest(list_length, 1) * weight / {tile_shingles}))"
    shingle_sets = shingle_sets.withColumn(
        "bin", F.expr(f"pmod(xxhash64(longest_list, {salt_sql}), {num_bins})")
    )

    postings = shingle_sets.selectExpr("explode(postings) AS list", "bin").distinct()
    probes = shingle_sets.selectExpr("explode(probes) AS list", "node", "weight")
    bin_probes = checkpoint_and_release_shuffle(
        probes.join(postings, "list").select("node", "weight", "bin").distinct()
    )
    strip_counts = checkpoint_and_release_shuffle(
        bin_probes.groupBy("bin").agg(
            F.expr(f"ceil(sum(weight) / {2 * tile_shingles}) AS strips")
        )
    )

    payload_columns = ["node", "copies", "shingles"]
    indexed_sets = join_lookup_on_keys(
        shingle_sets.select("bin", *payload_columns), strip_counts, ["bin"], "inner"
    ).selectExpr("bin", "explode(sequence(0, strips - 1)) AS strip", *payload_columns)
    probe_sets = (
        join_lookup_on_keys(bin_probes, strip_counts, ["bin"], "inner")
        .selectExpr("node", "bin", "pmod(xxhash64(node, bin), strips) AS strip")
        .join(shingle_sets.select(*payload_columns), "node")
    )
    num_partitions = get_cpu_bound_partitions(shingle_sets)
    tiles = group_for_cogroup(indexed_sets, num_partitions, "bin", "strip").cogroup(
        group_for_cogroup(probe_sets, num_partitions, "bin", "strip")
    )
    forest_schema = "node bigint, root bigint, links bigint"
    return checkpoint_and_release_shuffle(
        tiles.applyInArrow(
            lambda left, right: _link_similar_sets_in_tile(
                left, right, threshold_percent
            ),
            forest_schema,
        )
    )


def _link_similar_sets_in_tile(
    indexed_sets: pa.Table, probe_sets: pa.Table, threshold_percent: int
) -> pa.Table:
    """Link a tile's similar sets. Pairs are found from both sides, so count only those with a higher probe node id."""
    nodes = np.union1d(indexed_sets["node"], probe_sets["node"]).astype(np.int64)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    indexed_positions = np.searchsorted(nodes, indexed_sets["node"])
    counter = _IntersectionCounter(indexed_sets["shingles"])
    for batch in slice_by_weight(
        np.full(len(probe_sets), len(indexed_sets)), _CELLS_PER_BATCH
    ):
        probe_batch = probe_sets[batch]
        probe_positions, (shingles, sizes) = np.searchsorted(
            nodes, probe_batch["node"]
        ), flatten_list_array(probe_batch["shingles"])
        overlaps = counter.count(shingles, sizes)
        is_linked = (
            100 * overlaps
            >= threshold_percent * (sizes[:, None] + counter.sizes - overlaps)
        ) & (probe_positions[:, None] > indexed_positions)
        rows, columns = np.nonzero(is_linked)
        np.add.at(
            link_counts,
            probe_positions[rows],
            indexed_sets["copies"].to_numpy()[columns],
        )
        np.add.at(
            link_counts,
            indexed_positions[columns],
            probe_batch["copies"].to_numpy()[rows],
        )
        roots = label_local_components(
            roots[probe_positions[rows]], roots[indexed_positions[columns]], len(nodes)
        )[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


class _IntersectionCounter:
    """Computes exact intersection sizes against the sets in one bin."""

    def __init__(self, shingle_sets: pa.ChunkedArray):
        shingles, self.sizes = flatten_list_array(shingle_sets)
        shingle_ids, self._vocabulary = pd.factorize(shingles)
        self._holders = expand(self.sizes)[0][np.argsort(shingle_ids)]
        self._bounds = counts_to_offsets(np.bincount(shingle_ids))

    def count(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a matrix of intersection sizes with one row per input set and one column per set in the bin."""
        shingle_ids = find_indices(shingles, self._vocabulary)
        rows = expand(sizes)[0][shingle_ids >= 0]
        shingle_ids = shingle_ids[shingle_ids >= 0]
        overlaps, posting_counts = np.zeros(
            (len(sizes), len(self.sizes)), np.int64
        ), np.diff(self._bounds)
        is_dense = (
            np.bincount(shingle_ids, minlength=len(posting_counts)) * posting_counts
            > _DENSITY_THRESHOLD * overlaps.size
        )

        sparse_entries = np.flatnonzero(~is_dense[shingle_ids])
        for batch in slice_by_weight(
            posting_counts[shingle_ids[sparse_entries]], _CELLS_PER_BATCH
        ):
            entry_idx, set_idx = self._holders_of(shingle_ids[sparse_entries[batch]])
            np.add.at(
                overlaps.ravel(),
                rows[sparse_entries[batch]][entry_idx] * len(self.sizes) + set_idx,
                1,
            )

        dense_ids = np.flatnonzero(is_dense)
        for batch in slice_by_weight(
            np.full(len(dense_ids), max(overlaps.shape)), _CELLS_PER_BATCH
        ):
            columns = find_indices(shingle_ids, dense_ids[batch])
            left, right = (
                np.zeros((num_sets, len(dense_ids[batch])), np.float32)
                for num_sets in overlaps.shape
            )
            left[rows[columns >= 0], columns[columns >= 0]] = 1
            right.T[self._holders_of(dense_ids[batch])] = 1
            overlaps += (left @ right.T).astype(np.int64)
        return overlaps

    def _holders_of(self, shingle_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entry_idx, offsets = expand(
            self._bounds[shingle_ids + 1] - self._bounds[shingle_ids]
        )
        return entry_idx, self._holders[self._bounds[shingle_ids][entry_idx] + offsets]
