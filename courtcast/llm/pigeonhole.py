"""Per-shard partition filter for the Jaccard similarity join (based on Deng, Li, Wen and Feng, VLDB 2015).

Sets are grouped into size bands, and each band hash-partitions the shingle universe into its own segments. Two similar
sets are compared in the smaller set's band and differ in at most some H shingles. Each set allocates a budget of H + 1
probe units across its segments: one unit probes for identical segments, and two also probe for segments that differ by
one shingle. A set that matches no probe differs in at least as many shingles as there are units, so it can be pruned.
Units are allocated to the segments with the shortest posting lists.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from courtcast.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    expand,
    find_indices,
    hash_to_slot,
    mix64,
    run_start_mask,
    to_lists,
)
from courtcast.llm.exchange import (
    Records,
    pack_key,
    records,
    shorten_hashes,
    unpack_key,
)
from courtcast.llm.words import TokenizedTexts, distinct_per_text

# Each signature has two posting lists: its even key lists the sets that contain it as a full segment, and the next
# odd key lists the sets that contain it after deleting one shingle.
POSTINGS_DTYPE = np.dtype([("key", "u4"), ("count", "u4")])
LIST_LENGTHS_DTYPE = np.dtype([("key", "u4"), ("whole", "i8"), ("deleted", "i8")])

PROBE_PLAN_SCHEMA = (
    "node bigint, copies bigint, n_shingles bigint, shingles array<bigint>, postings array<bigint>,"
    " probes array<bigint>, longest_list bigint, list_length bigint"
)

_SEGMENTS_PER_DIFFERENCE = 0.8


def build_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes per text and the text index of each hash.

    A text with fewer than `shingle_words` words forms a single shingle.
    """
    words = TokenizedTexts(texts, fold_case=True)
    is_start = (words.remaining() >= shingle_words) | (words.place() == 0)
    return distinct_per_text(
        words.window_hashes(shingle_words)[is_start], words.text_of[is_start]
    )[:2]


@dataclass(frozen=True)
class PartitionFilter:
    shingle_words: int
    percent: int
    buckets: int

    def post(self, shard: pa.Table) -> Records:
        """Count the entries that the shard contributes to each posting list."""
        index = _SegmentSignatures(shard["text"], self)
        keys, counts = np.unique(
            np.concatenate([index.whole, index.deleted + 1]), return_counts=True
        )
        bucket, key = unpack_key(keys)
        return records(bucket, POSTINGS_DTYPE, key, counts)

    def allocate(self, shard: pa.Table, list_lengths: Records) -> pa.Table:
        """Build each set's probe plan (`PROBE_PLAN_SCHEMA`): the lists to probe and the shared lists it appears in.

        A set that can allocate all its units at zero cost has no similar set of any size. It is emitted without lists
        or shingles, which lets most of a corpus skip all downstream work.
        """
        index = _SegmentSignatures(shard["text"], self)
        list_keys = pack_key(list_lengths.peers, list_lengths.values["key"])
        whole_idx = find_indices(index.whole, list_keys)
        deleted_idx = find_indices(index.deleted, list_keys)
        n_exact = np.append(list_lengths.values["whole"], 1)[whole_idx] - 1
        n_longer = np.append(list_lengths.values["deleted"], 0)[whole_idx]
        deletion_hits = np.flatnonzero(deleted_idx >= 0)
        hit_segments = index.segment_of_deleted[deletion_hits]
        n_shorter = np.bincount(
            hit_segments,
            list_lengths.values["whole"][deleted_idx[deletion_hits]],
            len(whole_idx),
        ).astype(np.int64)
        units = index.cheapest_units(n_exact, n_exact + n_longer + n_shorter)

        text_idx = index.text_of_entry[index.entry_of_segment]
        is_active = (np.bincount(index.entry_of_segment, units) > 0)[
            index.entry_of_segment
        ]
        is_candidate = np.bincount(text_idx[is_active], minlength=len(shard)) > 0

        def group_keys_by_text(
            *parts: tuple[np.ndarray, np.ndarray, np.ndarray]
        ) -> pa.Array:
            row_idx = np.concatenate([row_idx[mask] for row_idx, _, mask in parts])
            keys = np.concatenate([keys[mask] for _, keys, mask in parts])
            order = np.argsort(row_idx, kind="stable")
            return to_lists(keys[order], row_idx[order], len(shard))

        # Similar sets tend to have the same most frequent segment, provided that empty segments are excluded.
        top_segments = np.flatnonzero(
            is_active
            & (np.bincount(index.segment_of_deleted, minlength=len(whole_idx)) > 0)
        )
        top_segments = top_segments[
            np.lexsort(
                (
                    index.whole[top_segments],
                    -n_exact[top_segments],
                    text_idx[top_segments],
                )
            )
        ]
        top_segments = top_segments[run_start_mask(text_idx[top_segments])]
        longest_lists = np.zeros((2, len(shard)), np.int64)
        longest_lists[:, text_idx[top_segments]] = (
            index.whole[top_segments],
            n_exact[top_segments] + 1,
        )

        shingle_mask = is_candidate[index.text_of_shingle]
        shingles = index.shingles[shingle_mask].view(np.int64)
        return pa.table(
            {
                "node": shard["node"],
                "copies": shard["copies"],
                "n_shingles": index.sizes,
                "shingles": to_lists(
                    shingles, index.text_of_shingle[shingle_mask], len(shard)
                ),
                "postings": group_keys_by_text(
                    (text_idx, index.whole, is_active & (whole_idx >= 0)),
                    (
                        text_idx[hit_segments],
                        index.deleted[deletion_hits] + 1,
                        is_active[hit_segments],
                    ),
                ),
                "probes": group_keys_by_text(
                    (text_idx, index.whole, (units > 0) & (n_exact > 0)),
                    (text_idx, index.whole + 1, (units == 2) & (n_longer > 0)),
                    (
                        text_idx[hit_segments],
                        index.deleted[deletion_hits],
                        units[hit_segments] == 2,
                    ),
                ),
                "longest_list": longest_lists[0],
                "list_length": longest_lists[1],
            }
        )


def measure_lists(posted: Records) -> Records:
    """Return to the shards both posting list lengths of each signature that can produce a candidate pair."""
    keys = posted.values["key"]
    counts = posted.values["count"]
    signature_ids, _ = pd.factorize(keys >> 1)
    n_deleted = np.bincount(signature_ids, counts * (keys & 1))
    n_whole = np.bincount(signature_ids, counts) - n_deleted
    # A shard's two records for the same signature are adjacent and get a single response.
    response_idx = np.flatnonzero(
        ((n_whole > 0) & (n_whole + n_deleted > 1))[signature_ids]
        & run_start_mask(posted.peers, signature_ids)
    )
    list_lengths = (
        n_whole[signature_ids[response_idx]],
        n_deleted[signature_ids[response_idx]],
    )
    return records(
        posted.peers[response_idx],
        LIST_LENGTHS_DTYPE,
        keys[response_idx] >> 1 << 1,
        *list_lengths
    )


class _SegmentSignatures:
    """Segment signatures for a shard. An entry is a (set, band) pair; band b covers set sizes with bit length b.

    `whole` has one key per segment. `deleted` has one key per shingle of an entry: the signature of its segment with
    that shingle removed.
    """

    def __init__(self, texts: pa.ChunkedArray, config: PartitionFilter):
        percent = config.percent
        self.shingles, self.text_of_shingle = build_shingle_sets(
            texts, config.shingle_words
        )
        self.sizes = np.bincount(self.text_of_shingle, minlength=len(texts))

        own_band = np.frexp(self.sizes)[1]
        lowest_band = np.frexp(-(-self.sizes * percent // 100))[1]
        self.text_of_entry, band_offset = expand(
            np.where(self.sizes > 0, own_band - lowest_band + 1, 0)
        )
        band = own_band[self.text_of_entry] - band_offset
        size = self.sizes[self.text_of_entry]
        band_max_size = (1 << band) - 1
        max_match_size = np.where(
            band_offset == 0, size * 100 // percent, band_max_size
        )
        self._units = (size + max_match_size) * (100 - percent) // (100 + percent) + 1

        n_segments = (
            band_max_size * (100 - percent) // percent * _SEGMENTS_PER_DIFFERENCE
        ).astype(np.int64) + 1
        self.entry_of_segment, segment_pos = expand(n_segments)
        entry_idx, shingle_pos = expand(size)
        entry_shingles = self.shingles[
            counts_to_offsets(self.sizes)[self.text_of_entry][entry_idx] + shingle_pos
        ]
        self.segment_of_deleted = counts_to_offsets(n_segments)[
            entry_idx
        ] + hash_to_slot(entry_shingles, n_segments[entry_idx])
        hash_sums = mix64(
            (band[self.entry_of_segment] << 48 | segment_pos).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        np.add.at(hash_sums, self.segment_of_deleted, entry_shingles)
        self.whole = shorten_hashes(mix64(hash_sums), config.buckets) & ~1
        self.deleted = (
            shorten_hashes(
                mix64(hash_sums[self.segment_of_deleted] - entry_shingles),
                config.buckets,
            )
            & ~1
        )

    def cheapest_units(
        self, one_unit_cost: np.ndarray, two_unit_cost: np.ndarray
    ) -> np.ndarray:
        """Greedily allocate 0, 1 or 2 units per segment. Entries whose budget fits in zero-cost units get none."""
        free_units = np.bincount(
            self.entry_of_segment,
            (one_unit_cost == 0) * 1 + (two_unit_cost == 0),
            len(self._units),
        )
        active_segments = np.flatnonzero(
            (free_units < self._units)[self.entry_of_segment]
        )
        segment_idx = np.tile(active_segments, 2)
        cost = np.concatenate(
            [one_unit_cost[active_segments], two_unit_cost[active_segments]]
        )
        segment_idx = segment_idx[
            np.lexsort((cost, self.entry_of_segment[segment_idx]))
        ]
        entry_idx, rank = expand(np.bincount(self.entry_of_segment[segment_idx]))
        return np.bincount(
            segment_idx[rank < self._units[entry_idx]], minlength=len(one_unit_cost)
        )
