"""Substring deduplication: remove passages that occur earlier in the corpus, using fixed-block anchors.

Every window of `window` words contains a complete block of half that length, regardless of block alignment. Only those
non-overlapping blocks are therefore indexed, and rolling windows of block length probe the index. Each hit is extended
to the surrounding full windows, which are compared across the corpus, and windows that are consecutive in both texts
are merged into maximal repeats. Hits are never joined pairwise, so the cost is linear in a passage's number of copies.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    find_indices,
    hash_to_slot,
    mix64,
    run_start_mask,
    to_lists,
    to_structs,
)
from courtcast.llm.exchange import (
    SHARD_BYTES,
    Records,
    TextShards,
    pack_key,
    records,
    shorten_hashes,
    unpack_key,
)
from courtcast.llm.frames import unwrap_columns, wrap_columns
from courtcast.llm.words import TokenizedTexts

WINDOW_WORDS = 20

# Record layouts for the two exchanges. `word` is the index of a window's first word within its shard.
_ANCHOR_DTYPE = np.dtype([("key", "u4"), ("is_block", "?"), ("repeated", "?")])
_HIT_DTYPE = np.dtype([("key", "u4")])
_WINDOW_DTYPE = np.dtype(
    [
        ("fingerprint", "u8"),
        ("doc_id", "i8"),
        ("start", "u4"),
        ("word", "u4"),
        ("repeated", "?"),
    ]
)
_SOURCE_DTYPE = np.dtype(
    [("word", "u4"), ("doc_id", "i8"), ("start", "u4"), ("is_own", "?")]
)

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint,"
    " repeats array<struct<start bigint, length bigint, source_id bigint, source_start bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each `text` every run of `window` consecutive words that also starts earlier in the input.

    Occurrences are ordered by `doc_id`, then by position in the text. Words are split on ASCII whitespace and compared
    without normalization, using 64-bit fingerprints within buckets of bounded size. These columns are added, replacing
    any of the same name:

    - `n_words`, `n_removed`, and `text` without the removed words and their trailing whitespace;
    - `repeats`: each maximal run of windows with the same source, as (`start`, `length`, `source_id`, `source_start`),
      measured in words with zero-based offsets. The source is the earliest occurrence.

    Texts that are null, empty or shorter than a window are returned unchanged, and long texts are searched in full.
    Null ids sort last. Rows with the same id are ordered arbitrarily but deterministically, so one row in each set of
    duplicates keeps its text. Empty input yields empty output, and other columns pass through.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    wrapped = wrap_columns(
        docs, doc_id=F.col("doc_id").cast("bigint"), text=F.col("text")
    )
    shards = TextShards(
        wrapped.withColumn("row", wrapped.row.withField("text", F.lit(""))),
        ["doc_id", "text"],
        shard_bytes,
    )
    search = _PassageSearch(window, shards.count)
    hits = shards.consult(
        search.probe, _ANCHOR_DTYPE, _find_repeated_anchors, _HIT_DTYPE
    )
    sources = shards.consult(
        search.extend, _WINDOW_DTYPE, _find_first_occurrences, _SOURCE_DTYPE, hits
    )
    deduplicated = shards.apply(
        search.cut,
        f"{wrapped.select('row').schema.toNullable().toDDL()}, {_RESULT_SCHEMA}",
        sources,
    )
    return unwrap_columns(deduplicated, "text", "n_words", "n_removed", "repeats")


@dataclass(frozen=True)
class _PassageSearch:
    """The three passes over each shard: `probe`, `extend` and `cut`."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, shard: pa.Table) -> Records:
        """Emit the shard's distinct rolling anchors, flagging those that are indexed blocks and those that repeat."""
        words = TokenizedTexts(shard["text"])
        keys = shorten_hashes(words.window_hashes(self.block), self.buckets)
        # Tag the lowest bit so that a block sorts before the probes with the same key.
        tagged_keys = np.sort(
            (keys << 1 | (words.place() % self.block > 0))[
                words.remaining() >= self.block
            ]
        )
        run_starts = np.flatnonzero(run_start_mask(tagged_keys >> 1))
        bucket, key = unpack_key(tagged_keys[run_starts] >> 1)
        return records(
            bucket,
            _ANCHOR_DTYPE,
            key,
            tagged_keys[run_starts] & 1 == 0,
            np.diff(run_starts, append=len(tagged_keys)) > 1,
        )

    def extend(self, shard: pa.Table, hits: Records) -> Records:
        """Emit the shard's first occurrence of each full window that has a hit where its first block could start."""
        shard = _in_order(shard)
        words = TokenizedTexts(shard["text"])
        anchors = words.window_hashes(self.block)
        cumulative_hits = counts_to_offsets(
            find_indices(
                shorten_hashes(anchors, self.buckets),
                pack_key(hits.peers, hits.values["key"]),
            )
            >= 0
        )
        starts = np.flatnonzero(words.remaining() >= self.window)
        starts = starts[cumulative_hits[starts + self.block] > cumulative_hits[starts]]
        fingerprints, first_idx, counts = np.unique(
            self._fingerprints(anchors, starts), return_index=True, return_counts=True
        )
        order = np.argsort(first_idx)
        starts = starts[first_idx[order]]
        bucket = hash_to_slot(
            mix64(anchors[starts]) + anchors[starts + self.window - self.block],
            self.buckets,
        )
        doc_id = (
            shard["doc_id"]
            .fill_null(_NULL_ID_SENTINEL)
            .to_numpy()[words.text_of[starts]]
        )
        return records(
            bucket,
            _WINDOW_DTYPE,
            fingerprints[order],
            doc_id,
            words.place()[starts],
            starts,
            counts[order] > 1,
        )

    def cut(self, shard: pa.Table, responses: Records) -> pa.Table:
        """Merge windows that have an earlier source into maximal repeats, and remove their words."""
        shard = _in_order(shard)
        sources = responses.values
        words = TokenizedTexts(shard["text"])
        anchors = words.window_hashes(self.block)
        matched_starts = sources["word"].astype(np.int64)
        is_candidate = words.remaining() >= self.window
        is_candidate[matched_starts[sources["is_own"]]] = False
        starts = np.flatnonzero(is_candidate)
        source_idx = find_indices(
            self._fingerprints(anchors, starts),
            self._fingerprints(anchors, matched_starts),
        )
        starts = starts[source_idx >= 0]
        sources = sources.take(source_idx[source_idx >= 0])

        run_keys = starts - np.arange(len(starts))
        source_offsets = starts - sources["start"]
        run_starts = np.flatnonzero(
            run_start_mask(
                words.text_of[starts], run_keys, sources["doc_id"], source_offsets
            )
        )
        lengths = np.diff(run_starts, append=len(starts)) + self.window - 1
        starts = starts[run_starts]
        sources = sources[run_starts]
        n_boundaries = len(anchors) + 1
        is_removed = (
            np.cumsum(
                np.bincount(starts, None, n_boundaries)
                - np.bincount(starts + lengths, None, n_boundaries)
            )[:-1]
            > 0
        )
        repeats = to_structs(
            start=words.place()[starts],
            length=lengths,
            source_id=pa.array(
                sources["doc_id"].copy(), mask=sources["doc_id"] == _NULL_ID_SENTINEL
            ),
            source_start=sources["start"].astype(np.int64),
        )
        return pa.table(
            {
                "row": shard["row"],
                "text": _remove_words(
                    words, is_removed, shard["text"].is_valid().to_numpy()
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    words.text_of[is_removed], minlength=len(shard)
                ),
                "repeats": to_lists(repeats, words.text_of[starts], len(shard)),
            }
        )

    def _fingerprints(self, anchors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute each window's fingerprint from the two anchors that cover it."""
        return (
            anchors[starts] * GOLDEN_RATIO_64
            + anchors[starts + self.window - self.block]
        )


def _in_order(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_repeated_anchors(asked: Records) -> Records:
    """Return to each shard its anchors that occur more than once in the corpus, at least once as an indexed block."""
    anchors = asked.values
    group_ids, _ = pd.factorize(anchors["key"])
    is_hit = (
        (np.bincount(group_ids, anchors["is_block"]) > 0)
        & (np.bincount(group_ids, 1 + anchors["repeated"]) > 1)
    )[group_ids]
    return records(asked.peers[is_hit], _HIT_DTYPE, anchors["key"][is_hit])


def _find_first_occurrences(asked: Records) -> Records:
    """Return to each shard the corpus-wide first occurrence of each of its duplicated windows."""
    windows = asked.values
    group_ids, _ = pd.factorize(windows["fingerprint"])
    order = np.lexsort((asked.peers, windows["doc_id"], group_ids))
    duplicate_idx = np.flatnonzero(
        (np.bincount(group_ids, 1 + windows["repeated"]) > 1)[group_ids]
    )
    first_idx = order[run_start_mask(group_ids[order])][group_ids[duplicate_idx]]
    source_fields = (
        windows["doc_id"][first_idx],
        windows["start"][first_idx],
        first_idx == duplicate_idx,
    )
    return records(
        asked.peers[duplicate_idx],
        _SOURCE_DTYPE,
        windows["word"][duplicate_idx],
        *source_fields,
    )


def _remove_words(
    words: TokenizedTexts, is_removed: np.ndarray, is_not_null: np.ndarray
) -> pa.Array:
    """Rebuild the texts without the removed words and their trailing whitespace."""
    text_ends = words.text_bounds[1:] - 1
    removed_idx = np.flatnonzero(is_removed)
    deltas = np.zeros(len(words.data), np.int8)
    deltas[words.starts[removed_idx]] = 1
    deltas[
        np.minimum(
            np.append(words.starts, len(words.data))[removed_idx + 1],
            text_ends[words.text_of[removed_idx]],
        )
    ] -= 1
    keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
    texts = [
        words.data[start:end][keep_mask[start:end]].tobytes()
        for start, end in zip(words.text_bounds, text_ends)
    ]
    return pa.array(texts, pa.binary(), mask=~is_not_null).view(pa.string())
