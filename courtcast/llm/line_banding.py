"""Per-shard MinHash LSH banding of lines with NumPy. Shards emit only band keys, then only candidate lines."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    expand,
    hash_to_slot,
    mix64,
    run_start_mask,
    slice_by_weight,
    to_lists,
)
from courtcast.llm.exchange import SHARD_BYTES, Records, TextShards, records
from courtcast.llm.frames import materialize_to_scratch
from courtcast.llm.line_similarity import BITMAP_COLUMNS, LineSimilarity, CandidateLines
from courtcast.llm.words import distinct_per_text

# `line` indexes a shard's distinct lines. A key is shared if a shard flags it or its records differ in `holder`.
_ENTRY_DTYPE = np.dtype(
    [("key", "u8"), ("holder", "u4"), ("line", "u4"), ("shared", "?")]
)
# When a line occurs in several shards, only the one flagged `is_first` emits its profile.
_SHARED_KEY_DTYPE = np.dtype([("key", "u8"), ("line", "u4"), ("is_first", "?")])

_OCCURRENCE_COLUMNS = ["doc_key", "doc_id", "line"]
_CANDIDATE_SCHEMA = (
    "doc_key bigint, doc_id bigint, line int, node bigint, buckets array<bigint>, content string, size bigint, "
    + ", ".join(f"{column} bigint" for column in BITMAP_COLUMNS)
)
# Hash lines in chunks that fit in the CPU cache.
_CHUNK_BYTES = 15_000
_EMPTY_SENTINEL = np.iinfo(np.uint64).max


def find_suspects(
    docs: DataFrame, similarity: LineSimilarity, shard_bytes: int = SHARD_BYTES
) -> CandidateLines:
    """Find candidate duplicates among the non-blank lines of `docs` (`doc_key`, `doc_id`, `text`)."""
    shards = TextShards(docs, ["doc_key"], shard_bytes)
    banding = _LshBanding(similarity, shards.count)
    shared_keys = shards.consult(
        banding.enter, _ENTRY_DTYPE, _find_shared_keys, _SHARED_KEY_DTYPE
    )
    candidates = materialize_to_scratch(
        shards.apply(banding.describe, _CANDIDATE_SCHEMA, shared_keys), "suspects"
    )
    return CandidateLines(
        candidates.select(*_OCCURRENCE_COLUMNS, "node"),
        candidates.where("size > 0").drop(*_OCCURRENCE_COLUMNS),
    )


class _ShardLines:
    """A shard's distinct non-blank lines, sorted by hash (`nodes`).

    Each occurrence has a shard `row`, a line number in its document (`place`) and a distinct-line index (`line`).
    """

    def __init__(self, shard: pa.Table):
        doc_lines = [
            text.split(b"\n")
            for text in shard["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        ]
        contents = np.fromiter(chain.from_iterable(doc_lines), object)
        non_blank_idx = np.flatnonzero(
            [content != b"" and not content.isspace() for content in contents]
        )
        self.row, self.place = (
            indices[non_blank_idx]
            for indices in expand(np.fromiter(map(len, doc_lines), np.int64))
        )
        contents = contents[non_blank_idx]
        hashes = pd.util.hash_array(contents, categorize=False)
        self.nodes, self.first, self.line = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self.contents = contents[self.first]


@dataclass(frozen=True)
class _LshBanding:
    """The two passes over a shard: `enter` emits keys and `describe` emits candidate lines."""

    similarity: LineSimilarity
    buckets: int

    def enter(self, shard: pa.Table) -> Records:
        """Emit each distinct line's band keys, plus its content hash to detect exact duplicates across shards."""
        lines = _ShardLines(shard)
        num_bands = self.similarity.bands
        keys = np.column_stack([self._band_keys(lines.contents), lines.nodes]).ravel()
        line_idx = np.arange(len(keys)) // (num_bands + 1)
        line_hash_slice = slice(num_bands, None, num_bands + 1)
        key_ids, _ = pd.factorize(keys)
        owners = lines.nodes[line_idx]
        is_shared = np.bincount(key_ids)[key_ids] > 1
        owners[line_hash_slice], is_shared[line_hash_slice] = (
            shard["address"][0].as_py(),
            np.bincount(lines.line) > 1,
        )
        # One record is enough to mark a key as shared in its bucket. The rest only need a response, so they are salted.
        routing_keys = np.where(
            run_start_mask(np.maximum.accumulate(key_ids)), keys, keys ^ owners
        )
        return records(
            hash_to_slot(routing_keys, self.buckets),
            _ENTRY_DTYPE,
            keys,
            owners,
            line_idx,
            is_shared,
        )

    def describe(self, shard: pa.Table, shared_keys: Records) -> pa.Table:
        """Return all occurrences of lines with a shared key, with a profile on each bucketed line's first one."""
        lines = _ShardLines(shard)
        keys = shared_keys.values["key"]
        line_idx = shared_keys.values["line"]
        candidate_idx = np.flatnonzero(np.isin(lines.line, line_idx))
        is_line_hash = keys == lines.nodes[line_idx]
        is_bucket = ~is_line_hash & ~np.isin(
            line_idx, line_idx[is_line_hash & ~shared_keys.values["is_first"]]
        )
        bucket_rows = np.searchsorted(candidate_idx, lines.first[line_idx[is_bucket]])
        sort_order = np.argsort(bucket_rows)
        profile_rows = np.unique(bucket_rows)
        contents = np.full(len(candidate_idx), None)
        features = np.zeros((1 + len(BITMAP_COLUMNS), len(candidate_idx)), np.int64)
        contents[profile_rows] = lines.contents[lines.line[candidate_idx[profile_rows]]]
        for chunk in _chunk_slices(contents[profile_rows]):
            features[:, profile_rows[chunk]] = self._sizes_and_bitmaps(
                contents[profile_rows[chunk]]
            )
        return pa.table(
            {
                "doc_key": shard["doc_key"].take(lines.row[candidate_idx]),
                "doc_id": shard["doc_id"].take(lines.row[candidate_idx]),
                "line": lines.place[candidate_idx],
                "node": lines.nodes[lines.line[candidate_idx]].view(np.int64),
                "buckets": to_lists(
                    keys[is_bucket][sort_order].view(np.int64),
                    bucket_rows[sort_order],
                    len(candidate_idx),
                ),
                "content": pa.array(contents, pa.binary()).view(pa.string()),
                **{
                    name: pa.array(values, mask=features[0] == 0)
                    for name, values in zip(["size", *BITMAP_COLUMNS], features)
                },
            }
        )

    def _shingles(self, contents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every shingle's hash and line index. Lines shorter than a shingle are padded with line feeds."""
        shingle_chars = self.similarity.shingle_chars
        texts = [
            content.decode(errors="replace").ljust(shingle_chars, "\n")
            for content in contents
        ]
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        window_hashes = _compute_window_hashes(code_points, shingle_chars)
        line_lengths = np.array([len(text) for text in texts])
        is_valid_start = np.ones(len(code_points), bool)
        is_valid_start[
            counts_to_offsets(line_lengths)[1:, None] - np.arange(1, shingle_chars)
        ] = False
        return mix64(window_hashes[is_valid_start[: len(window_hashes)]]), np.repeat(
            np.arange(len(texts)), line_lengths - shingle_chars + 1
        )

    def _band_keys(self, contents: np.ndarray) -> np.ndarray:
        """Compute band keys using one permutation hashing (Li, Owen and Zhang).

        Each signature row is the minimum hash in one bin. Empty bins are densified by copying from the first non-empty
        bin in a per-bin random order (Shrivastava).
        """
        num_bands = self.similarity.bands
        band_rows = self.similarity.band_rows
        num_bins = num_bands * band_rows
        min_hashes = np.full((len(contents), num_bins), _EMPTY_SENTINEL, np.uint64)
        for chunk in _chunk_slices(contents):
            hashes, line_idx = self._shingles(contents[chunk])
            np.minimum.at(
                min_hashes[chunk].ravel(),
                line_idx * num_bins + hash_to_slot(hashes, num_bins),
                hashes,
            )

        signatures, (line_idx, empty_bins) = min_hashes.copy(), np.nonzero(
            min_hashes == _EMPTY_SENTINEL
        )
        for source_bins in np.argsort(
            mix64(
                np.arange(num_bins * num_bins, dtype=np.uint64) + GOLDEN_RATIO_64
            ).reshape(num_bins, num_bins),
            axis=0,
        ):
            signatures[line_idx, empty_bins] = fill_values = min_hashes[
                line_idx, source_bins[empty_bins]
            ]
            line_idx = line_idx[fill_values == _EMPTY_SENTINEL]
            empty_bins = empty_bins[fill_values == _EMPTY_SENTINEL]
        return (
            mix64(signatures + np.arange(num_bins, dtype=np.uint64))
            .reshape(-1, num_bands, band_rows)
            .sum(axis=2)
        )

    def _sizes_and_bitmaps(self, contents: np.ndarray) -> np.ndarray:
        """Return a matrix with one column per line: its shingle set size, followed by its bitmap words."""
        hashes, line_idx, _ = distinct_per_text(*self._shingles(contents))
        num_bits = 64 * len(BITMAP_COLUMNS)
        flip_counts = np.bincount(
            line_idx * num_bits + hash_to_slot(hashes, num_bits),
            minlength=len(contents) * num_bits,
        )
        bitmaps = (
            np.packbits(flip_counts.astype(np.uint8) & 1)
            .view(np.int64)
            .reshape(len(contents), -1)
        )
        return np.vstack([np.bincount(line_idx), bitmaps.T])


def _compute_window_hashes(code_points: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each window's polynomial hash from those of shorter windows, as in exponentiation by squaring."""
    if window_size == 1:
        return code_points
    suffix_size = 1 if window_size % 2 else window_size // 2
    prefix_hashes = _compute_window_hashes(code_points, window_size - suffix_size)
    hashes = prefix_hashes[:-suffix_size] * np.uint64(
        pow(int(GOLDEN_RATIO_64), suffix_size, 2**64)
    )
    hashes += (code_points if suffix_size == 1 else prefix_hashes)[
        window_size - suffix_size :
    ]
    return hashes


def _chunk_slices(contents: np.ndarray) -> list[slice]:
    return list(
        slice_by_weight(
            np.array([len(content) for content in contents], np.int64), _CHUNK_BYTES
        )
    )


def _find_shared_keys(asked: Records) -> Records:
    entries = asked.values
    key_ids, keys = pd.factorize(entries["key"])
    min_owners = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    np.minimum.at(min_owners, key_ids, entries["holder"].copy())
    is_first = entries["holder"] == min_owners[key_ids]
    is_shared = (np.bincount(key_ids, entries["shared"] | ~is_first) > 0)[key_ids]
    return records(
        asked.peers[is_shared],
        _SHARED_KEY_DTYPE,
        entries["key"][is_shared],
        entries["line"][is_shared],
        is_first[is_shared],
    )
