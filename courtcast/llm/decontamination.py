"""Detect benchmark contamination with suffix arrays and remove the affected training documents.

Each task builds suffix arrays over shards of its own documents and binary-searches them for the benchmark's suffixes.
The corpus is never shuffled, so duplicates and common passages cannot create a hot key.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.arrays import expand, slice_by_weight, to_lists, to_structs
from courtcast.llm.frames import (
    checkpoint_and_release_shuffle,
    unwrap_columns,
    wrap_columns,
)
from courtcast.llm.suffix_array import SuffixArray
from courtcast.llm.words import ALPHANUMERIC, TokenizedTexts, map_texts

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# Target size of each broadcast benchmark block. A larger benchmark needs one pass over the corpus per block.
BLOCK_BYTES = 16 << 20

_ITEM_OVERHEAD_BYTES = 32
_OCCURRENCES_PER_BATCH = 1_000_000

_COVERED_WORDS = """
    aggregate(
        matches,
        named_struct('reach', 0L, 'words', 0L),
        (seen, m) -> named_struct(
            'reach', greatest(seen.reach, m.start + m.length),
            'words', seen.words + greatest(0, m.start + m.length - greatest(seen.reach, m.start))),
        seen -> seen.words)"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row of `docs` with exact matches between its `text` and the `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The following columns
    are added, replacing any with the same name:

    - `matches`: every maximal exact match of at least `window_size` words, or of an entire shorter item, as a sorted
      array of (`start`, `length`, `item_id`, `item_start`), measured in words with zero-based offsets;
    - `n_words`, `n_hit` (words covered by a match), `item_ids` (distinct, sorted) and `longest_match` (0 if none);
    - `contaminated`: whether matches cover at least one word and at least `threshold_percent` of all words.

    Null and empty texts on either side have no words and never match. Long texts are not truncated. Each row of `docs`
    is scored independently, including duplicates, while benchmark items are deduplicated. An item with a null id counts
    toward `n_hit` but is omitted from `item_ids`. An empty benchmark flags nothing, and empty `docs` produces no rows.
    """
    scored_df = _score_contamination(
        docs, benchmark, window_size, threshold_percent, block_bytes
    )
    return unwrap_columns(
        scored_df,
        "n_words",
        "n_hit",
        "item_ids",
        "longest_match",
        "matches",
        "contaminated",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the columns unchanged."""
    return unwrap_columns(
        _score_contamination(
            docs, benchmark, window_size, threshold_percent, block_bytes
        ).filter("NOT contaminated")
    )


def get_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return each leaked item's longest match and its location, given the output of `find_contamination`.

    Ties are broken by the lowest `doc_id`, then `start`, then `item_start`.
    """
    return (
        contamination_df.selectExpr("doc_id", "inline(matches)")
        .groupBy("item_id")
        .agg(
            F.expr(
                "min(struct(-length AS shortness, doc_id, start, item_start, length)) AS best"
            )
        )
        .select(
            "item_id", "best.length", "best.item_start", "best.doc_id", "best.start"
        )
    )


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    threshold_percent: int,
    block_bytes: int,
) -> DataFrame:
    if window_size < 1:
        raise ValueError("A window has at least one word")
    items_df = checkpoint_and_release_shuffle(
        benchmark.select("item_id", "text").filter("text != ''").distinct()
    )
    total_bytes = (
        items_df.select(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    df = wrap_columns(docs, matches=F.array())
    for block_id in range(num_blocks):
        search_result = _search_benchmark_block(
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            ),
            window_size,
        )
        df = (checkpoint_and_release_shuffle(df) if block_id else df).withColumn(
            "found", search_result
        )
        df = df.selectExpr(
            "row",
            "found.n_words",
            "sort_array(concat(matches, found.matches)) AS matches",
        )
    return df.selectExpr(
        "*",
        f"{_COVERED_WORDS} AS n_hit",
        "sort_array(array_distinct(array_compact(matches.item_id))) AS item_ids",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    ).selectExpr(
        "*",
        f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words AS contaminated",
    )


def _search_benchmark_block(block_df: DataFrame, window_size: int) -> Column:
    """Broadcast a size-bounded benchmark block and return a column with the word count and matches for `row.text`."""
    broadcast_block = block_df.sparkSession.sparkContext.broadcast(block_df.toArrow())
    task_cache: dict[str, TokenizedTexts] = {}

    def search_shard(texts: pa.Array) -> pa.Array:
        if not task_cache:
            task_cache["items"] = TokenizedTexts(
                broadcast_block.value["text"], ALPHANUMERIC, fold_case=True
            )
        doc_tokens = TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)
        item_tokens = task_cache["items"]
        index = SuffixArray(doc_tokens)
        shard_pos, item_pos, lengths = _find_maximal_matches(
            index, item_tokens, window_size
        )
        doc_indices = np.searchsorted(index.text_starts, shard_pos, "right") - 1
        matches = to_structs(
            start=shard_pos - index.text_starts[doc_indices],
            length=lengths,
            item_id=broadcast_block.value["item_id"]
            .combine_chunks()
            .take(item_tokens.text_of[item_pos]),
            item_start=item_tokens.place()[item_pos],
        )
        return to_structs(
            n_words=doc_tokens.counts,
            matches=to_lists(matches, doc_indices, len(texts)),
        )

    match_schema = f"start bigint, length bigint, item_id {dict(block_df.dtypes)['item_id']}, item_start bigint"
    return map_texts(
        search_shard,
        f"n_words bigint, matches array<struct<{match_schema}>>",
        "row.text",
    )


def _find_maximal_matches(
    index: SuffixArray, item_tokens: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard position, item token position and length of each maximal match, sorted by shard position.

    Consecutive windows found at consecutive shard positions form a single match, so only the occurrences that start or
    end a match are kept. Within one alignment of an item against the shard, starts and ends alternate.
    """
    pattern = index.encode(item_tokens)
    word_offsets = item_tokens.place()
    remaining = item_tokens.remaining()
    min_lengths = np.minimum(item_tokens.counts, window_size)[item_tokens.text_of]
    suffixes = np.flatnonzero(remaining >= min_lengths)
    low, high = index.search(pattern, suffixes, min_lengths[suffixes])
    prev_symbols = np.where(word_offsets > 0, np.roll(pattern, 1), -1)
    next_symbols = np.where(
        remaining > min_lengths,
        pattern.take(np.arange(len(pattern)) + min_lengths, mode="clip"),
        -1,
    )

    match_starts = [np.empty((2, 0), np.int64)]
    match_ends = [np.empty((2, 0), np.int64)]
    for batch in slice_by_weight(high - low, _OCCURRENCES_PER_BATCH):
        row_indices, offsets = expand(high[batch] - low[batch])
        shard_pos, item_pos = pairs = np.stack(
            [
                index.order[low[batch][row_indices] + offsets],
                suffixes[batch][row_indices],
            ]
        )
        match_starts.append(
            pairs[:, index.symbols[shard_pos - 1] != prev_symbols[item_pos]]
        )
        match_ends.append(
            pairs[
                :,
                index.symbols[shard_pos + min_lengths[item_pos]]
                != next_symbols[item_pos],
            ]
        )

    def sort_by_alignment(batches: list[np.ndarray]) -> np.ndarray:
        shard_pos, item_pos = pairs = np.hstack(batches)
        return pairs[:, np.lexsort((item_pos, shard_pos - item_pos))]

    (shard_pos, first_window), (_, last_window) = sort_by_alignment(
        match_starts
    ), sort_by_alignment(match_ends)
    order = np.argsort(shard_pos)
    return (
        shard_pos[order],
        first_window[order],
        (last_window - first_window + min_lengths[last_window])[order],
    )
