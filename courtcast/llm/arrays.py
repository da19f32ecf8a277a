"""Helpers for ragged arrays, stored as a flat NumPy array of values plus the start offset of each row."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_slot(hashes: np.ndarray, num_slots: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to slots by their upper 32 bits, leaving the lower 32 bits usable as a fingerprint."""
    return ((hashes >> 32) * np.asarray(num_slots, np.uint64) >> 32).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the length of each row, return every value's row index and its position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_indices(values: np.ndarray, unique_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `unique_values`, or -1 if it is not found."""
    return pd.Index(unique_values).get_indexer(values)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total weight of at most `max_weight`. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_lists(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one Arrow list per row. The values must already be sorted by `row_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_array(list_column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list. The column must not contain nulls."""
    combined = list_column.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy().astype(
        np.int64
    )
