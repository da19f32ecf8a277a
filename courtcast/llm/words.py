"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    expand,
    mix64,
    run_start_mask,
    slice_by_weight,
)

# Process texts in chunks of this size to bound task memory regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts:
    """A batch of texts tokenized into words, the maximal runs of bytes in the class `word_bytes`.

    The words of text `i` span `bounds[i]:bounds[i + 1]`; a null text has no words. `starts`, `ends` and `text_bounds`
    are offsets into `data`, where each text is followed by one space. `fold_case` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: bytes = NON_SPACE,
        fold_case: bool = False,
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so that an 8-byte read from any offset in a word stays in bounds.
        joined = b" ".join([*encoded, b" " * 8])
        joined = joined.lower() if fold_case else joined
        self.data = np.frombuffer(joined, np.uint8)
        self.text_bounds = counts_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(joined.translate(word_bytes), bool), prepend=False)
        )
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(encoded)), self.counts)
        self.hashes = self._hash_words()

    def place(self) -> np.ndarray:
        """Return each word's 0-based position within its text."""
        return np.arange(len(self.hashes)) - self.bounds[self.text_of]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word, inclusive, to the end of its text."""
        return self.bounds[self.text_of + 1] - np.arange(len(self.hashes))

    def window_hashes(self, window_size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram of `window_size` words at each word, truncated at the end of its text."""
        remaining = self.remaining()
        sums = self.hashes.copy()
        weights = mix64(np.arange(window_size, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
        for offset in range(1, min(window_size, len(sums))):
            np.add(
                sums[:-offset],
                self.hashes[offset:] * weights[offset],
                out=sums[:-offset],
                where=remaining[:-offset] > offset,
            )
        return mix64(sums)

    def _hash_words(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(
                    uint64_view[starts]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                )
                + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        row, block_idx = expand((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[row]
        byte_offset = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset
            ),
        )
        return hashes


def distinct_per_text(
    values: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct values with their text indices and counts. Input must be ordered by text."""
    sorted_values = values.copy()
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(text_idx)).tolist(), len(values)]
    ):
        sorted_values[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(text_idx, sorted_values))
    return (
        sorted_values[run_starts],
        text_idx[run_starts],
        np.diff(run_starts, append=len(values)),
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of about `CHUNK_BYTES`.

    Texts are never split across chunks. `func` must return one value per text.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_by_weight(sizes, CHUNK_BYTES)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(text)
