"""A word-level suffix array for one shard of texts."""

import numpy as np
import pandas as pd

from courtcast.llm.arrays import find_indices, run_start_mask
from courtcast.llm.words import TokenizedTexts


class SuffixArray:
    """A suffix array over a shard's integer-encoded words.

    `symbols` holds the word ids, with a unique sentinel after each text so that no match spans two texts. `order`
    lists all positions of `symbols` in sorted suffix order. Text `i` starts at `text_starts[i]`.
    """

    def __init__(self, words: TokenizedTexts):
        word_ids, self._vocabulary = pd.factorize(words.hashes)
        text_idx = np.arange(len(words.counts))
        self.symbols = np.insert(
            word_ids, words.bounds[1:], len(self._vocabulary) + text_idx
        )
        self.text_starts = words.bounds[:-1] + text_idx
        self.order = _sort_suffixes(self.symbols)

    def encode(self, words: TokenizedTexts) -> np.ndarray:
        """Encode other texts with this shard's vocabulary, using -1 for out-of-vocabulary words."""
        return find_indices(words.hashes, self._vocabulary)

    def search(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each `pattern[start:start + length]`, return the range of `order` whose suffixes have that prefix."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active = np.arange(len(starts))
        for depth in range(lengths.max(initial=0)):
            active = active[(low[active] < high[active]) & (lengths[active] > depth)]
            targets = pattern[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at `depth` is at least its target.

        The suffixes in a range must share their first `depth` symbols.
        """
        while len(pending := np.flatnonzero(low < high)):
            mid = (low[pending] + high[pending]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[pending]
            low[pending[is_below]] = mid[is_below] + 1
            high[pending[~is_below]] = mid[~is_below]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers). Each pass sorts only the suffixes that are still tied."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    keys, prefix_length = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
