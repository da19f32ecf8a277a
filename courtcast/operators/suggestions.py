"""Fuzzy-match suggestions for input names that do not resolve to a team.

Similarity is the Ratcliff-Obershelp ratio: twice the matched characters over the sum of both lengths. The search is
exact, and n-gram blocking prunes little, since a top-k match may share only common n-grams. Texts and names are
therefore compared in tiles of bounded size, each emitting only the top k per text; the cross join is never
materialized. Within a tile, upper bounds from character overlap and then the longest common subsequence (LCS) prune
nearly all candidates before scoring.
"""

import math
from collections import Counter
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from courtcast.functions.sql import exprs
from courtcast.functions.text import casefold, is_digits, strip
from courtcast.operators.teams import build_name_lookup
from courtcast.scaling.lookup import join_lookup_on_keys, skew_safe_anti_join
from courtcast.scaling.tiles import JoinSide, tiled_apply
from courtcast.sources.workspace import checkpoint, write_scratch_table

# Baseline number of texts per tile. Once there are enough tiles for all cores, tiles grow up to NAMES_PER_TILE texts.
ROWS_PER_TILE = 4_000
NAMES_PER_TILE = 250_000

_TILES_PER_CORE = 2
# Thresholds are tried in descending order; the search stops early once enough matches meet the current one.
_SIMILARITY_THRESHOLDS = (0.85, 0.75, 0.675)
_WORD_BITS = 64
# Tolerance on bounds, so floating-point rounding never prunes a name exactly at the threshold.
_EPSILON = 1e-9


def suggest_for_unresolved_names(
    texts: DataFrame, teams: DataFrame, count: int = 3, cutoff: float = 0.6
) -> DataFrame:
    """Return ranked fuzzy `matches` for each distinct `team_text` that is neither an id nor a known name.

    Texts with no match are omitted.
    """
    names = checkpoint(build_name_lookup(teams))
    normalized_texts = (
        texts.select("team_text")
        .distinct()
        .selectExpr("team_text", f"{strip('team_text')} AS stripped")
        .where(f"stripped != '' AND NOT {is_digits('stripped')}")
        .selectExpr("team_text", f"{casefold('stripped')} AS typed")
    )
    unresolved = checkpoint(
        skew_safe_anti_join(
            normalized_texts, names.selectExpr("folded AS typed"), ["typed"]
        )
    )
    closest_names = find_closest_names(
        unresolved.select("typed").distinct(), names.select("folded"), count, cutoff
    )
    match_expr = (
        "struct(suggestion_no, team_name AS suggested_name, team_id, similarity)"
    )
    matches = (
        join_lookup_on_keys(
            write_scratch_table(closest_names, "suggestions"), names, ["folded"]
        )
        .groupBy("typed")
        .agg(*exprs(f"sort_array(collect_list({match_expr})) AS matches"))
    )
    return join_lookup_on_keys(unresolved, matches, ["typed"], "inner").select(
        "team_text", "matches"
    )


def find_closest_names(
    texts: DataFrame, names: DataFrame, count: int = 3, cutoff: float = 0.6
) -> DataFrame:
    """Return the most similar distinct `folded` names per distinct `typed` text, breaking ties by name descending."""
    if not 0 < cutoff <= 1:
        raise ValueError("The cutoff must be above 0 and at most 1")
    # The match count cannot exceed the shorter string's length, so overly long inputs can be filtered out up front.
    max_text_length = (names.selectExpr("max(length(folded))").first()[0] or 0) * (
        2 - cutoff
    ) / cutoff + _EPSILON
    texts = texts.where(
        f"length(typed) BETWEEN 1 AND {int(max_text_length)}"
    ).selectExpr("typed", "0 AS pool")
    texts = checkpoint(texts)
    names = names.where("folded != ''").selectExpr("folded", "0 AS pool")
    target_tiles = _TILES_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    texts_per_tile = max(
        ROWS_PER_TILE, min(math.ceil(texts.count() / target_tiles), NAMES_PER_TILE)
    )
    join_sides = JoinSide(texts, "typed", texts_per_tile), JoinSide(
        names, "folded", NAMES_PER_TILE
    )
    match_tile = partial(_find_closest_in_tile, count=count, cutoff=cutoff)
    rank_expr = "row_number() OVER (PARTITION BY typed ORDER BY similarity DESC, folded DESC) AS suggestion_no"
    return (
        tiled_apply(
            *join_sides,
            ["pool"],
            match_tile,
            "typed string, folded string, similarity double",
        )
        .selectExpr("*", rank_expr)
        .where(f"suggestion_no <= {int(count)}")
    )


def _find_closest_in_tile(
    texts: pd.DataFrame, names: pd.DataFrame, count: int, cutoff: float
) -> pd.DataFrame:
    name_index = _NameIndex(set(names["folded"]))
    rows = [
        (text, name, similarity)
        for text in sorted(set(texts["typed"]), key=len)
        for similarity, name in name_index.closest(text, count, cutoff)
    ]
    return pd.DataFrame(rows, columns=["typed", "folded", "similarity"])


class _NameIndex:
    """Per-character index of one tile's names, used to compute vectorized upper bounds on similarity."""

    def __init__(self, names: set[str]):
        self._names = sorted(names, key=len)
        self._lengths = lengths = np.array([len(name) for name in self._names])
        code_points = np.frombuffer("".join(self._names).encode("utf-32-le"), np.uint32)
        name_offsets = lengths.cumsum() - lengths

        @lru_cache(64)
        def get_occurrences(char: str) -> tuple[np.ndarray, np.ndarray]:
            """Return, per name, the character's count and a bitmask of its positions below `_WORD_BITS`."""
            char_offsets = np.flatnonzero(code_points == ord(char))
            name_indices = np.searchsorted(name_offsets, char_offsets, "right") - 1
            positions = char_offsets - name_offsets[name_indices]
            bitmasks = np.zeros(len(lengths), np.uint64)
            in_word = positions < _WORD_BITS
            np.add.at(
                bitmasks,
                name_indices[in_word],
                np.uint64(1) << positions[in_word].astype(np.uint64),
            )
            return (
                np.bincount(name_indices, minlength=len(lengths)).astype(
                    np.min_scalar_type(lengths[-1])
                ),
                bitmasks,
            )

        @lru_cache(len(_SIMILARITY_THRESHOLDS) + 1)
        def get_min_matches(text_length: int, threshold: float) -> np.ndarray:
            """Return, per name, how many characters a text of this length must match to reach the threshold."""
            min_matches = np.ceil(threshold * (text_length + lengths) / 2 - _EPSILON)
            return min_matches.clip(0, text_length + 1).astype(
                np.min_scalar_type(text_length + 1)
            )

        self._occurrences = get_occurrences
        self._needed = get_min_matches

    def closest(self, text: str, count: int, cutoff: float) -> list[tuple[float, str]]:
        """Return the top `count` (similarity, name) pairs at or above `cutoff`.

        Candidates are scored in descending order of upper bound until none can improve the result.
        """
        overlap = np.zeros(len(self._names), np.min_scalar_type(len(text) + 1))
        for char, frequency in Counter(text).items():
            char_counts, _ = self._occurrences(char)
            for occurrence in range(frequency):
                overlap += (char_counts > occurrence).view(np.uint8)
        top_matches = []
        min_score = cutoff
        scored_names = set()
        for threshold in [
            *(threshold for threshold in _SIMILARITY_THRESHOLDS if threshold > cutoff),
            cutoff,
        ]:
            candidates = np.flatnonzero(overlap >= self._needed(len(text), threshold))
            candidates = candidates[
                2.0 * overlap[candidates] / (len(text) + self._lengths[candidates])
                >= min_score
            ]
            if not len(candidates):
                continue
            max_matches = np.minimum(
                overlap[candidates], self._in_order(text, candidates)
            )
            upper_bounds = 2.0 * max_matches / (len(text) + self._lengths[candidates])
            eligible = np.flatnonzero(upper_bounds >= min_score)
            for i in eligible[np.argsort(-upper_bounds[eligible])]:
                if upper_bounds[i] < min_score:
                    break
                if (name := self._names[candidates[i]]) not in scored_names:
                    scored_names.add(name)
                    if (
                        similarity := 2.0
                        * _matched(name, text)
                        / (len(name) + len(text))
                    ) >= min_score:
                        top_matches = sorted(
                            [*top_matches, (similarity, name)], reverse=True
                        )[:count]
                        min_score = (
                            top_matches[-1][0]
                            if len(top_matches) == count > 0
                            else cutoff
                        )
            if min_score >= threshold:
                break
        return top_matches

    def _in_order(self, text: str, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the LCS length of the text and each candidate (bit-parallel; Hyyrö, 2004).

        The bound is exact for names of up to `_WORD_BITS` characters. Any further characters all count as matched.
        """
        position_masks = {
            char: self._occurrences(char)[1][candidates] for char in set(text)
        }
        unmatched = np.full(len(candidates), ~np.uint64(0))
        for char in text:
            match_bits = unmatched & position_masks[char]
            unmatched = (unmatched + match_bits) | (unmatched - match_bits)
        return np.bitwise_count(~unmatched) + np.maximum(
            self._lengths[candidates] - _WORD_BITS, 0
        )


def _matched(name: str, text: str) -> int:
    """Count matching characters using the Ratcliff-Obershelp algorithm.

    Match the longest common substring, taking the earliest on ties, then repeat on either side of it.
    """
    total, stack = 0, [(name, text)]
    while stack:
        name, text = stack.pop()
        start = size = pos = 0
        while pos + size < len(name):
            if name[pos : pos + size + 1] in text:
                start, size = pos, size + 1
            else:
                pos += 1
        if size:
            before, _, after = text.partition(name[start : start + size])
            stack += [(name[:start], before), (name[start + size :], after)]
            total += size
    return total
