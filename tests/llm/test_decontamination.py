import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtcast.llm import queries
from courtcast.llm.decontamination import (
    decontaminate,
    find_contamination,
    get_longest_matches,
)
from courtcast.llm.suffix_array import SuffixArray
from courtcast.llm.words import TokenizedTexts
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents, generate_text

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def reference_contamination(text, items, ngram_size=13):
    """Return the word count, the contaminated word count and the IDs of matching benchmark items."""
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab ", max_size=40), min_size=1, max_size=5))
def test_suffixes_are_sorted(texts):
    index = SuffixArray(TokenizedTexts(pa.array(texts, pa.string())))
    symbols = index.symbols.tolist()
    assert np.array_equal(
        index.order, sorted(range(len(symbols)), key=lambda start: symbols[start:])
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_all_maximal_matches_are_found(spark, block_bytes):
    rng = random.Random(1)
    items, rows = (
        [
            (row_id, " ".join(rng.choices("abC", k=rng.randint(0, max_words))))
            for row_id in range(count)
        ]
        for count, max_words in ((14, 16), (40, 60))
    )
    contamination = find_contamination(
        documents(spark, rows),
        documents(spark, items, ITEM_SCHEMA),
        4,
        block_bytes=block_bytes,
    )
    for row in contamination.collect():
        words, expected = tokenize(row.text), []
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items
        ):
            for start in range(len(words)):
                for item_start in range(len(item_words)):
                    match_flags = [
                        a == b for a, b in zip(words[start:], item_words[item_start:])
                    ] + [False]
                    is_left_maximal = not (
                        start
                        and item_start
                        and words[start - 1] == item_words[item_start - 1]
                    )
                    if is_left_maximal and match_flags.index(False) >= min(
                        4, len(item_words)
                    ):
                        expected.append(
                            (start, match_flags.index(False), item_id, item_start)
                        )
        assert list(map(tuple, row.matches)) == sorted(expected)
        assert (row.n_words, row.n_hit, row.item_ids) == reference_contamination(
            row.text, items, 4
        )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leaked_text = generate_text(1, 13)
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (2, None),
        (3, "?!"),
        (None, "One"),
        (10, "a " * 40),
        (11, generate_text(99, 500)),
    ]
    edge_cases = [
        (1, f"{leaked_text} {generate_text(2, 247)}"),
        (2, f"{leaked_text} {generate_text(2, 248)}"),
        (None, leaked_text.replace(" ", ", ")),
    ]
    rows = [*corpus.build_edge_case_rows(), *edge_cases, edge_cases[0]]
    docs = documents(spark, rows)
    benchmark = documents(spark, items, ITEM_SCHEMA)
    contamination = find_contamination(docs, benchmark)
    result = contamination.collect()
    assert len(result) == len(rows)
    assert all(
        (row.n_words, row.n_hit, row.item_ids)
        == reference_contamination(row.text, items)
        for row in result
    )
    contaminated_ids = {row.doc_id for row in result if row.contaminated}
    assert contaminated_ids == {1, None, 9_003, 9_004, 9_006}
    assert to_multiset(decontaminate(docs, benchmark)) == to_multiset(
        row for row in rows if row[0] not in contaminated_ids
    )
    assert (11, 500, 0, 9_008, 0) in to_multiset(get_longest_matches(contamination))


def test_handles_empty_tables_and_conflicting_columns(spark):
    docs = documents(spark, [(1, "a b"), (2, "c")])
    benchmark = documents(spark, [(1, "c")], ITEM_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert decontaminate(docs, benchmark.limit(0)).count() == 2
    docs, benchmark = map(corpus.with_clashing_columns, (docs, benchmark))
    corpus.assert_conflicting_columns_preserved(
        find_contamination(docs, benchmark), "matches", "n_words"
    )
    corpus.assert_conflicting_columns_preserved(decontaminate(docs, benchmark))


def test_report_matches_brute_force(spark, small_dir):
    items = queries.read_table(spark, small_dir, "benchmark").collect()
    expected = []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        n_words, n_hit, item_ids = reference_contamination(row.text, items)
        digest = corpus.sha256(",".join(sorted(map(str, item_ids))))
        expected.append(
            (
                row.doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, small_dir).drop(
            "longest_match", "matches"
        )
    ) == to_multiset(expected)
