import random

import pytest

from courtcast.llm import queries
from courtcast.llm.repeated_passages import remove_repeated_passages
from tests.failures import losing_executor_data
from tests.llm import corpus
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def reference_passage_dedup(rows, window=20):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, len(words), len(removed), " ".join(
            w for i, w in enumerate(words) if i not in removed
        )


def outcome(result):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    )


@pytest.mark.parametrize("window", [1, 7, 20])
def test_removes_repeated_passages_at_every_alignment(spark, window):
    rng = random.Random(window)
    passage = generate_text(0, 80).split()
    rows = []
    for doc_id in rng.sample(range(-100, 100), 120):
        start = rng.randrange(50)
        length = window + rng.choice([-1, 0, 0, 1, 9])
        prefix = generate_text(doc_id + 1_000, rng.randrange(25))
        parts = [
            prefix,
            *passage[start : start + length],
            generate_text(doc_id + 2_000, 5),
        ]
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(parts)))
    rows += [
        (doc_id, apply_random_edits(generate_text(7, 200), doc_id, 4))
        for doc_id in range(200, 230)
    ]
    rows += [
        (doc_id, " ".join(rng.choices("aaab", k=150))) for doc_id in range(300, 310)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=8_000
    ).collect()
    assert outcome(result) == to_multiset(reference_passage_dedup(rows, window))

    words = {doc_id: split_words(text) for doc_id, text in rows}
    for row in result:
        for start, length, source_id, source_start in row.repeats:
            assert length >= window and (source_id, source_start) < (row.doc_id, start)
            assert (
                words[row.doc_id][start : start + length]
                == words[source_id][source_start : source_start + length]
            )


def test_extends_matches_to_full_passage_and_preserves_other_whitespace(spark):
    passage = generate_text(1, 57)
    rows = [(1, f"a b c {passage} d"), (2, f" e\tf\n{passage}\n g  h\n")]
    result = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [rows[0][1], " e\tf\ng  h\n"]
    assert [list(map(tuple, row.repeats)) for row in result] == [[], [(2, 57, 1, 3)]]


def test_handles_edge_case_rows(spark):
    duplicate_row = (1, generate_text(1, 30))
    null_id_row = (None, generate_text(2, 30))
    rows = [
        *corpus.build_edge_case_rows(),
        duplicate_row,
        duplicate_row,
        null_id_row,
        (2**62, null_id_row[1]),
        (2, generate_text(99, 25_000)),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    cleaned = remove_repeated_passages(docs, shard_bytes=50_000)
    corpus.assert_conflicting_columns_preserved(cleaned, "n_words")
    result = cleaned.collect()
    assert outcome(result) == to_multiset(reference_passage_dedup(rows))
    assert {row.doc_id for row in result if row.text is None} == {9_000, 9_009}
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_report_matches_reference_after_shuffle_data_loss(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*fields, corpus.sha256(deduped_text))
        for *fields, deduped_text in reference_passage_dedup(rows)
    ]
    with losing_executor_data(spark, every_seconds=0.5):
        assert to_multiset(
            queries.substring_dedup(spark, small_dir).drop("repeats")
        ) == to_multiset(expected)
