import random
from functools import partial
from itertools import combinations

import pytest

from courtcast.llm import line_banding, line_banding_sql, queries
from courtcast.llm.fuzzy_lines import remove_fuzzy_lines
from courtcast.llm.line_similarity import LineSimilarity
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents, apply_random_edits, generate_text

parametrize_banding = pytest.mark.parametrize(
    "banding",
    [
        partial(line_banding.find_suspects, shard_bytes=30_000),
        line_banding_sql.find_suspects,
    ],
    ids=["numpy", "sql"],
)


def reference_fuzzy_line_dedup(rows, shingle_size=9):
    """Deduplicate similar lines by brute force and return each row's ID, remaining text and removed line count."""
    lines = {
        line
        for _, text in rows
        for line in (text or "").split("\n")
        if corpus.split_words(line)
    }
    shingle_sets = {
        line: {
            line[start : start + shingle_size]
            for start in range(max(1, len(line) - shingle_size + 1))
        }
        for line in lines
    }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(lines, 2)
        if 0.8 <= len(shingle_sets[a]) / len(shingle_sets[b]) <= 1.25
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    components = corpus.find_connected_components(lines, edges)
    seen = set()
    results = {}
    for doc_id, text in sorted(
        set(map(tuple, rows)), key=lambda row: (row[0] is None, row[0])
    ):
        retained_lines = []
        doc_lines = (text or "").split("\n")
        for line in doc_lines:
            retained_lines += [] if line in seen else [line]
            seen |= components.get(line, set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(doc_lines) - len(retained_lines),
        )
    return [results[tuple(row)] for row in rows]


def outcome(result):
    return to_multiset(result.select("doc_id", "text", "n_removed"))


@parametrize_banding
def test_finds_all_matches_in_large_near_duplicate_clusters(
    spark, as_if_large, banding
):
    rng, lines = random.Random(0), [generate_text(seed, 40) for seed in range(3)]
    for seed in range(400):
        lines.append(apply_random_edits(rng.choice(lines), seed, rng.randint(1, 3)))
    lines += [lines[0]] * 200 + [generate_text(seed, 12) for seed in range(10, 110)]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::150])) for doc_id in range(150)]
    # This many short LSH bands give full recall and also fill the buckets with false positives.
    result = remove_fuzzy_lines(
        documents(spark, rows), LineSimilarity(bands=20, band_rows=2), banding
    )
    assert outcome(result) == to_multiset(reference_fuzzy_line_dedup(rows))


@parametrize_banding
def test_default_bands_have_high_recall_and_no_false_positives(spark, banding):
    rows = [
        (
            seed,
            f"{generate_text(seed, 30)}\n{apply_random_edits(generate_text(seed, 30), seed, 1 + seed % 3)}",
        )
        for seed in range(600)
    ]
    actual, expected = outcome(
        remove_fuzzy_lines(documents(spark, rows), find_suspects=banding)
    ), reference_fuzzy_line_dedup(rows)
    actual, expected = (
        {row for row in result if row[2]} for result in (actual, expected)
    )
    assert actual <= expected and 200 < 0.99 * len(expected) <= len(actual) < 550


@parametrize_banding
def test_handles_edge_case_rows(spark, banding):
    line = generate_text(1, 30)
    long_line = generate_text(99, 29_000)
    duplicate_row = (3, f"{line}\n\n \n{line}!\nend\n")
    rows = [
        *corpus.build_edge_case_rows(),
        duplicate_row,
        duplicate_row,
        (None, f"\n{line}\nend"),
        (4, long_line),
        (4, "🙂" * 9),
        (5, "🙂" * 12),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    result = remove_fuzzy_lines(docs, find_suspects=banding)
    assert outcome(result) == to_multiset(reference_fuzzy_line_dedup(rows))
    assert to_multiset(
        result.filter("doc_id IS NULL")
        .selectExpr("n_lines", "inline(removed_lines)")
        .drop("class_id")
    ) == to_multiset([(3, 1, 3), (3, 2, 3)])
    corpus.assert_conflicting_columns_preserved(result)
    assert remove_fuzzy_lines(docs.limit(0), find_suspects=banding).collect() == []


def test_sql_banding_shuffles_lines_once(spark, as_if_large):
    docs = documents(
        spark,
        [
            (seed, f"{generate_text(seed, 12)}\n{generate_text(0, 12)}")
            for seed in range(60)
        ],
    )
    candidates = line_banding_sql.find_candidate_occurrences(
        docs.selectExpr("doc_id AS doc_key", "*"), LineSimilarity()
    )
    assert len(candidates.collect()) >= 61
    plan = (
        candidates._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("posexplode") == 1 and "ReusedExchange" in plan


def test_report_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert outcome(queries.fuzzy_line_dedup(spark, small_dir)) == to_multiset(
        reference_fuzzy_line_dedup(rows)
    )
