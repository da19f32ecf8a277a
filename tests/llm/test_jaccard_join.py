import random
from collections import Counter
from itertools import combinations

import pytest

from courtcast.llm import queries
from courtcast.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from courtcast.llm.union_find import find_roots
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents, apply_random_edits, generate_text

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def shingles(text, length):
    words = corpus.split_words(corpus.ascii_lower(text))
    return {
        tuple(words[start : start + length])
        for start in range(max(1, len(words) - length + 1))
    } - {()}


def reference_jaccard_components(rows, shingle_size=5, threshold_percent=80):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = corpus.find_connected_components(range(len(rows)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    for index, (doc_id, _) in enumerate(rows):
        member_ids = {rows[member][0] for member in components[index]} - {None}
        yield doc_id, len(shingle_sets[index]), min(member_ids, default=None), degrees[
            index
        ]


@pytest.mark.parametrize(
    ("length", "percent", "tile_shingles"),
    [(5, 80, 300), (1, 80, 300), (2, 35, 20_000)],
)
def test_finds_all_pairs_near_similarity_threshold(
    spark, length, percent, tile_shingles
):
    rng, texts = random.Random(length), []
    for seed, n_words in enumerate(
        [1, 3, 5, 6, 8, 9, 12, 17, 20, 21, 35, 38, 66, 70, 130, 140, 270]
    ):
        base = generate_text(seed, n_words)
        texts += [
            apply_random_edits(
                base, variant, rng.randint(0, 1 + n_words // (7 * length))
            )
            for variant in range(10)
        ]
        texts += [
            generate_text(seed, n_words + extra)
            for extra in (n_words // 5, n_words // 4, n_words // 3)
        ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = find_similar_documents(
        documents(spark, rows),
        length,
        percent,
        shard_bytes=20_000,
        tile_shingles=tile_shingles,
    )
    assert to_multiset(result.select(RESULT_COLUMNS)) == to_multiset(
        reference_jaccard_components(rows, length, percent)
    )


def test_handles_large_duplicate_clusters_and_boilerplate(spark, as_if_large):
    base = generate_text(1, 100)
    boilerplate = generate_text(2, 60)
    texts = [base] * 150 + [
        apply_random_edits(base, seed, seed % 5) for seed in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed + 10, seed % 30)}" for seed in range(100)
    ]
    rows = list(enumerate(reversed(texts)))
    result = find_similar_documents(
        documents(spark, rows), shard_bytes=30_000, tile_shingles=8_000
    )
    assert to_multiset(result.select(RESULT_COLUMNS)) == to_multiset(
        reference_jaccard_components(rows)
    )


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    duplicates = [
        (5, text),
        (5, text),
        (None, text),
        (7, f" {text}\n"),
        (5, generate_text(3, 9)),
        (None, other_text),
        (None, other_text),
    ]
    rows = [*corpus.build_edge_case_rows(), *duplicates, (8, generate_text(99, 25_000))]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    result = find_similar_documents(docs)
    assert to_multiset(result.select(RESULT_COLUMNS)) == to_multiset(
        reference_jaccard_components(rows)
    )
    corpus.assert_conflicting_columns_preserved(result)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    dropped_rows = [
        (5, text),
        (None, text),
        (7, f" {text}\n"),
        (None, other_text),
        (9_004, "ONE"),
        (9_008, generate_text(99, 30_000)),
    ]
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        rows
    ) - to_multiset(dropped_rows)


def test_handles_empty_input(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []


def test_union_find_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *zip(range(400, 440), range(401, 441)), (7, 7)]
    edges += [(999, leaf) for leaf in range(500, 600)]
    components = corpus.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_roots(documents(spark, [*edges, (None, 3)], "a bigint, b bigint"))
    assert to_multiset(roots) == to_multiset(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_report_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(queries.ngram_jaccard_join(spark, small_dir)) == to_multiset(
        reference_jaccard_components(rows)
    )
