import math

import numpy as np
import pytest

from courtcast.llm import queries
from courtcast.llm.top_products import (
    _prune_by_coordinates,
    quantize,
    find_top_k_inner_products,
)
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k_dot_products(query_rows, candidates, k):
    for query_id, query in query_rows:
        scores = [
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(-(2**63), min(2**63 - 1, score)), vec_id) for score, vec_id in scores
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def spread_lengths(chance):
    return chance.normal(size=(1_500, 8)) * chance.lognormal(3, 1.5, (1_500, 1))


def on_a_circle(chance):
    angles = chance.uniform(0, 2 * np.pi, 1_500)
    return 10_000 * np.column_stack([np.cos(angles), np.sin(angles)])


def full_of_ties(chance):
    return chance.integers(-1, 2, (1_500, 3))


@pytest.mark.parametrize("draw", [spread_lengths, on_a_circle, full_of_ties])
def test_pruning_preserves_exact_top_k(spark, draw):
    rows = list(enumerate(draw(np.random.default_rng(0)).astype(int).tolist()))
    vectors = documents(spark, rows, VECTOR_SCHEMA)
    result = find_top_k_inner_products(
        vectors.filter("vec_id % 10 = 0"),
        vectors,
        4,
        slab_rows=600,
        block_rows=60,
        bucket_rows=200,
    )
    assert to_multiset(result) == to_multiset(
        reference_top_k_dot_products(rows[::10], rows, 4)
    )


def test_prunes_by_coordinates_for_high_cosine_bounds_and_by_norm_for_low():
    unit_vectors = on_a_circle(np.random.default_rng(1)) / 10_000
    bounds = np.array([0.9999, 0.3])
    uses_coordinates, query_idx, candidate_idx = _prune_by_coordinates(
        unit_vectors[:2], bounds, np.full(2, 1_500), unit_vectors
    )
    assert uses_coordinates.tolist() == [True, False] and not query_idx.any()
    assert (
        set(np.flatnonzero(unit_vectors @ unit_vectors[0] >= bounds[0]))
        <= set(candidate_idx)
        and len(candidate_idx) < 30
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [0.5, -0.51]), (2, [0.0, 0.0]), (3, []), (4, [-3.0])]
    valid_rows += [(5, [2.0**40, 1.0, 1.0]), (6, [-(2.0**40)] * 900)]
    valid_rows += [valid_rows[0], (7, [2.0**21, 1 / 64]), (8, [2.0**21, 3 / 64])]
    invalid_rows = [
        (None, [1.0]),
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [-math.inf]),
    ]
    embeddings = documents(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<double>"
    )
    vectors = corpus.with_clashing_columns(quantize(embeddings, 64))
    quantized = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in valid_rows
    ]
    assert to_multiset(
        find_top_k_inner_products(vectors, vectors, 20, slab_rows=4)
    ) == to_multiset(reference_top_k_dot_products(set(quantized), quantized, 20))
    assert find_top_k_inner_products(vectors.limit(0), vectors, 3).collect() == []
    assert find_top_k_inner_products(vectors, vectors.limit(0), 3).collect() == []


def test_report_matches_reference(spark, small_dir):
    embeddings = queries.read_table(spark, small_dir, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in embeddings
    ]
    result = queries.exact_top_k(spark, small_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(result) == to_multiset(
        reference_top_k_dot_products(
            [row for row in rows if row[0] % 20 == 0], rows, 20
        )
    )
