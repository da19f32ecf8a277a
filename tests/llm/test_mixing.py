import random

import numpy as np
import pytest

from courtcast.llm import queries
from courtcast.llm.mixing import Marginal, mix_documents, mix_texts, build_mixing_plan
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents

TOKEN_COUNT_SCHEMA = (
    "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
)
TARGET_MARGINALS = [
    Marginal("source", {"web": 5, "books": 3, None: 2}),
    Marginal("lang", exponent=0),
    Marginal("topic", {0: 0.3, 1: 0.7}),
]


@pytest.fixture(scope="module")
def counted(spark):
    """Return document token counts skewed toward one source with a different language and topic distribution."""
    rng, rows = random.Random(0), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None, "spam"], [60, 20, 15, 5])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        topic = int(rng.random() < (0.4 if lang == "en" else 0.7))
        rows.append((doc_id, source, lang, topic, rng.randint(1, 99)))
    return documents(spark, rows, TOKEN_COUNT_SCHEMA)


def sum_sampled_tokens(plan, column):
    strata = plan.selectExpr(f"values.{column}", "tokens * probability AS drawn")
    return dict(strata.groupBy(column).sum("drawn").collect())


def test_plan_meets_every_marginal_with_one_factor_per_value(counted):
    plan = build_mixing_plan(counted, TARGET_MARGINALS, 0.2, tolerance=1e-8)
    token_budget = 0.2 * counted.groupBy().sum("n_tokens").first()[0]
    expected_shares = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2, "spam": 0},
        "lang": {"en": 0.5, "de": 0.5},
    }
    for column, shares in (expected_shares | {"topic": {0: 0.3, 1: 0.7}}).items():
        assert sum_sampled_tokens(plan, column) == pytest.approx(
            {value: share * token_budget for value, share in shares.items()}
        )

    strata = plan.filter("probability > 0").collect()
    column_values = {
        pair for stratum in strata for pair in stratum["values"].asDict().items()
    }
    design = np.array(
        [
            [stratum["values"][column] == value for column, value in column_values]
            for stratum in strata
        ],
        float,
    )
    log_probabilities = np.log([stratum.probability for stratum in strata])
    assert design @ np.linalg.lstsq(design, log_probabilities)[0] == pytest.approx(
        log_probabilities
    )


def test_sample_matches_plan_regardless_of_partitioning(counted):
    sample = mix_documents(counted, TARGET_MARGINALS, 0.3)
    corpus.assert_no_python_udfs(sample)
    token_counts = dict(sample.groupBy("source").sum("n_tokens").collect())
    shares = {
        source: count / sum(token_counts.values())
        for source, count in token_counts.items()
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.3, None: 0.2}, abs=0.015)
    assert to_multiset(
        mix_documents(counted.repartition(7), TARGET_MARGINALS, 0.3).select("doc_id")
    ) == to_multiset(sample.select("doc_id"))


def test_rare_value_is_fully_sampled_and_shortfall_is_redistributed(spark):
    docs = documents(
        spark,
        [(1, "a", "en", 0, 10), (2, "b", "en", 0, 190), (3, "c", "en", 0, 800)],
        TOKEN_COUNT_SCHEMA,
    )
    plan = build_mixing_plan(docs, [Marginal("source", exponent=0)], 0.5)
    assert sum_sampled_tokens(plan, "source") == pytest.approx(
        {"a": 10, "b": 190, "c": 300}
    )


def test_conflicting_targets_warn_and_prioritize_first_marginal(spark):
    docs = documents(
        spark, [(1, "a", "en", 0, 500), (2, "b", "de", 0, 500)], TOKEN_COUNT_SCHEMA
    )
    with pytest.warns(UserWarning, match="cannot all be met"):
        plan = build_mixing_plan(
            docs,
            [Marginal("source", {"a": 3, "b": 1}), Marginal("lang", exponent=0)],
            0.4,
        )
    assert sum_sampled_tokens(plan, "source") == pytest.approx({"a": 300, "b": 100})


def test_handles_edge_case_rows(spark):
    rows = [(*row, None, "en") for row in corpus.build_edge_case_rows()] + [
        (None, "a b", "web", None)
    ] * 2
    docs = corpus.with_clashing_columns(
        documents(spark, rows, f"{corpus.DOCUMENT_SCHEMA}, source string, lang string")
    )
    full_sample = mix_texts(docs, queries.MIX_MARGINALS, 1.0)
    assert full_sample.dtypes == docs.dtypes and to_multiset(
        full_sample
    ) == to_multiset(docs)
    assert mix_texts(
        docs.filter("doc_id IS NULL"), queries.MIX_MARGINALS, 0.5
    ).count() in (0, 2)
    assert (
        mix_texts(docs.filter("text IS NULL"), queries.MIX_MARGINALS, 1.0).count() == 2
    )
    assert mix_texts(docs.limit(0), queries.MIX_MARGINALS, 0.5).collect() == []


def test_production_mix_samples_about_half_of_the_documents(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    sample = to_multiset(queries.source_mixing(spark, small_dir))
    assert sample <= to_multiset(docs) and 0.4 < sample.total() / docs.count() < 0.7
