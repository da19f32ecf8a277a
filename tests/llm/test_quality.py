import os
import zlib

import numpy as np
import pytest

from courtcast.llm import queries
from courtcast.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic,
    filter_by_quality,
    score_quality,
)
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_sample_text(doc_id):
    """Return clean text for even IDs and deliberately corrupted text for odd IDs."""
    text = generate_text(doc_id, 30 + doc_id % 170)
    return [text, text.replace(" ", "$$$ "), text, f"{text.split()[0]} " * 60][
        doc_id % 4
    ]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_fit_matches_minimax_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 25)
    sums = rng.binomial(counts, np.linspace(0.2, 0.8, 25))
    expected = [
        max(
            min(
                sums[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, 26)
            )
            for low in range(i + 1)
        )
        for i in range(25)
    ]
    assert fit_isotonic(sums, counts) == pytest.approx(expected)


def test_scores_unlabelled_and_edge_case_rows(spark):
    rows = [(doc_id, generate_sample_text(doc_id)) for doc_id in range(400)]
    rows += [*corpus.build_edge_case_rows(), rows[0], (None, generate_sample_text(2))]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (3, 7),
        (9_000, 0),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    model = fit_quality_model(
        docs, corpus.with_clashing_columns(documents(spark, labels, LABEL_SCHEMA))
    )
    result = score_quality(docs, model)
    scored = result.collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert (
        sum(
            row.predicted == 1 - row.doc_id % 2
            for row in scored
            if row.doc_id in range(200, 400)
        )
        >= 198
    )
    assert len({row.score for row in scored if not row.text}) == 1
    corpus.assert_conflicting_columns_preserved(result, "score")
    corpus.assert_conflicting_columns_preserved(filter_by_quality(docs, model))


def test_fits_without_labels_or_with_one_class(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    labels = documents(spark, [(1, 1)], LABEL_SCHEMA)
    assert {
        row.score
        for row in score_quality(
            docs, fit_quality_model(docs, labels.limit(0))
        ).collect()
    } == {0.5}
    assert {
        row.score
        for row in score_quality(docs, fit_quality_model(docs, labels)).collect()
    } == {1.0}
    assert (
        score_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = queries.read_table(spark, data_dir, "labels")
    rows = (
        queries.quality_classifier(spark, data_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            >= 0.9
        )

    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    rerun_scores = {
        row.doc_id: row.score
        for row in queries.quality_classifier(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx({row.doc_id: row.score for row in rows})
