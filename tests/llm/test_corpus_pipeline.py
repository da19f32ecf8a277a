import pytest

import corpus_pipeline
from tests.failures import losing_executor_data
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents, apply_random_edits, generate_text

CORPUS_SCHEMA = f"{corpus.DOCUMENT_SCHEMA}, lang string, source string"
CLEAN = range(200)
JUNK = range(200, 260)
COPIES = range(300, 320)
LEAKS = range(400, 405)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a dataset of clean, corrupted, near-duplicate and benchmark-contaminated documents."""
    texts = {doc_id: generate_text(doc_id, 150 + doc_id % 50) for doc_id in CLEAN}
    texts |= {
        doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in JUNK
    }
    texts |= {
        doc_id: apply_random_edits(texts[doc_id - 300], doc_id, doc_id % 2)
        for doc_id in COPIES
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 150)} {generate_text(doc_id + 100, 20)}"
        for doc_id in LEAKS
    }
    rows = [
        (doc_id, text, ["en", "de", None][doc_id % 3], f"site{doc_id % 2}")
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": (rows, CORPUS_SCHEMA),
        "labels": (
            [(doc_id, int(doc_id in CLEAN)) for doc_id in range(0, 260, 2)],
            "doc_id bigint, quality int",
        ),
        "benchmark": (
            [(doc_id, generate_text(doc_id + 100, 30)) for doc_id in LEAKS],
            "item_id bigint, text string",
        ),
    }
    output_dir = tmp_path_factory.mktemp("planted")
    for name, (table_rows, ddl) in tables.items():
        documents(spark, table_rows, ddl).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_expected_documents(spark, planted_dir, tmp_path):
    docs, remaining_ids = spark.read.parquet(f"{planted_dir}/documents.parquet"), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, planted_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        remaining_ids.append(sorted(row.doc_id for row in docs.collect()))
    assert remaining_ids[:3] == [[*CLEAN, *COPIES, *LEAKS], [*CLEAN, *LEAKS], [*CLEAN]]
    assert 75 < len(remaining_ids[3]) < 125 and remaining_ids[4] == remaining_ids[3]
    assert {row.shard for row in docs.collect()} == set(range(24))
    with losing_executor_data(spark):
        assert to_multiset(corpus_pipeline.run(spark, planted_dir)) == to_multiset(docs)


@pytest.mark.filterwarnings("ignore:The mixing targets cannot all be met")
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_edge_case_rows_and_empty_tables(spark, planted_dir, stage):
    rows = [(*row, None, None) for row in corpus.build_edge_case_rows()] + [
        (None, None, None, None)
    ] * 2
    rows += [
        (doc_id, generate_text(doc_id, 150), "en", "site0") for doc_id in range(20)
    ] * 2
    docs = corpus.with_clashing_columns(documents(spark, rows, CORPUS_SCHEMA))
    result = stage(spark, docs, planted_dir)
    assert to_multiset(
        result.select("doc_id", "text", "lang", "source")
    ) <= to_multiset(rows)
    corpus.assert_conflicting_columns_preserved(
        result, *(["shard"] if stage is corpus_pipeline.cut_into_shards else [])
    )
    assert stage(spark, docs.limit(0), planted_dir).collect() == []
