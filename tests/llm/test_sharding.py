import random
import zlib
from collections import Counter

import pytest

from courtcast.llm import queries
from courtcast.llm.frames import session_settings
from courtcast.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents


def assert_shards_balanced_by_bytes(result, num_shards):
    """Assert that (shard, slot) order follows doc_id and that assignments match the cumulative byte sizes."""
    rows = sorted(result, key=lambda row: (row.shard, row.slot))
    ids = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert ids == sorted(ids)
    sizes = [len((row.text or "").encode()) + 8 for row in rows]
    offset, row_counts = 0, Counter()
    for row, size in zip(rows, sizes):
        assert (row.shard, row.slot) == (
            (2 * offset + size) * num_shards // (2 * sum(sizes)),
            row_counts[row.shard],
        )
        offset += size
        row_counts[row.shard] += 1


@pytest.fixture
def many_small_partitions(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_prefix_sums_carry_across_batches_and_partitions(
    spark, many_small_partitions, shards
):
    rng = random.Random(shards)
    rows = [(rng.randrange(400), "é" * rng.randrange(200)) for _ in range(400)] + [
        (200, "same")
    ] * 200
    result = assign_shards(documents(spark, rows), shards).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(rows)
    assert_shards_balanced_by_bytes(result, shards)


def test_handles_edge_case_rows(spark):
    docs = corpus.with_clashing_columns(
        documents(spark, [*corpus.build_edge_case_rows(), (None, "a"), (None, None)])
    )
    result = assign_shards(docs, 24)
    assert_shards_balanced_by_bytes(result.collect(), 24)
    corpus.assert_conflicting_columns_preserved(result, "shard")
    assert assign_shards(docs.limit(0), 24).collect() == []


def test_downstream_filter_does_not_change_shard_assignment(spark):
    result = assign_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(100)]), 4
    )
    assert result.filter("doc_id = 60").select("shard", "slot").first() == (2, 10)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    result = assign_shards(documents(spark, corpus.build_edge_case_rows()), 3)
    write_shards(result, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(result.columns)
    ) == to_multiset(result)


def test_manifest_matches_source_documents(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    rows = queries.balanced_shards(spark, small_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 8,
            zlib.crc32(row.text.encode()),
        )
    assert_shards_balanced_by_bytes(rows, 24)
