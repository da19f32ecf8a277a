"""From raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage; `sf_dir` holds the tables
`documents`, `labels` and `benchmark`. Texts are never truncated, empty input produces empty output, and all columns
pass through regardless of their names or null values.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from courtcast.llm import queries
from courtcast.llm.decontamination import decontaminate
from courtcast.llm.frames import materialize_to_scratch
from courtcast.llm.jaccard_join import drop_near_duplicates
from courtcast.llm.mixing import mix_texts
from courtcast.llm.quality import filter_by_quality
from courtcast.llm.sharding import assign_shards, write_shards
from courtcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents.

    Null texts are scored as empty strings, and identical texts get the same prediction. If there are no labels, all
    documents are dropped.
    """
    return filter_by_quality(docs, queries.fit_on_training_labels(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of near duplicates or duplicate rows. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are always kept."""
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the production data mix.

    A null source or language is its own category, and duplicate rows get the same sampling decision.
    """
    return mix_texts(docs, queries.MIX_MARGINALS, queries.MIX_TOKEN_FRACTION)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `shard` and `slot`, ordered by id with nulls first. Every row gets a unique slot."""
    return assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    write_shards(run(build_session(), sys.argv[1]), sys.argv[2])
