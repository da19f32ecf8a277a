"""Queries that run the text operators with production settings on the tables in a data directory.

Each query takes (spark, data_dir). Where an operator returns texts or spans, the query reports their counts and
digests, so that two runs or implementations can be compared without moving the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.decontamination import find_contamination
from courtcast.llm.fuzzy_lines import remove_fuzzy_lines
from courtcast.llm.jaccard_join import find_similar_documents
from courtcast.llm.mixing import Marginal, mix_texts
from courtcast.llm.personal_data import find_personal_data
from courtcast.llm.quality import QualityModel, fit_quality_model, score_quality
from courtcast.llm.repeated_passages import remove_repeated_passages
from courtcast.llm.sharding import assign_shards, record_size
from courtcast.llm.top_products import quantize, find_top_k_inner_products

SHARDS = 24
# Sample half of the tokens. Large sources are downweighted most strongly, large languages and topics less so.
MIX_MARGINALS = (
    Marginal("source", exponent=0.5),
    Marginal("lang", exponent=0.7),
    Marginal("topic", exponent=0.9),
)
MIX_TOKEN_FRACTION = 0.5

_COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels must not be used for training."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def fit_on_training_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, including the matched items and positions."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
        "matches",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a digest of its email, IP address, card and phone spans."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(personal_data, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in _COUNTED_KINDS
        ),
        f"sha2({serialize_spans(f'filter(personal_data, span -> span.kind IN {_COUNTED_KINDS})')}, 256) AS base_sha256",
        f"{serialize_spans('personal_data')} AS spans",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate passages of 20+ words, their sources, and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "repeats",
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return remove_fuzzy_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and number of similarity links."""
    clustered = find_similar_documents(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 byte-balanced shards. Boundaries depend on the shard count, so `grown_shard` is null."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(manifest, SHARDS, size=F.col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 others by inner product, with vectors quantized to steps of 1/64."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 64)
    return find_top_k_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to the production mix of sources, languages and topics."""
    return mix_texts(
        read_table(spark, data_dir, "documents"), MIX_MARGINALS, MIX_TOKEN_FRACTION
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of good quality and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_on_training_labels(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
