"""MinHash LSH banding of lines using only DataFrame operations, so no Python runs on the executors.

Lines are shuffled once. The shuffle output is read for the signatures and again for the candidates, and Spark reuses
the exchange as long as both reads use all of its columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.sql import exprs
from courtcast.llm.arrays import GOLDEN_RATIO_64
from courtcast.llm.frames import session_settings, materialize_to_scratch
from courtcast.llm.line_similarity import BITMAP_COLUMNS, LineSimilarity, CandidateLines
from courtcast.scaling.lookup import find_hot_keys, sample_for_hot_keys
from courtcast.scaling.sizes import get_cpu_bound_partitions

_SPARK_TUNING_CONF = {
    # One aggregate processes every character. Keep it in Spark's fast hash map and in a single generated method.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false",
    # Let AQE use a shuffled hash join, avoiding a sort, when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def find_suspects(docs: DataFrame, similarity: LineSimilarity) -> CandidateLines:
    """Find candidate duplicates among the non-blank lines of `docs` (`doc_key`, `doc_id`, `text`)."""
    candidates = find_candidate_occurrences(docs, similarity)
    with session_settings(docs.sparkSession, _SPARK_TUNING_CONF):
        occurrences = materialize_to_scratch(candidates, "places")
        profiles = materialize_to_scratch(
            _profiles(occurrences.filter("content IS NOT NULL"), similarity), "profiles"
        )
    return CandidateLines(occurrences.drop("content", "buckets"), profiles)


def find_candidate_occurrences(
    docs: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return every occurrence of lines that are duplicated or share `buckets`. Only the latter include `content`.

    Identical lines share a partition key, `route`, which is salted for hot lines. Hot lines and buckets are detected
    from a sample, which only affects partitioning, never which lines are linked.
    """
    num_partitions = get_cpu_bound_partitions(docs)
    sample = materialize_to_scratch(_explode_lines(sample_for_hot_keys(docs)), "sample")
    sampled_keys = _band_keys(
        sample.withColumn("route", F.col("node")).repartition("route"), similarity
    )
    salt = F.when(
        F.col("node").isin(find_hot_keys(sample, "node")), F.spark_partition_id()
    ).otherwise(0)
    lines = (
        _explode_lines(docs)
        .withColumn("route", F.col("node").bitwiseXOR(salt.cast("bigint")))
        .repartition(num_partitions, "route")
    )
    buckets_by_route = (
        _find_shared_buckets(
            _band_keys(lines, similarity), find_hot_keys(sampled_keys, "bucket")
        )
        .repartition(num_partitions, "route")
        .distinct()
        .groupBy("route")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    return lines.join(buckets_by_route, "route").selectExpr(
        "doc_key",
        "doc_id",
        "line",
        "node",
        "buckets",
        "if(size(buckets) > 0, content, NULL) AS content",
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    return (
        docs.selectExpr(
            "doc_key", "doc_id", r"posexplode(split(text, '\n')) AS (line, content)"
        )
        .filter(F.ltrim("content", F.lit(" \t\v\f\r")) != "")
        .withColumn("node", F.xxhash64("content"))
    )


def _band_keys(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute one `bucket` per band for each `route`, and flag whether its line is `repeated`.

    As in one permutation hashing (Li, Owen and Zhang), each shingle is assigned to one band by its hash. Each row of
    the band takes the minimum of those hashes after applying its own XOR mask, which gives it a different ordering.
    """
    masks = [
        row * int(GOLDEN_RATIO_64) % 2**64 - 2**63
        for row in range(similarity.band_rows)
    ]
    # Multiply-shift on the hash's low bits selects a band without the division and branch of a modulo.
    band_sql = f"shiftright((hash & 65535) * {similarity.bands}, 16)"
    occurrence_hash_sql = "xxhash64(doc_key, doc_id, line)"
    return (
        lines.groupBy("route", "node", "content")
        .agg(
            F.expr(
                f"bigint(min({occurrence_hash_sql}) != max({occurrence_hash_sql})) AS repeated"
            )
        )
        .selectExpr("route", "repeated", "encode(content, 'UTF-32') AS chars")
        .selectExpr("*", f"explode({similarity.shingle_starts}) AS start")
        .selectExpr("route", "repeated", f"{similarity.shingle_hash} AS hash")
        .groupBy("route", F.expr(f"shiftleft({band_sql}, 1) | repeated AS slot"))
        .agg(
            F.xxhash64(*exprs(*(f"min(hash ^ {mask}L)" for mask in masks))).alias(
                "bucket"
            )
        )
        .selectExpr("route", "slot & 1 = 1 AS repeated", "bucket")
    )


def _find_shared_buckets(band_keys: DataFrame, hot_buckets: list[int]) -> DataFrame:
    """Return (`route`, `bucket`) for shared buckets. Unshared buckets of repeated lines are returned as null."""
    # Hot buckets are known to be shared, so they need no exact count and can be salted to avoid skew.
    bucket_size_sql = "count(*) OVER (PARTITION BY if(hot, bucket ^ route, bucket))"
    return (
        band_keys.withColumn("hot", F.col("bucket").isin(hot_buckets))
        .selectExpr(
            "route",
            "repeated",
            f"if({bucket_size_sql} > 1 OR hot, bucket, NULL) AS bucket",
        )
        .filter("repeated OR bucket IS NOT NULL")
        .drop("repeated")
    )


def _profiles(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    distinct_lines = lines.groupBy("node").agg(
        *exprs("first(content) AS content", "first(buckets) AS buckets")
    )
    bitmap_exprs = (
        f"bit_or(if(word = {i}, bits, 0)) AS {name}"
        for i, name in enumerate(BITMAP_COLUMNS)
    )
    bitmaps = (
        # Inlining the set in the generator would bypass codegen, and a plain explode would evaluate it twice.
        distinct_lines.selectExpr(
            "node", f"array_distinct({similarity.shingles('content')}) AS hashes"
        )
        .selectExpr("node", "explode_outer(hashes) AS hash")
        .groupBy("node", F.expr(f"hash & {len(BITMAP_COLUMNS) - 1} AS word"))
        .agg(
            *exprs(
                "count(*) AS size",
                "bit_xor(shiftleft(1L, int(shiftrightunsigned(hash, 58)))) AS bits",
            )
        )
        .groupBy("node")
        .agg(*exprs("sum(size) AS size", *bitmap_exprs))
    )
    return distinct_lines.join(bitmaps, "node")
