"""Remove exact and near-duplicate lines across a corpus using MinHash.

Identical lines are deduplicated first. Distinct lines that match in a signature band share an LSH bucket, and each is
verified against the bucket's most central line (the pivot). This links most of a near-duplicate group in a linear
number of comparisons. Members still in different components are then compared in bounded tiles, where a lossless parity
bitmap filter prunes most pairs. The resulting components are the same as if every pair in every bucket were verified.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.sql import exprs
from courtcast.llm import line_banding_sql
from courtcast.llm.frames import (
    checkpoint_and_release_shuffle,
    unwrap_columns,
    wrap_columns,
)
from courtcast.llm.line_similarity import BITMAP_COLUMNS, LineSimilarity, CandidateLines
from courtcast.llm.union_find import find_roots, merge_roots, replace_with_roots
from courtcast.scaling.lookup import join_lookup, join_lookup_on_keys
from courtcast.scaling.tiles import JoinSide, tiled_join


def remove_fuzzy_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    find_suspects: Callable[
        [DataFrame, LineSimilarity], CandidateLines
    ] = line_banding_sql.find_suspects,
) -> DataFrame:
    """Keep only the first occurrence in each connected component of similar lines, ordered by `doc_id` and position.

    Text is split on line feeds and compared without normalization. Lines shorter than a shingle only match exact
    duplicates, and blank lines are always kept. Duplicates are removed from `text`. Adds `n_lines`, `n_removed` and
    `removed_lines`, an array of (zero-based `line`, `class_id`, `kept_in`), where `kept_in` is the `doc_id` of the
    retained occurrence. Existing columns with these names are overwritten; other columns pass through.

    Null and empty texts have no lines and are unchanged. Long texts and lines are not truncated. Null ids sort last,
    and ties on id are broken by a hash of the text. Rows with the same id and text count as one document and all get
    the same result. Empty input produces empty output.

    No Python runs on the executors by default. Pass `line_banding.find_suspects` to reduce CPU time using NumPy.
    """
    doc_key = F.xxhash64("doc_id", "text")
    candidates = find_suspects(
        docs.select(doc_key.alias("doc_key"), F.col("doc_id").cast("bigint"), "text"),
        similarity,
    )
    removals = _find_lines_to_remove(
        candidates.places, _find_line_components(candidates.profiles, similarity)
    )
    docs_with_removals = (
        wrap_columns(docs, doc_key=doc_key)
        .join(removals, "doc_key", "left")
        .selectExpr(
            "row",
            r"split(row.text, '\n') AS lines",
            "coalesce(removed_lines, array()) AS removed_lines",
        )
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines.line), line -> lines[line])"
    result = docs_with_removals.selectExpr(
        "row",
        rf"if(size(removed_lines) = 0, row.text, array_join({remaining_lines_sql}, '\n')) AS text",
        "if(row.text != '', bigint(size(lines)), 0) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )
    return unwrap_columns(result, "text", "n_lines", "n_removed", "removed_lines")


def _find_lines_to_remove(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `removed_lines` for each `doc_key` that has lines to remove."""
    labeled = occurrences.join(roots, "node", "left").selectExpr(
        "* EXCEPT (node, root)", "coalesce(root, node) AS class_id"
    )
    occurrences = checkpoint_and_release_shuffle(labeled)
    sort_key_sql = "struct(doc_id IS NULL AS unnumbered, doc_id, doc_key, line)"
    first_occurrences = occurrences.groupBy("class_id").agg(
        F.expr(f"min({sort_key_sql}) AS first"), F.count("*").alias("size")
    )
    first_occurrences = checkpoint_and_release_shuffle(
        first_occurrences.filter("size > 1")
    )
    return (
        join_lookup_on_keys(occurrences, first_occurrences, ["class_id"], "inner")
        .filter(f"{sort_key_sql} != first")
        .groupBy("doc_key")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(line, class_id, first.doc_id AS kept_in))) AS removed_lines"
            )
        )
    )


def _find_line_components(profiles: DataFrame, similarity: LineSimilarity) -> DataFrame:
    members = profiles.selectExpr("node", "explode(buckets) AS bucket")
    members_with_counts = join_lookup_on_keys(
        members,
        checkpoint_and_release_shuffle(members.groupBy("bucket").count()),
        ["bucket"],
        "inner",
    )
    # The original line of a near-duplicate group matches most of its variants in every band.
    members = checkpoint_and_release_shuffle(
        members_with_counts.selectExpr(
            "*", "sum(count) OVER (PARTITION BY node) AS centrality"
        )
    )
    # Use the low bits of the node id to break ties consistently across buckets.
    pivot_sql = "max_by(node, shiftleft(centrality, 16) + (node & 65535)) AS pivot"
    pivots = checkpoint_and_release_shuffle(
        members.groupBy("bucket").agg(F.expr(pivot_sql))
    )
    pivot_pairs = (
        join_lookup_on_keys(members, pivots, ["bucket"], "inner")
        .filter("node != pivot")
        .selectExpr("node AS a", "pivot AS b")
    )
    roots = find_roots(_verify_pairs(pivot_pairs.distinct(), profiles, similarity))
    # Buckets with two members are already verified, since one of them was the pivot.
    large_bucket_members = members.filter("count > 2").selectExpr(
        "bucket", "node", "node AS root"
    )
    return merge_roots(
        roots,
        _verify_pairs(
            _generate_candidate_pairs(
                large_bucket_members, roots, profiles, similarity
            ),
            profiles,
            similarity,
        ),
    )


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold."""
    union_size_sql = f"size(array_union({similarity.shingles('a_content')}, {similarity.shingles('b_content')}))"
    return checkpoint_and_release_shuffle(
        join_lookup(
            checkpoint_and_release_shuffle(pairs),
            profiles,
            {"a": "a_", "b": "b_"},
            key="node",
            how="inner",
        )
        .filter(
            f"{similarity.bitmaps_allow} AND {similarity.allows(f'2L * {union_size_sql} - a_size - b_size')}"
        )
        .select("a", "b")
    )


def _generate_candidate_pairs(
    members: DataFrame,
    roots: DataFrame,
    profiles: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return the pairs (`a`, `b`) that share a bucket, are in different components and pass the bitmap filter.

    Only members outside a bucket's largest component probe for matches, and a pair is emitted from only one bucket.
    """
    members = checkpoint_and_release_shuffle(replace_with_roots(members, roots, "root"))
    unresolved_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(*exprs("max_by(root, count) AS largest", "count(*) > 1 AS is_open"))
        .filter("is_open")
    )
    members = join_lookup_on_keys(
        members, checkpoint_and_release_shuffle(unresolved_buckets), ["bucket"], "inner"
    ).join(profiles.drop("content"), "node")
    members = checkpoint_and_release_shuffle(
        members.withColumn("waits", F.expr("root = largest"))
    )

    def build_join_side(df: DataFrame, name: str) -> JoinSide:
        prefixed_columns = (
            f"{column} AS {name}_{column}"
            for column in ("root", "waits", "buckets", "size", *BITMAP_COLUMNS)
        )
        return JoinSide(
            df.selectExpr("bucket", f"node AS {name}", *prefixed_columns), name
        )

    return (
        tiled_join(
            build_join_side(members.filter("NOT waits"), "a"),
            build_join_side(members, "b"),
            ["bucket"],
        )
        .filter(
            f"a_root != b_root AND (b_waits OR a < b) AND {similarity.bitmaps_allow}"
        )
        .filter("bucket <= array_min(array_intersect(a_buckets, b_buckets))")
        .select("a", "b")
    )
