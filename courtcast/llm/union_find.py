"""Distributed union-find using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.frames import materialize_to_scratch
from courtcast.scaling.lookup import join_lookup


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of the edges (`a`, `b`) to its `root`, the smallest node in its connected component.

    Each node with a smaller neighbor takes the smallest as its parent. Paths are then compressed, and edges between
    different trees are resolved recursively. Every two levels of recursion at least halve the node count, regardless
    of graph topology.
    """
    canonical_edges = materialize_to_scratch(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct(),
        "edges",
    )
    if canonical_edges.isEmpty():
        return canonical_edges.toDF("node", "root")
    parents = materialize_to_scratch(
        canonical_edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")),
        "trees",
    )
    return merge_roots(_compress_paths(parents), canonical_edges)


def merge_roots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update a `find_roots` result with additional edges."""
    root_updates = find_roots(replace_with_roots(edges, roots, "a", "b"))
    return (
        roots
        if root_updates.isEmpty()
        else materialize_to_scratch(
            replace_with_roots(roots, root_updates, "root").unionByName(root_updates),
            "roots",
        )
    )


def replace_with_roots(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in the given columns with their roots."""
    joined = join_lookup(df, roots, {name: f"{name}_" for name in columns}, key="node")
    return joined.select(
        *(
            F.coalesce(f"{name}_root", name).alias(name) if name in columns else name
            for name in df.columns
        )
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Compress paths by pointer jumping: each pass points every node at its grandparent, halving the tree depth."""
    while True:
        updated = join_lookup(parents, parents, {"root": "next_"}, key="node")
        updated = updated.selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "next_root IS NOT NULL AS moved",
        )
        updated = materialize_to_scratch(updated, "trees")
        if updated.filter("moved").isEmpty():
            return parents
        parents = updated.drop("moved")
