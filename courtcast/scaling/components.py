"""Connected components by recursive graph contraction."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from courtcast.functions.sql import exprs
from courtcast.scaling.lookup import join_lookup, join_lookup_on_keys
from courtcast.sources.workspace import checkpoint

EDGES_PER_BATCH = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` of the edges (`graph`, `a`, `b`) with the smallest node ID in its component, as `component`.

    Tasks contract bounded batches of edges to their local components. A node that appears in several batches
    connects their roots, and that much smaller graph is contracted recursively. The recursion depth grows with the
    logarithm of the graph size, not with its diameter, and a high-degree node may span any number of batches.
    """

    def contract_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _rebatch(frames, edges_per_batch):
            for graph, graph_edges in batch.groupby("graph"):
                nodes, indices = np.unique(
                    np.r_[graph_edges["a"], graph_edges["b"]], return_inverse=True
                )
                yield pd.DataFrame(
                    {
                        "graph": graph,
                        "node": nodes,
                        "root": nodes[
                            label_local_components(*np.split(indices, 2), len(nodes))
                        ],
                    }
                )

    # Emit each edge in both directions and sort, so that a node's neighbors are batched together.
    roots = checkpoint(
        edges.selectExpr("graph", "stack(2, a, b, b, a) AS (a, b)")
        .distinct()
        .orderBy("graph", "a", "b")
        .mapInPandas(contract_partition, "graph bigint, node bigint, root bigint")
    )
    labels = roots.groupBy("graph", "node").agg(*exprs("min(root) AS component"))
    contracted_edges = checkpoint(
        join_lookup_on_keys(roots, labels, ["graph", "node"])
        .where("root != component")
        .selectExpr("graph", "root AS a", "component AS b")
    )
    if contracted_edges.isEmpty():
        return labels
    merged_labels = connected_components(contracted_edges, edges_per_batch)
    return join_lookup(
        labels,
        checkpoint(merged_labels),
        {"component": "merged_"},
        key="node",
        within=["graph"],
    ).selectExpr("graph", "node", "coalesce(merged_component, component) AS component")


def _rebatch(frames: Iterator[pd.DataFrame], batch_size: int) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for frame in frames:
        buffer.append(frame)
        while sum(map(len, buffer)) >= batch_size:
            combined = pd.concat(buffer)
            yield combined.iloc[:batch_size]
            buffer = [combined.iloc[batch_size:]]
    if buffer:
        yield pd.concat(buffer)


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between zero-based nodes `src` and `dst`."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
