"""Connected components for graphs with very high-degree nodes, such as near-duplicate graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import join_large_lookup
from tickloom.sources.scratch import materialize

EDGE_SCHEMA = "node long, neighbour long"


def component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) rows, where root is the smallest node in the connected component.

    `edges` holds undirected (node, neighbour) pairs. Root nodes get no row of their own.
    Each iteration moves both endpoints of every edge to their smallest neighbours, until the graph
    is a star forest. The edge count never grows, and each iteration halves the length of a chain.
    To limit skew, a high-degree node's edges are pre-aggregated before shuffles, or distributed
    across tasks in joins.
    """
    contracted_df = _canonicalise_edges(edges).mapInArrow(
        _contract_edge_batches, EDGE_SCHEMA
    )
    edges = materialize(contracted_df, "links")
    while not _is_star_forest(edges):
        edges = materialize(_relink_to_parents(edges), "links")
    return edges.withColumnRenamed("neighbour", "root")


def local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable via the given edges from each of 0 to num_nodes - 1."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to EDGE_SCHEMA rows with the same connectivity, at most one row per node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[local_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "neighbour": roots[roots != nodes]}
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield to_star_edges(batch["node"].to_numpy(), batch["neighbour"].to_numpy())


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    endpoint_exprs = (
        "greatest(node, neighbour) AS node",
        "least(node, neighbour) AS neighbour",
    )
    return edges.filter("node <> neighbour").selectExpr(*endpoint_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges.withColumn("node", F.explode(F.array("node", "neighbour")))
    is_inner = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    """Replace edge endpoints with their parents, and connect each child to its grandparent."""
    parents_df = edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
    neighbour_parents_df = parents_df.toDF("neighbour", "beyond")
    joined_df = join_large_lookup(
        join_large_lookup(edges, parents_df, ["node"]),
        neighbour_parents_df,
        ["neighbour"],
        "left",
    )
    endpoint_exprs = (
        "if(neighbour = parent, node, parent) AS node",
        "nvl(beyond, neighbour) AS neighbour",
    )
    return _canonicalise_edges(joined_df.selectExpr(*endpoint_exprs))
