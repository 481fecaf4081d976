"""Connected components by iterative label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows, labelling each node with its smallest reachable node.

    `edges` must contain (node, neighbour) in both directions and a self-loop for every node.
    In each iteration, a node takes the minimum label among its neighbours and the node its label
    points to. This pointer jumping lets a long chain converge in far fewer iterations than it
    has edges.
    """
    labels = edges.groupBy("node").agg(F.min("neighbour").alias("component"))
    while True:
        shortcut_edges = labels.selectExpr("node", "component AS neighbour")
        neighbour_labels = labels.selectExpr("node AS neighbour", "component AS offer")
        updated_labels = (
            edges.select("node", "neighbour")
            .unionByName(shortcut_edges)
            .join(neighbour_labels, "neighbour")
            .groupBy("node")
            .agg(
                F.min("offer").alias("component"),
                F.expr("min(offer) FILTER (WHERE node = neighbour) AS former"),
            )
        )
        labels = materialize(updated_labels, "components")
        if labels.filter("component <> former").isEmpty():
            return labels.drop("former")
