"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from boxtally.scaling import skew_safe_join, written_out


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(node, neighbour)`` with its ``component``.

    The label is one of the component's nodes. Each iteration merges every node into the
    lowest-ranked node in its neighbourhood. Even iterations rank by value, which contracts a star
    around its minimum node in one step. Odd iterations rank randomly (Bögeholz, Brand and Todor,
    2020), which removes a constant fraction of nodes regardless of topology, so even a chain
    converges in O(log n) iterations.
    """
    edges = written_out(edges.union(edges.select("neighbour", "node")).distinct())
    merge_history = []
    # Edges are stored in both directions, so the edge count is an upper bound on the node count.
    while (max_nodes := edges.count()) or not merge_history:
        merge_targets = written_out(_select_merge_targets(edges, len(merge_history)))
        merge_history.append((merge_targets, max_nodes))
        labelled_edges = skew_safe_join(
            edges, merge_targets, ["node"], "neighbour", max_rows=max_nodes
        )
        neighbour_targets = merge_targets.toDF("neighbour", "other")
        edges = written_out(
            skew_safe_join(
                labelled_edges,
                neighbour_targets,
                ["neighbour"],
                "node",
                max_rows=max_nodes,
            )
            .selectExpr("component AS node", "other AS neighbour")
            .filter("node != neighbour")
            .distinct()
        )

    # Later merges are smaller, so apply them in reverse order.
    labels, max_labels = merge_history.pop()
    for merge_targets, max_nodes in reversed(merge_history):
        final_labels = labels.toDF("component", "final")
        joined = skew_safe_join(
            merge_targets,
            final_labels,
            ["component"],
            "node",
            "left",
            max_rows=max_labels,
        )
        labels = written_out(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
        max_labels = max_nodes
    return labels


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return the ``component`` that each ``node`` merges into in the given iteration."""
    endpoints = ("node", "neighbour")
    target = F.min(least(*endpoints))
    if iteration % 2:
        ranks = [
            struct(xxhash64(endpoint, lit(iteration)), col(endpoint).alias("id"))
            for endpoint in endpoints
        ]
        target = F.min(least(*ranks))["id"]
    return edges.groupBy("node").agg(target.alias("component"))
