"""Cluster near-duplicates from an inverted index without materializing all pairs in large groups.

Exact duplicates are collapsed into one *node*. Nodes with the same *anchor*, one of their index
keys, are partitioned into *blocks* of bounded size. Two blocks that share an index key form a
*tile*, to which each sends only its candidate nodes. A task verifies a tile with one matrix product
and emits a link count and one spanning forest edge per node. Every pair belongs to exactly one
tile, so the counts are exact, and a group of any size is spread over as many tasks as it needs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from boxtally.llm.corpus import get_id_from_key
from boxtally.operators.graphs import connected_components
from boxtally.scaling import salted_join, skew_safe_join, written_out

# Returns a boolean matrix of which nodes in the first table match which nodes in the second.
Comparison = Callable[[pa.Table, pa.Table], np.ndarray]

_SIDES = ("left", "right")


def deduplicate_by_digest(df: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one ``node`` per non-null ``digest``.

    ``copies`` is the node's row count and ``first`` is its minimum identity. Node IDs are stable
    only after the result has been materialized.
    """
    return (
        df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min("identity").alias("first"),
            *(any_value(name).alias(name) for name in payload_cols),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def with_blocks(nodes: DataFrame, load: Column) -> DataFrame:
    """Add each node's ``block``. ``load`` is the fraction of a block's capacity the node uses."""
    block_counts = nodes.groupBy("anchor").agg(ceil(F.sum(load)).alias("blocks"))
    hot_anchors = written_out(block_counts.filter("blocks > 1"))
    salt = pmod(xxhash64("digest"), coalesce("blocks", lit(1)))
    joined = skew_safe_join(
        nodes, hot_anchors, ["anchor"], "node", "left", max_rows=hot_anchors.count()
    )
    return joined.withColumn("block", xxhash64("anchor", salt)).drop("blocks")


def find_candidate_tiles(
    nodes: DataFrame,
    postings: DataFrame,
    summary: Column,
    may_link: Callable[[Column, Column], Column],
) -> DataFrame:
    """Assign each ``group`` of nodes to its tiles, keyed by a ``left`` and a ``right`` block.

    A group is a set of nodes in one block that have the same ``postings`` (``key``, ``block``,
    ``group``). ``summary`` aggregates a block's postings for one key, and ``may_link`` prunes block
    pairs by their summaries. Nodes in the same block share a key, so they are always candidates.
    """
    index_entries = postings.groupBy("key", "block").agg(
        summary.alias("summary"), collect_list("group").alias("groups")
    )
    join_condition = expr("a.key = b.key AND a.block < b.block")
    cross_block = (
        index_entries.alias("a")
        .join(
            index_entries.alias("b"),
            join_condition & may_link(col("a.summary"), col("b.summary")),
        )
        .selectExpr(
            "a.block AS left",
            "b.block AS right",
            "concat(a.groups, b.groups) AS groups",
        )
    )
    within_block = (
        nodes.groupBy("block")
        .agg(collect_list("group").alias("groups"))
        .filter(size("groups") > 1)
        .select("block", "block", "groups")
    )
    assignments = cross_block.union(within_block).select(
        *_SIDES, explode("groups").alias("group")
    )
    return assignments.distinct()


def verify_tiles(
    tiles: DataFrame, nodes: DataFrame, compare: Comparison, *payload_cols: str
) -> DataFrame:
    """Compare the candidate pairs in each tile and return one row per tile and linked ``node``.

    ``links`` is the number of rows the node matches, and ``neighbour`` is the root of its connected
    component within the tile.
    """

    def verify_tile(members: pa.Table) -> pa.Table:
        blocks = members["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == members[side].to_numpy()) for side in _SIDES
        )
        adjacency = np.zeros((len(members), len(members)), bool)
        adjacency[np.ix_(left, right)] = compare(
            members.take(left), members.take(right)
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        node_ids = members["node"].to_numpy()
        has_links = adjacency.any(axis=1)
        link_counts = adjacency[has_links] @ members["copies"].to_numpy()
        roots = _find_component_roots(adjacency, node_ids)
        return pa.table(
            {
                "node": node_ids[has_links],
                "neighbour": roots[has_links],
                "links": link_counts,
            }
        )

    members = tiles.join(
        nodes.select("group", "block", "node", "copies", *payload_cols), "group"
    )
    schema = "node long, neighbour long, links long"
    return written_out(members.groupBy(*_SIDES).applyInArrow(verify_tile, schema))


def _find_component_roots(adjacency: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each node's connected component, using breadth-first search."""
    roots = node_ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(node_ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = node_ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def with_clusters(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``leader`` (the minimum identity in the row's cluster) and ``component_id``.

    A row with a null ``digest`` has no links and forms a singleton cluster.
    """
    components = connected_components(links.select("node", "neighbour"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    clustered_nodes = written_out(
        nodes.join(degrees.join(components, "node"), "node", "left").select(
            "digest",
            "first",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    leaders = clustered_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    cluster_lookup = salted_join(
        clustered_nodes, leaders, ["component"], "digest"
    ).drop("component", "first")
    return (
        salted_join(df, cluster_lookup, ["digest"], "identity", "left")
        .fillna({"n_links": 0})
        .withColumn("leader", coalesce("leader", "identity"))
        .withColumn("component_id", get_id_from_key(col("leader")))
    )
