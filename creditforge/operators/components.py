"""Connected components by iterative graph contraction.

Each iteration merges every node into a node at most two hops away, selected by a hash seeded with
the iteration number. Chains shrink to about a third and stars collapse to one node, so the iteration
count is logarithmic in the size of the largest component and the work decreases geometrically. A
node's full adjacency list is never collected in one place.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from creditforge.operators.joins import HotKeys, find_hot_keys, salted_join
from creditforge.operators.reshape import project
from creditforge.sources.workspace import materialize_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns ``node`` and ``component`` for every node with an edge to another node. ``component``
    is the id of an arbitrary node in the same component.
    """
    edges = _simplify_edges(edges.toDF("node", "neighbour"))
    merge_maps = []
    for iteration in count():
        if merge_maps and edges.isEmpty():
            break
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        hot_keys = find_hot_keys(symmetric_edges, "node")
        merge_map = materialize_scratch_table(
            _find_merge_targets(symmetric_edges, hot_keys, iteration), "merges"
        )
        merge_maps.append(merge_map)
        partly_relabelled = _relabel_nodes(edges, "node", merge_map, hot_keys)
        edges = _simplify_edges(
            _relabel_nodes(partly_relabelled, "neighbour", merge_map, hot_keys)
        )

    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        labels = _relabel_nodes(
            merge_map, "target", labels, find_hot_keys(merge_map, "target")
        )
    return project(labels, node="node", component="target")


def _find_merge_targets(
    symmetric_edges: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    """Map each node to its min-hash neighbour, or to that node's min-hash neighbour if lower."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_neighbour = min_by("neighbour", hash_node("neighbour"))
    one_hop = symmetric_edges.groupBy("node").agg(min_neighbour.alias("target"))
    two_hop = _relabel_nodes(
        one_hop.withColumn("onward", col("target")), "onward", one_hop, hot_keys
    )
    use_second_hop = hash_node("onward") < hash_node("target")
    target = when(use_second_hop, col("onward")).otherwise(col("target"))
    return project(two_hop, node="node", target=target)


def _relabel_nodes(
    df: DataFrame, column: str, targets: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace the node ids in ``column`` with their targets, leaving unmatched ids unchanged."""
    lookup = targets.select("node", "target").toDF(column, "_target")
    joined = salted_join(df, lookup, column, "left", left_hot=hot_keys)
    return joined.withColumn(column, coalesce("_target", column)).select(df.columns)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and materialize to truncate lineage between iterations."""
    endpoints = ("node", "neighbour")
    non_loop_edges = edges.where(col("node") != col("neighbour"))
    canonical_edges = project(
        non_loop_edges, node=least(*endpoints), neighbour=greatest(*endpoints)
    )
    return materialize_scratch_table(canonical_edges.distinct(), "links")
