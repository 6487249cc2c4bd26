"""Connected components of a similarity graph, computed without materializing every edge.

A group of n near duplicates has O(n^2) edges, but a spanning tree of n - 1 edges defines the same
component. Tasks therefore compare members within bounded-size tiles, skip pairs that are already
connected, and emit one edge per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from creditforge.llm.batches import map_batches, map_groups
from creditforge.operators.components import connected_components
from creditforge.operators.joins import lookup_join
from creditforge.operators.sizing import rows_per_task
from creditforge.sources.workspace import materialize_scratch_table

# Maximum number of edges that a single task merges in memory.
EDGES_PER_TASK = 1_000_000
_EDGE_SCHEMA = "id bigint, component bigint"

# Parallel arrays holding the two endpoints of each edge.
Edges = tuple[np.ndarray, np.ndarray]
# Takes a member's index in a tile and candidate indices; returns the candidates adjacent to it.
EdgePredicate = Callable[[int, np.ndarray], np.ndarray]
# Takes members; returns the distinct ``id`` of those guaranteed to have no edge to any other.
SingletonFinder = Callable[[DataFrame], DataFrame]


def find_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``component``, the smallest reachable id.

    Ids with only a self-loop may be omitted. The result is materialized.
    """
    edges = materialize_scratch_table(edges.toDF("id", "component"), "links")
    if edges.count() <= min(EDGES_PER_TASK, rows_per_task(edges.sparkSession)):
        return materialize_scratch_table(
            map_batches(edges.coalesce(1), _compact_edge_batches, _EDGE_SCHEMA),
            "components",
        )
    labels = materialize_scratch_table(
        connected_components(edges).toDF("id", "label"), "labels"
    )
    roots = materialize_scratch_table(
        labels.groupBy("label").agg(F.min("id").alias("component")), "roots"
    )
    return materialize_scratch_table(
        lookup_join(labels, roots, "label").drop("label"), "components"
    )


def find_components_within_groups(
    members: DataFrame,
    predicate_factory: Callable[[pa.RecordBatch], EdgePredicate],
    block_load: int,
    singleton_finder: SingletonFinder | None = None,
) -> DataFrame:
    """Run :func:`find_components` on the edges between members of the same group.

    ``members`` has integer ``group``, ``id`` and ``load`` columns, plus any the predicate reads. A
    group whose load is at most ``block_load`` forms one tile. Oversized groups are first pruned
    with ``singleton_finder``, then partitioned into blocks by two independent hashes, which
    connects any number of near duplicates at linear cost. Finally, so that no edge is missed,
    members outside the group's largest component are compared with all others, two blocks per tile.
    """
    members = materialize_scratch_table(members, "members")

    def count_blocks(load: Column) -> Column:
        return ceil(load / block_load)

    def mark_oversized_groups(df: DataFrame) -> tuple[DataFrame, bool]:
        block_counts = df.groupBy("group").agg(
            count_blocks(F.sum("load")).alias("n_blocks")
        )
        oversized = materialize_scratch_table(
            block_counts.where(col("n_blocks") > 1), "crowded-groups"
        )
        return lookup_join(df, oversized, "group", "left"), not oversized.isEmpty()

    is_oversized = isnotnull("n_blocks")
    members, has_oversized = mark_oversized_groups(members)
    if has_oversized and singleton_finder:
        singletons = materialize_scratch_table(
            singleton_finder(members.where(is_oversized)), "loners"
        )
        flagged = lookup_join(
            members, singletons.withColumn("is_loner", lit(True)), "id", "left"
        )
        candidates = flagged.where(~is_oversized | isnull("is_loner"))
        members, has_oversized = mark_oversized_groups(
            candidates.drop("is_loner", "n_blocks")
        )
    components = find_components(
        _find_tile_edges(_assign_blocks_twice(members), predicate_factory)
    )
    if not has_oversized:
        return components

    members = lookup_join(members.where(is_oversized), components, "id", "left")
    members = members.withColumn("component", coalesce("component", "id"))
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    disconnected_groups = component_loads.groupBy("group").agg(
        max_by("component", struct("load", "component")).alias("largest"),
        count_blocks(F.max("load")).alias("n_inside"),
        count_blocks(F.sum("load") - F.max("load")).alias("n_outside"),
    )
    disconnected_groups = materialize_scratch_table(
        disconnected_groups.where(col("n_outside") > 0), "divided-groups"
    )
    if disconnected_groups.isEmpty():
        return components
    tiles = _tile_outside_largest_component(
        lookup_join(members, disconnected_groups, "group")
    )
    return find_components(components.union(_find_tile_edges(tiles, predicate_factory)))


def replicate_to_block_pairs(
    df: DataFrame, block: Column, n_partners: Column
) -> DataFrame:
    """Replicate each row to every ``tile`` pairing its block with a block below ``n_partners``.

    ``side`` is 0 for the lower-numbered block of a tile and 1 for the higher-numbered one.
    """
    replicated = df.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    low = least(block, col("partner"))
    high = greatest(block, col("partner"))
    tile = shiftleft(high.cast("bigint"), 32) + low
    side = (block > low).cast("int")
    return replicated.withColumns({"tile": tile, "side": side}).drop("partner")


def compact_edges(edge_batches: Iterable[Edges]) -> Iterator[Edges]:
    """Reduce edges while preserving connectivity, to one per id if they all fit in memory."""
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        buffer.append(np.stack(edges))
        n_buffered += len(edges[0])
        if n_buffered > EDGES_PER_TASK:
            yield find_local_components(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield find_local_components(np.hstack(buffer))


def find_local_components(edges: np.ndarray) -> Edges:
    """Return the ids in a 2 x n edge array and, for each, the smallest id in its component."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[parents]


def _compact_edge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Edges]:
    return compact_edges(
        (batch["id"].to_numpy(), batch["component"].to_numpy()) for batch in batches
    )


def _assign_block(seed: int, n_blocks: Column) -> Column:
    return pmod(xxhash64(lit(seed), "group", "id"), n_blocks)


def _assign_blocks_twice(members: DataFrame) -> DataFrame:
    n_blocks = col("n_blocks")
    block_ids = array(_assign_block(1, n_blocks), n_blocks + _assign_block(2, n_blocks))
    tiles = when(n_blocks.isNull(), array(lit(0))).otherwise(block_ids)
    assigned = members.withColumn("tile", explode(tiles))
    return assigned.withColumns({"side": lit(0), "component": col("id")})


def _tile_outside_largest_component(members: DataFrame) -> DataFrame:
    """Pair each block outside the largest component with all blocks, numbering outside ones first."""
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    is_inside = col("component") == col("largest")
    block = when(is_inside, n_outside + _assign_block(3, n_inside)).otherwise(
        _assign_block(3, n_outside)
    )
    return replicate_to_block_pairs(
        members, block, n_outside + when(is_inside, 0).otherwise(n_inside)
    )


def _find_tile_edges(
    tiles: DataFrame, predicate_factory: Callable[[pa.RecordBatch], EdgePredicate]
) -> DataFrame:
    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[Edges]:
        edge_batches = (
            _find_spanning_edges(tile, predicate_factory(tile)) for tile in batches
        )
        return compact_edges(edges for edges in edge_batches if len(edges[0]))

    return map_groups(tiles, ["group", "tile"], ["side", "id"], transform, _EDGE_SCHEMA)


def _find_spanning_edges(tile: pa.RecordBatch, find_neighbours: EdgePredicate) -> Edges:
    """Return edges that merge components across a tile's two sides, or within a one-sided tile."""
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    n_right = np.count_nonzero(tile["side"].to_numpy())
    n_left = len(labels) - n_right
    for member in range(n_left):
        start = n_left if n_right else member + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[member])
        if len(candidates) and len(neighbours := find_neighbours(member, candidates)):
            labels[np.isin(labels, labels[neighbours], kind="sort")] = labels[member]
    changed = labels != initial_labels
    return initial_labels[changed], labels[changed]
