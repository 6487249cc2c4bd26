"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard.

Searches and insertions are vectorized in batches, so each step takes only a few NumPy operations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
_VALUES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index of randomly ordered unit vectors, with one neighbour matrix per layer.

    Layer 0 contains all nodes, and each higher layer contains a prefix of the layer below. Node 0
    is the entry point for every search.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the graph in batches of increasing size, selecting ``degree`` neighbours per new node."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(math.ceil(layer_sizes[-1] / degree))
        graph = cls(
            vectors,
            [np.full((size, 2 * degree), NO_NODE, np.int32) for size in layer_sizes],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            end = min(len(vectors), n_inserted + min(n_inserted, SEARCH_BATCH_SIZE))
            graph._insert(np.arange(n_inserted, end), degree, beam_width)
            n_inserted = end
        return graph

    def within(
        self,
        queries: np.ndarray,
        threshold: float,
        beam_width: int,
        hints: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a queries x nodes mask of the nodes found with cosine similarity >= ``threshold``.

        Beam search only needs to find one node in a cluster. All edges to other nodes within the
        threshold are then followed, so a query may have any number of results. ``hints`` are extra
        entry points. The search is exhaustive if ``beam_width`` is at least the number of nodes.
        """
        if beam_width >= len(self.vectors):
            return queries @ self.vectors.T >= threshold
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            entry_points, _ = self._search(layer, queries, entry_points, 1)
        if hints is not None:
            entry_points = np.column_stack(
                [entry_points, np.where(hints == entry_points[:, 0], NO_NODE, hints)]
            )
        nodes, cosines = self._search(
            self.layers[0], queries, entry_points, max(beam_width, 2)
        )

        matches, visited = np.zeros((2, len(queries), len(self.vectors) + 1), bool)
        query_idx = np.nonzero(cosines >= threshold)[0]
        nodes = nodes[cosines >= threshold]
        visited[query_idx, nodes] = visited[:, NO_NODE] = True
        while len(nodes):
            matches[query_idx, nodes] = True
            next_visited = visited.copy()
            for neighbours in self.layers[0].T:
                next_visited[query_idx, neighbours[nodes]] = True
            query_idx, nodes = np.divmod(
                np.flatnonzero(next_visited != visited), visited.shape[1]
            )
            is_match = rowwise_dot(queries, query_idx, self.vectors, nodes) >= threshold
            query_idx = query_idx[is_match]
            nodes = nodes[is_match]
            visited = next_visited
        return matches[:, :NO_NODE]

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search best-first for each query's ``beam_width`` nearest nodes and their cosines, unordered."""
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        cosines, unexpanded = np.full((2, *nodes.shape), -np.inf, np.float32)
        candidates = entry_points
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            query_idx = active[np.nonzero(is_new)[0]]
            new_nodes = candidates[is_new]
            visited[query_idx, new_nodes] = True
            scores = np.full(candidates.shape, -np.inf, np.float32)
            scores[is_new] = rowwise_dot(queries, query_idx, self.vectors, new_nodes)

            top_idx = np.hstack([cosines[active], scores]).argpartition(
                -beam_width, axis=1
            )[:, -beam_width:]
            top_idx += np.arange(len(active))[:, None] * (
                beam_width + candidates.shape[1]
            )
            for current, incoming in (
                (nodes, candidates),
                (cosines, scores),
                (unexpanded, scores),
            ):
                current[active] = np.hstack([current[active], incoming]).take(top_idx)

            next_idx = unexpanded[active].argmax(axis=1)
            can_expand = unexpanded[active, next_idx] > -np.inf
            active = active[can_expand]
            next_idx = next_idx[can_expand]
            unexpanded[active, next_idx] = -np.inf
            candidates = layer[nodes[active, next_idx]]
        return np.where(cosines > -np.inf, nodes, NO_NODE), cosines

    def _insert(self, new_nodes: np.ndarray, degree: int, beam_width: int) -> None:
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers):
            layer_nodes = new_nodes[new_nodes < len(layer)]
            width = beam_width if len(layer_nodes) else 1
            nodes, cosines = self._search(
                layer, self.vectors[new_nodes], entry_points, width
            )
            entry_points = np.take_along_axis(
                nodes, cosines.argmax(axis=1, keepdims=True), axis=1
            )
            if len(layer_nodes):
                neighbours = self._diverse(
                    layer_nodes, nodes[: len(layer_nodes)], degree
                )
                layer[layer_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, layer_nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes and prune neighbour lists that exceed the maximum degree."""
        sources = new_nodes[np.nonzero(neighbours != NO_NODE)[0]]
        targets = neighbours[neighbours != NO_NODE]
        order = np.lexsort(
            [-rowwise_dot(self.vectors, sources, self.vectors, targets), targets]
        )
        nodes, group_starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        ranks = np.arange(len(order)) - group_starts[rows]
        max_degree = layer.shape[1]
        is_nearest = ranks < max_degree // 2
        incoming = np.full((len(nodes), ranks[is_nearest].max() + 1), NO_NODE, np.int32)
        incoming[rows[is_nearest], ranks[is_nearest]] = sources[order][is_nearest]
        candidates = np.sort(np.hstack([layer[nodes], incoming]), axis=1)[:, ::-1]
        layer[nodes] = candidates[:, :max_degree]
        rows_to_prune = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for start in range(0, len(rows_to_prune), SEARCH_BATCH_SIZE):
            batch = rows_to_prune[start : start + SEARCH_BATCH_SIZE]
            layer[nodes[batch]] = self._diverse(
                nodes[batch], candidates[batch], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected.

        This preserves edges out of dense clusters. The nearest pruned candidates fill unused slots.
        """
        cosines = np.einsum("ncd,nd->nc", self.vectors[candidates], self.vectors[nodes])
        cosines[candidates == NO_NODE] = -np.inf
        order = np.argsort(-cosines, axis=1, kind="stable")
        candidates, cosines = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, cosines)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > cosines[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        selected_idx = np.argsort(is_pruned, axis=1, kind="stable")[:, :n_neighbours]
        return np.take_along_axis(candidates, selected_idx, axis=1)


def rowwise_dot(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs, gathering them in chunks that fit in the CPU cache."""
    dots = np.empty(len(left_rows), left.dtype)
    chunk_size = max(1, _VALUES_PER_CHUNK // left.shape[1])
    for start in range(0, len(dots), chunk_size):
        chunk = slice(start, start + chunk_size)
        pairs = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        dots[chunk] = np.einsum("nd,nd->n", *pairs)
    return dots
