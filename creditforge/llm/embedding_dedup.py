"""Find near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are deduplicated, then hash-partitioned into shards of bounded size. Each shard's
graph is built once, and every vector is queried against all graphs for its label. A task searches
a pair of shards in both directions, so a link counts if either direction finds it. Tasks emit a
link count and a connected component per vector instead of the individual pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    exists,
    forall,
    lit,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from creditforge.llm.batches import Columns, map_groups
from creditforge.llm.hnsw import SEARCH_BATCH_SIZE, HnswGraph, rowwise_dot
from creditforge.llm.linking import (
    replicate_to_block_pairs,
    find_components,
    find_local_components,
)
from creditforge.llm.words import RaggedArray
from creditforge.operators.joins import lookup_join
from creditforge.sources.workspace import materialize_scratch_table

# Searches run in single precision and also traverse nodes up to this margin below the threshold.
_SIMILARITY_MARGIN = 0.02


@dataclass(frozen=True)
class CosineSearchSettings:
    """Cosine similarity threshold and HNSW parameters for near-duplicate search.

    Before a graph is searched, recall is measured against brute force on ``audit_queries`` real
    queries and as many synthetic probes placed just within the threshold of the graph's nodes. The
    beam width starts at ``first_beam`` and doubles until both sets reach ``target_recall``.
    """

    threshold: float = 0.93
    target_recall: float = 0.98
    shard_size: int = 8_192
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    audit_queries: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "threshold and target_recall must be above 0 and at most 1"
            )
        sizes = self.shard_size, self.degree - 1, self.build_beam, self.first_beam
        if min(*sizes, self.audit_queries) < 1:
            raise ValueError("degree must be 2 or more, and the other sizes positive")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    settings: CosineSearchSettings = CosineSearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at or above the threshold.

    Returns one row per input row: its integer id, ``n_links`` to other rows, ``component_id`` (the
    smallest id in its connected component), a ``kept`` flag marking the component's representative,
    and ``audited_recall``, the lowest recall measured for any search involving the vector.

    Only vectors with the same dimension and, if ``label_column`` is set, the same label are
    compared. Vectors that are null, empty or zero, contain a null or non-finite value, or have a
    null label or id are kept with no links. Duplicate rows are linked like any identical vectors.
    If an id has several vectors, those for which it is the smallest id share one component.
    """
    label = col(label_column) if label_column else lit(0)
    fingerprinted = _fingerprint_vectors(
        vectors, col(id_column), col(vector_column), label
    )
    distinct_vectors = fingerprinted.dropna(subset="fingerprint").groupBy(
        "fingerprint", "group", "vector"
    )
    distinct_vectors = distinct_vectors.agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies")
    )
    graphs = materialize_scratch_table(
        _build_shard_graphs(
            materialize_scratch_table(distinct_vectors, "distinct-vectors"), settings
        ),
        "graphs",
    )

    search_results = materialize_scratch_table(
        _search_all_shards(graphs, settings), "neighbours"
    )
    components = find_components(
        search_results.where(col("n_links") > 0).select("id", "component")
    )
    link_counts = search_results.groupBy("fingerprint", "id").agg(
        (F.sum("n_links") + F.max("n_copies") - 1).alias("n_links"),
        F.min("recall").alias("audited_recall"),
    )
    link_counts = link_counts.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    link_counts = materialize_scratch_table(link_counts.drop("id"), "link-counts")
    component = coalesce("component", "id")
    return lookup_join(
        fingerprinted.select("id", "fingerprint"), link_counts, "fingerprint", "left"
    ).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
        "audited_recall",
    )


def _fingerprint_vectors(
    vectors: DataFrame, id_: Column, vector: Column, label: Column
) -> DataFrame:
    """Compute a 128-bit ``fingerprint`` per vector, or null for rows that cannot be compared."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists(vector, lambda value: value != 0)
    is_valid = id_.isNotNull() & label.isNotNull() & is_finite & is_nonzero
    hashes = (F.hex(xxhash64(lit(seed), label, vector)) for seed in (1, 2))
    return vectors.select(
        id_.cast("bigint").alias("id"),
        when(is_valid, concat_ws("-", *hashes)).alias("fingerprint"),
        xxhash64(label, size(vector)).alias("group"),
        vector.alias("vector"),
    )


def _build_shard_graphs(
    distinct_vectors: DataFrame, settings: CosineSearchSettings
) -> DataFrame:
    """Build the graphs, adding each vector's ``shard``, ``node`` and per-layer ``neighbours``."""
    n_shards = ceil(F.count("*") / settings.shard_size).alias("n_shards")
    shard_counts = materialize_scratch_table(
        distinct_vectors.groupBy("group").agg(n_shards), "shard-counts"
    )
    sharded = lookup_join(distinct_vectors, shard_counts, "group")
    sharded = sharded.withColumn(
        "shard", pmod(xxhash64("fingerprint"), col("n_shards"))
    )

    def build_graphs(shards: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in shards:
            layers = HnswGraph.build(
                _Vectors.of(shard).unit(), settings.degree, settings.build_beam
            ).layers
            nodes = np.arange(shard.num_rows)
            neighbours = [
                [layer[node] for layer in layers if node < len(layer)] for node in nodes
            ]
            yield *shard.columns, nodes, neighbours

    graph_schema = StructType.fromDDL("node int, neighbours array<array<int>>")
    schema = StructType([*sharded.schema, *graph_schema])
    return map_groups(
        sharded, ["group", "shard"], ["fingerprint"], build_graphs, schema
    )


def _search_all_shards(graphs: DataFrame, settings: CosineSearchSettings) -> DataFrame:
    """Search all shard pairs in each group, returning one row per vector and searched shard."""

    def search_tiles(tiles: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for tile in tiles:
            yield tile["fingerprint"], tile["id"], tile["n_copies"], *_search_tile(
                tile, settings
            )

    tiles = replicate_to_block_pairs(graphs, col("shard"), col("n_shards"))
    schema = (
        "fingerprint string, id bigint, n_copies bigint,"
        " n_links bigint, component bigint, recall double"
    )
    return map_groups(tiles, ["group", "tile"], ["side", "node"], search_tiles, schema)


def _search_tile(tile: pa.RecordBatch, settings: CosineSearchSettings) -> Columns:
    """Search one or two shards and return each row's link count, smallest connected id and recall."""
    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_left = len(ids) - np.count_nonzero(tile["side"].to_numpy())
    high_shard_id, low_shard_id = divmod(tile["tile"][0].as_py(), 1 << 32)
    offset = 0 if high_shard_id == low_shard_id else n_left
    left_batch = tile[:n_left]
    right_batch = tile[offset:]
    adjacency = np.zeros((left_batch.num_rows, right_batch.num_rows), bool)
    recall = 1.0
    if high_shard_id == low_shard_id:
        recall = _Shard.of(left_batch, settings).mark_own_links(adjacency)
    elif adjacency.size:
        left = _Shard.of(left_batch, settings)
        right = _Shard.of(right_batch, settings)
        recall = min(
            right.mark_links(left.vectors, adjacency),
            left.mark_links(right.vectors, adjacency.T),
        )

    n_links = np.zeros(len(ids), np.int64)
    forest = np.stack([ids, ids])
    for rows in _split_into_batches(n_left):
        left_idx, right_idx = np.nonzero(adjacency[rows])
        edges = np.stack([rows[left_idx], offset + right_idx])
        np.add.at(n_links, edges.ravel(), n_copies[edges[::-1].ravel()])
        forest = np.stack(find_local_components(np.hstack([forest, ids[edges]])))
    members, roots = find_local_components(forest)
    return n_links, roots[members.searchsorted(ids)], np.full(len(ids), recall)


def _split_into_batches(count: int) -> list[np.ndarray]:
    return np.split(
        np.arange(count), range(SEARCH_BATCH_SIZE, count, SEARCH_BATCH_SIZE)
    )


@dataclass(frozen=True)
class _Vectors:
    """Double-precision vectors and their L2 norms."""

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> _Vectors:
        values = (
            rows["vector"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(rows.num_rows, -1)
        )
        # Scaling by a power of two is exact and prevents overflow and underflow.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        values = np.ldexp(values, -exponents)
        return cls(values, np.linalg.norm(values, axis=1))

    def __getitem__(self, rows: np.ndarray) -> _Vectors:
        return _Vectors(self.values[rows], self.norms[rows])

    def __len__(self) -> int:
        return len(self.norms)

    def unit(self) -> np.ndarray:
        return (self.values / self.norms[:, None]).astype(np.float32)


@dataclass(frozen=True)
class _Shard:
    """A stored HNSW graph with recall auditing and exact verification of search results."""

    vectors: _Vectors
    graph: HnswGraph
    search: CosineSearchSettings

    @classmethod
    def of(cls, rows: pa.RecordBatch, settings: CosineSearchSettings) -> _Shard:
        vectors = _Vectors.of(rows)
        neighbour_lists = rows["neighbours"].flatten()
        levels = RaggedArray.counting(
            rows["neighbours"].value_lengths().to_numpy()
        ).values
        edges = neighbour_lists.flatten().to_numpy().reshape(len(neighbour_lists), -1)
        layers = [edges[levels == level] for level in range(levels.max() + 1)]
        return cls(vectors, HnswGraph(vectors.unit(), layers), settings)

    def mark_links(self, queries: _Vectors, adjacency: np.ndarray) -> float:
        """Mark links in the queries x nodes adjacency matrix and return the audited recall."""
        beam_width, recall = self._audited_beam(queries)
        for rows in _split_into_batches(len(queries)):
            query_idx, nodes = self._links(queries[rows], beam_width)
            adjacency[rows[query_idx], nodes] = True
        return recall

    def mark_own_links(self, adjacency: np.ndarray) -> float:
        """Like :meth:`mark_links` within the shard, using each vector's node as an extra entry point.

        Each link is marked once, in the upper triangle.
        """
        beam_width, recall = self._audited_beam(self.vectors)
        for rows in _split_into_batches(len(self.vectors)):
            query_idx, nodes = self._links(self.vectors[rows], beam_width, hints=rows)
            adjacency[
                np.minimum(rows[query_idx], nodes), np.maximum(rows[query_idx], nodes)
            ] = True
        np.fill_diagonal(adjacency, False)
        return recall

    def _links(
        self, queries: _Vectors, beam_width: int, hints: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        threshold = self.search.threshold
        candidate_mask = self.graph.within(
            queries.unit(), threshold - _SIMILARITY_MARGIN, beam_width, hints
        )
        query_idx, nodes = np.nonzero(candidate_mask)
        dots = rowwise_dot(queries.values, query_idx, self.vectors.values, nodes)
        is_match = (
            dots / (queries.norms[query_idx] * self.vectors.norms[nodes]) >= threshold
        )
        return query_idx[is_match], nodes[is_match]

    def _audited_beam(self, queries: _Vectors) -> tuple[int, float]:
        """Return the first beam width that meets the recall target or is exhaustive, and its recall."""
        samples = self._sample(queries), self._probes()
        beam_width = self.search.first_beam
        while True:
            recall = min(self._recall(sample, beam_width) for sample in samples)
            if recall >= self.search.target_recall or beam_width >= len(self.vectors):
                return beam_width, recall
            beam_width *= 2

    def _recall(self, queries: _Vectors, beam_width: int) -> float:
        """Compute mean per-query recall, so that one dense cluster cannot hide many missed pairs."""
        thresholds = self.search.threshold * queries.norms[:, None]
        n_true = (
            queries.values @ self.vectors.values.T / self.vectors.norms >= thresholds
        ).sum(axis=1)
        n_found = np.bincount(
            self._links(queries, beam_width)[0], minlength=len(queries)
        )
        recalls = np.minimum(n_found, n_true)[n_true > 0] / n_true[n_true > 0]
        return float(recalls.mean()) if len(recalls) else 1.0

    def _sample(self, vectors: _Vectors) -> _Vectors:
        sample_size = min(len(vectors), self.search.audit_queries)
        return vectors[np.arange(sample_size) * len(vectors) // sample_size]

    def _probes(self) -> _Vectors:
        """Generate queries just within the threshold, so recall is audited even when links are rare."""
        centres = self._sample(self.vectors).unit()
        noise = np.random.default_rng(0).normal(size=centres.shape)
        radius = 0.99 * np.sqrt(1 - self.search.threshold**2)
        probes = centres + radius * noise / np.linalg.norm(noise, axis=1, keepdims=True)
        return _Vectors(probes, np.linalg.norm(probes, axis=1))
