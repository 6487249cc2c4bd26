"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Compute a signature for each text and deduplicate texts with identical shingle sets.
2. Split signatures into enough chunks that, by the pigeonhole principle, any two within the
   distance threshold have a chunk with at most ``chunk_errors`` mismatches. Index each chunk once
   per way of masking that many positions, so every such pair shares an index key.
3. Within each index bucket, connect close signatures to form candidate clusters.
4. Re-read only the texts in those clusters and verify candidate pairs on their full shingle sets.

Bucket and cluster sizes are not capped. Oversized ones are pruned only of texts with too many
unique shingles to be a duplicate, and :mod:`creditforge.llm.linking` partitions the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from creditforge.llm.batches import Columns, map_texts
from creditforge.llm.documents import (
    join_to_texts,
    select_keyed_texts,
    without,
    drop_duplicate_documents,
)
from creditforge.llm.linking import (
    EdgePredicate,
    SingletonFinder,
    find_components_within_groups,
)
from creditforge.llm.shared_keys import count_shared_keys, find_shared_keys
from creditforge.llm.words import (
    RaggedArray,
    mix64,
    ngram_hashes,
    odd_constants,
    word_hashes,
)
from creditforge.operators.joins import lookup_join
from creditforge.sources.workspace import materialize_scratch_table


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity criteria and index parameters for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. A signature has ``n_hashes`` values of ``bits``
    bits each. A pair exactly at the Jaccard ``threshold`` exceeds :attr:`max_distance` with
    probability at most ``miss_rate``, and more similar pairs far less often. Each task holds two
    blocks, each of about ``block_texts`` texts or ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 128
    bits: int = 8
    chunk_errors: int = 1
    miss_rate: float = 1e-5
    block_texts: int = 2_048
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 1 <= self.bits <= 8 and self.chunk_errors >= 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], bits 1 to 8 and chunk_errors 0 or more"
            )
        if min(map(len, self.chunks())) <= self.chunk_errors:
            raise ValueError("the threshold is too low for signatures this short")

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparison at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance allowed between signatures of near duplicates."""
        n = self.n_hashes
        p_mismatch = (1 - self.threshold) * (1 - 2.0**-self.bits)
        pmf = (
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n)
        )
        return sum(cdf < 1 - self.miss_rate for cdf in accumulate(pmf))

    def chunks(self) -> list[np.ndarray]:
        """Return the signature positions in each chunk.

        A pair with more than ``chunk_errors`` mismatches in every chunk exceeds ``max_distance``.
        """
        n_chunks = self.max_distance // (self.chunk_errors + 1) + 1
        return np.array_split(np.arange(self.n_hashes), n_chunks)

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        words = word_hashes(RaggedArray.of_bytes(pc.ascii_lower(texts)))
        return ngram_hashes(words, self.shingle_words, keep_short=True).distinct()

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute a MinHash signature of ``n_hashes`` bytes for each shingle set."""
        non_empty = np.flatnonzero(shingle_sets.sizes)
        starts = shingle_sets.bounds[non_empty]
        shingles = shingle_sets.values.astype(np.uint32)
        min_hashes = np.zeros((self.n_hashes, len(shingle_sets)), np.uint64)
        for row, multiplier in zip(
            min_hashes, odd_constants(self.n_hashes).astype(np.uint32)
        ):
            row[non_empty] = np.minimum.reduceat(shingles * multiplier, starts)
        return (mix64(min_hashes) >> (64 - self.bits)).T.astype(np.uint8, order="C")

    def key_positions(self) -> list[list[int]]:
        """Return the positions hashed into each index key: a chunk minus ``chunk_errors`` of them."""
        return [
            list(positions)
            for chunk in self.chunks()
            for positions in combinations(chunk, len(chunk) - self.chunk_errors)
        ]

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature into one index key per entry of :meth:`key_positions`."""
        position_hashes = mix64(signatures.T + odd_constants(self.n_hashes)[:, None])
        return np.column_stack(
            [
                position_hashes[positions].sum(axis=0)
                for positions in self.key_positions()
            ]
        )

    def close_signatures(self, tile: pa.RecordBatch) -> EdgePredicate:
        """Build a predicate matching members whose ``signature`` is within :attr:`max_distance`."""
        signatures = _signature_matrix(tile)
        max_distance = self.max_distance

        def find_neighbours(member: int, candidates: np.ndarray) -> np.ndarray:
            distances = (signatures[candidates] != signatures[member]).sum(
                axis=1, dtype=np.uint16
            )
            return candidates[distances <= max_distance]

        return find_neighbours

    def similar_sets(self, tile: pa.RecordBatch) -> EdgePredicate:
        """Build a predicate requiring close signatures and ``shingles`` meeting the threshold."""
        filter_by_signature = self.close_signatures(tile)
        shingles = RaggedArray.of_lists(tile["shingles"])
        shingle_sets = RaggedArray(shingles.values.view(np.uint64), shingles.bounds)
        sizes = shingles.sizes
        numerator, denominator = self.ratio

        def find_neighbours(member: int, candidates: np.ndarray) -> np.ndarray:
            candidates = filter_by_signature(member, candidates)
            if not len(candidates):
                return candidates
            member_shingles = shingle_sets[member]
            candidate_shingles = np.concatenate([shingle_sets[i] for i in candidates])
            is_shared = (
                member_shingles.take(
                    member_shingles.searchsorted(candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            n_shared = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            return candidates[
                denominator * n_shared
                >= numerator * (len(member_shingles) + sizes[candidates] - n_shared)
            ]

        return find_neighbours


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by similar shingle sets.

    Returns one row per input row with its integer id, ``n_shingles``, ``component_id`` (the
    smallest id in its cluster), ``kept`` (whether it is the cluster's representative) and ``key``.

    Null texts and texts without words match nothing. Rows with a null id also match nothing; they
    are kept and have no component. The threshold is inclusive. Duplicate rows get identical
    results. If an id has several texts, each row is assigned to the cluster of its text, and all
    texts for which it is the smallest id among exact duplicates share one cluster.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    sketches = materialize_scratch_table(_compute_sketches(texts, minhash), "sketches")
    distinct_sets = sketches.dropna(subset="fingerprint").groupBy(
        "fingerprint", "signature"
    )
    distinct_sets = distinct_sets.agg(
        F.min("id").alias("id"), count("*").alias("n_copies")
    )
    distinct_sets = materialize_scratch_table(distinct_sets, "distinct-sets")

    def find_singletons_by_text(members: DataFrame) -> DataFrame:
        ids = materialize_scratch_table(members.select("id").distinct(), "crowded-ids")
        return _find_singletons(
            materialize_scratch_table(
                _with_shingle_sets(texts, ids, minhash), "crowded-sets"
            ),
            minhash,
        )

    candidate_components = find_hamming_components(
        distinct_sets.select("id", "signature"), minhash, find_singletons_by_text
    )
    verified_components = find_components_within_groups(
        _with_shingle_sets(texts, candidate_components.toDF("id", "group"), minhash),
        minhash.similar_sets,
        minhash.block_shingles,
        lambda members: _find_singletons(members, minhash),
    )

    duplicate_sets = distinct_sets.where(col("n_copies") > 1).select(
        "fingerprint", col("id").alias("first")
    )
    joined = lookup_join(
        sketches,
        materialize_scratch_table(duplicate_sets, "copied-sets"),
        "fingerprint",
        "left",
    )
    joined = joined.withColumn("first", coalesce("first", "id"))
    joined = lookup_join(
        joined, verified_components.toDF("first", "component"), "first", "left"
    )
    component = coalesce("component", "first")
    return joined.select(
        col("key.id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, deduplicated, with all columns."""
    duplicates = find_near_duplicates(docs, minhash, id_column, text_column).where(
        ~col("kept")
    )
    unique_docs = drop_duplicate_documents(docs, id_column, text_column)
    return without(unique_docs, duplicates, id_column, text_column)


def find_hamming_components(
    signatures: DataFrame,
    minhash: MinHashSettings,
    singleton_finder: SingletonFinder | None = None,
) -> DataFrame:
    """Cluster materialized (``id``, ``signature``) rows differing in at most ``max_distance`` bytes.

    Returns ``id`` and ``component`` for rows with at least one such neighbour. ``singleton_finder``
    may identify rows in oversized buckets that can be skipped based on other criteria.
    """

    def compute_index_keys(batch: pa.RecordBatch) -> RaggedArray:
        keys = minhash.index_keys(_signature_matrix(batch))
        return RaggedArray(keys.ravel(), np.arange(0, keys.size + 1, keys.shape[1]))

    n_keys = signatures.count() * len(minhash.key_positions())
    entries = find_shared_keys(
        signatures, compute_index_keys, n_keys
    ).withColumnRenamed("key", "group")
    entries = materialize_scratch_table(entries, "shared-keys")
    membership_hash = bit_xor(xxhash64("id")).alias("roster")
    buckets = entries.groupBy("group").agg(count("*").alias("size"), membership_hash)
    # Near duplicates share dozens of keys, so deduplicate buckets with identical members.
    unique_buckets = (
        buckets.groupBy("size", "roster")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members = lookup_join(
        entries, materialize_scratch_table(unique_buckets, "buckets"), "group"
    ).join(signatures, "id")
    members = members.withColumn("load", lit(1))
    return find_components_within_groups(
        members, minhash.close_signatures, minhash.block_texts, singleton_finder
    )


def _compute_sketches(texts: DataFrame, minhash: MinHashSettings) -> DataFrame:
    """Compute each text's shingle count, fingerprint and MinHash signature.

    ``fingerprint`` hashes the full shingle set. It is null for rows with no id or no shingles.
    """

    def sketch_batch(batch: pa.Array) -> Columns:
        shingle_sets = minhash.shingles(batch)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets[index])
            for index in range(len(shingle_sets))
        ]
        return (
            shingle_sets.sizes,
            digests,
            [row.tobytes() for row in minhash.signatures(shingle_sets)],
        )

    sketches = map_texts(
        texts, sketch_batch, "n_shingles bigint, fingerprint binary, signature binary"
    )
    can_match = isnotnull("key.id") & (col("n_shingles") > 0)
    fingerprint = when(can_match, col("fingerprint"))
    return sketches.withColumns(
        {"id": col("key.id").cast("bigint"), "fingerprint": fingerprint}
    )


def _with_shingle_sets(
    texts: DataFrame, ids: DataFrame, minhash: MinHashSettings
) -> DataFrame:
    """Add ``shingles``, ``signature`` and block ``load`` columns to a materialized table of ids."""

    def shingle_batch(batch: pa.Array) -> Columns:
        shingle_sets = minhash.shingles(batch)
        max_load = minhash.block_shingles
        signatures = [row.tobytes() for row in minhash.signatures(shingle_sets)]
        return (
            shingle_sets.to_lists(),
            signatures,
            shingle_sets.sizes.clip(max_load // minhash.block_texts, max_load),
        )

    texts = texts.select(col("key.id").cast("bigint").alias("id"), "text")
    schema = "shingles array<bigint>, signature binary, load bigint"
    shingle_sets = map_texts(join_to_texts(texts, ids, "id"), shingle_batch, schema)
    return shingle_sets.where(size("shingles") > 0)


def _find_singletons(shingle_sets: DataFrame, minhash: MinHashSettings) -> DataFrame:
    """Return the ids that share too few shingles with the other sets to reach the threshold.

    Pages with the same template but different content look similar without being duplicates. This
    rules them out in linear time, whereas pairwise comparison would be quadratic.
    """

    def get_shingles(batch: pa.RecordBatch) -> RaggedArray:
        return RaggedArray.of_lists(batch["shingles"])

    shingle_sets = shingle_sets.select("id", "shingles")
    sizes = shingle_sets.groupBy("id").agg(F.min(size("shingles")).alias("size"))
    sizes = materialize_scratch_table(sizes, "set-sizes")
    shared_counts = count_shared_keys(
        shingle_sets, get_shingles, sizes.agg(F.sum("size")).first()[0]
    )
    numerator, denominator = minhash.ratio
    is_singleton = (
        zeroifnull("n_shared") * denominator < col("size").cast("bigint") * numerator
    )
    return sizes.join(shared_counts, "id", "left").where(is_singleton).select("id")


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return RaggedArray.of_bytes(batch["signature"]).values.reshape(batch.num_rows, -1)
