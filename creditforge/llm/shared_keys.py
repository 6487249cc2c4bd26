"""Duplicate detection across billions of 64-bit hash keys.

Nearly all keys are unique, and one row per key would be by far the largest shuffle. Keys are
therefore packed into arrays, one per key range. To limit skew from hot keys, each batch shuffles at
most two entries per key; any further entries are known duplicates and are emitted without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from creditforge.llm.batches import Columns, slice_by_size, map_batches, map_groups
from creditforge.llm.words import RaggedArray

_KEYS_PER_RANGE = 1 << 19
# Ranges are hash-partitioned, so partitions are only balanced if each receives many ranges.
_RANGES_PER_PARTITION = 16
_KEY_BATCH_SIZE = 1 << 21

# Returns the keys for each row of a batch.
KeyExtractor = Callable[[pa.RecordBatch], RaggedArray]


def find_shared_keys(
    df: DataFrame, extract_keys: KeyExtractor, n_keys: int
) -> DataFrame:
    """Return the ``key`` and row ``id`` for every occurrence of a duplicate key.

    ``n_keys`` is the approximate total key count. ``df`` is read twice, so materialize it first.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(n_keys // _KEYS_PER_RANGE, n_partitions * _RANGES_PER_PARTITION)

    def iter_sorted_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            row_keys = extract_keys(batch)
            row_ids = batch["id"].to_numpy()
            for chunk in slice_by_size(row_keys.sizes, _KEY_BATCH_SIZE):
                start, end = row_keys.bounds[[chunk.start, chunk.stop]]
                keys = row_keys.values[start:end].view(np.int64)
                order = keys.argsort()
                keys = keys[order]
                ids = np.repeat(row_ids[chunk], row_keys.sizes[chunk])[order]
                yield keys, ids, _equals_lagged(keys, 2)

    def pack_by_range(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, ids, is_overflow in iter_sorted_keys(batches):
            keys, ids = keys[~is_overflow], ids[~is_overflow]
            ranges, starts = np.unique((keys >> 32) * n_ranges >> 32, return_index=True)
            bounds = np.append(starts, len(keys))
            yield ranges, RaggedArray(keys, bounds).to_lists(), RaggedArray(
                ids, bounds
            ).to_lists()

    def find_range_duplicates(ranges: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in ranges:
            keys, ids = (batch[name].flatten().to_numpy() for name in ("keys", "ids"))
            order = keys.argsort()
            is_duplicate = _equals_lagged(keys[order], 1)
            duplicate_indices = order[is_duplicate | np.roll(is_duplicate, -1)]
            yield keys[duplicate_indices], ids[duplicate_indices]

    def emit_overflow(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, ids, is_overflow in iter_sorted_keys(batches):
            yield keys[is_overflow], ids[is_overflow]

    output_schema = "key bigint, id bigint"
    packed = map_batches(
        df, pack_by_range, "range bigint, keys array<bigint>, ids array<bigint>"
    )
    duplicates = map_groups(packed, ["range"], [], find_range_duplicates, output_schema)
    return duplicates.union(map_batches(df, emit_overflow, output_schema))


def count_shared_keys(
    df: DataFrame, extract_keys: KeyExtractor, n_keys: int
) -> DataFrame:
    """Count :func:`find_shared_keys` matches per ``id`` as ``n_shared``, omitting ids with none."""
    return (
        find_shared_keys(df, extract_keys, n_keys)
        .groupBy("id")
        .agg(count("*").alias("n_shared"))
    )


def _equals_lagged(sorted_values: np.ndarray, lag: int) -> np.ndarray:
    """Return a mask of the values that equal the value ``lag`` positions earlier."""
    is_duplicate = np.zeros(len(sorted_values), bool)
    is_duplicate[lag:] = sorted_values[lag:] == sorted_values[:-lag]
    return is_duplicate
