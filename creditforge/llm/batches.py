"""Apply Arrow and numpy functions to a DataFrame in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that the arrays derived from one batch of text fit in the CPU cache.
BATCH_BYTES = 1 << 19
_ROW_BYTES = 64

# Output columns in schema order, as Arrow arrays, numpy arrays or lists.
Columns = Sequence[pa.Array | np.ndarray | list]
Transform = Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]]


def as_text(column: str) -> Column:
    """Cast the column to a non-null string aliased as ``text``, replacing invalid UTF-8 bytes."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def map_batches(
    df: DataFrame, transform: Transform, schema: StructType | str
) -> DataFrame:
    """Apply ``transform`` to each partition's non-empty batches, producing rows with ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    columns_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes from an array of texts."""

    def apply_with_indices(texts: pa.Array) -> Columns:
        return np.arange(len(texts)), *func(texts)

    return explode_texts(df, apply_with_indices, columns_ddl, batch_bytes)


def explode_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    columns_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_texts`, but emit zero or more rows per text.

    ``func`` returns the index of the input text for each output row, followed by the new columns.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, batch_bytes):
            indices, *new_columns = func(batch["text"])
            yield *batch.drop_columns("text").take(
                pa.array(indices, pa.int64())
            ).columns, *new_columns

    return map_batches(
        df,
        transform,
        StructType([*passthrough_fields, *StructType.fromDDL(columns_ddl)]),
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    transform: Transform,
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_batches`, but pass one sorted batch per group.

    Grouping keys must be integers, and the caller must bound the group size. Small groups are sent
    to Python in bulk, at a tenth of the cost of ``applyInArrow``.
    """

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(key_values)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    def iter_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(split_by_key(batches), itemgetter(0)):
            yield pa.concat_batches([chunk for _, chunk in chunks])

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_batches(
        sorted_df, lambda batches: transform(iter_groups(batches)), schema
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly ``batch_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        ):
            yield batch[row_slice]


def slice_by_size(sizes: Sequence[int], batch_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``batch_bytes``; an oversized item gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64) + _ROW_BYTES)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + batch_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end
