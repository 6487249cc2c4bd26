"""Helpers to filter, format and mask the text spans detected by a scanner.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are in code points.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    make_valid_utf8,
    size,
    transform,
    when,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
MASK = "[REDACTED]"


def filter_spans_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Return the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Mask the given spans in the text. Text with null or empty spans never leaves the JVM."""

    @arrow_udf("string")
    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [
            row_text
            and mask_ranges(
                row_text, ((span["start"], span["end"]) for span in row_spans), mask
            )
            for row_text, row_spans in zip(
                texts.to_pylist(), span_lists.to_pylist(), strict=True
            )
        ]
        return pa.array(results, pa.string())

    return coalesce(
        mask_batch(when(size(spans) > 0, make_valid_utf8(text)), spans), text
    )


def mask_ranges(text: str, ranges: Iterable[tuple[int, int]], mask: str = MASK) -> str:
    """Replace each range with the mask, merging overlapping or adjacent ranges."""
    parts, cursor = [], 0
    for start, end in sorted(ranges):
        if start > cursor or not parts:
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
