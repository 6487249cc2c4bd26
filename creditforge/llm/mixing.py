"""Mix data sources to target weights using weighted sampling without replacement.

A source's target is first filled with full epochs of its documents. For the remainder, each
document gets an exponentially distributed key divided by its quality (Efraimidis and Spirakis,
2006). Selecting documents in key order until the word target is reached is equivalent to sampling
them one at a time with probability proportional to quality.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from creditforge.functions.text import literal_map
from creditforge.llm.batches import Columns, map_texts
from creditforge.llm.documents import (
    select_keyed_texts,
    join_decisions,
    drop_duplicate_documents,
)
from creditforge.llm.words import ALPHANUMERIC, RaggedArray, classify_bytes, word_spans
from creditforge.operators.joins import lookup_join
from creditforge.operators.ranking import running_totals, with_position
from creditforge.sources.workspace import materialize_scratch_table

MIN_QUALITY = 1e-6

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = literal_map({name: float(weight) for name, weight in weights.items()})
    weight = (
        coalesce(weight_map[col("source")], lit(default)) if weights else lit(default)
    )
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_position(sources, [asc_nulls_last("source")])
        weight = lit(list(cycle))[(col("position") - 1) % len(cycle)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """A word budget of ``budget_share`` times the corpus size, allocated to sources by ``weights``.

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed
    to the other sources by weight. Sources with a non-positive weight are excluded.
    """

    weights: Weights
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget_share must not be negative, and max_epochs must be positive"
            )


def build_mixing_plan(
    docs: DataFrame,
    mixture: Mixture,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many times each document appears in the mixture.

    Returns one row per input row with its id, ``size`` (words, split on ASCII whitespace), its
    source's ``source_size`` and ``target``, ``taken`` (words sampled), the number of whole
    ``copies`` and ``key``. Each source deviates from its target by at most half a document.

    ``quality`` is any positive weight. If omitted or null, it defaults to the alphanumeric fraction
    of the text's non-whitespace bytes. Null and empty texts have size 0 and are never sampled. A
    null source is treated like any other. Rows with a null id and duplicate rows are all eligible;
    duplicates have equal sampling keys, so they are selected consecutively.
    """
    source = struct(col(source_column).alias("source")).alias("group")
    quality_score = (
        (lit(None) if quality is None else quality).cast("double").alias("given")
    )
    texts = select_keyed_texts(docs, id_column, text_column, source, quality_score)
    doc_stats = materialize_scratch_table(
        map_texts(texts, _compute_text_stats, "size bigint, plain double"),
        "document-sizes",
    )

    uniform = (
        shiftrightunsigned(xxhash64(lit(mixture.seed), "key"), 12) + 0.5
    ) / 2.0**52
    weight = coalesce(nanvl("given", lit(None)), "plain")
    sample_key = -log(uniform) / greatest(weight, lit(MIN_QUALITY))
    keyed_docs = doc_stats.select("group", "key", "size", sample_key.alias("draw"))
    cumulative = running_totals(
        keyed_docs, ["draw", "key"], {"through": col("size")}, ["group"]
    )
    joined = lookup_join(
        cumulative,
        materialize_scratch_table(
            _compute_source_targets(doc_stats, mixture), "targets"
        ),
        "group",
    )

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    full_epochs = floor(try_divide(target, source_size))
    in_partial_epoch = col("through") - size / 2 <= target - full_epochs * source_size
    copies = when(size > 0, full_epochs + in_partial_epoch.cast("int")).otherwise(0)
    return joined.select(
        col("key.id").alias(id_column),
        size,
        source_size,
        target,
        (copies * size).alias("taken"),
        copies.alias("copies"),
        "key",
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed dataset, with one row per document copy, numbered from 0 in ``epoch``.

    The input is deduplicated by id and text first. An existing ``epoch`` column is replaced.
    """
    docs = drop_duplicate_documents(docs, id_column, text_column)
    plan = build_mixing_plan(
        docs, mixture, quality, id_column, text_column, source_column
    )
    sampled = plan.where(col("copies") > 0).select("key", "copies")
    joined = join_decisions(
        docs.drop("epoch"), sampled, "inner", id_column, text_column
    )
    return joined.select(
        "doc.*", explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    )


def _compute_text_stats(texts: pa.Array) -> Columns:
    text_bytes = RaggedArray.of_bytes(texts)
    starts, ends = word_spans(text_bytes)
    n_non_whitespace = RaggedArray(ends - starts.values, starts.bounds).sums()
    n_alphanumeric = (
        text_bytes.sizes
        - text_bytes.where(~classify_bytes(text_bytes.values, ALPHANUMERIC)).sizes
    )
    return starts.sizes, n_alphanumeric / np.maximum(n_non_whitespace, 1)


def _compute_source_targets(doc_stats: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``group``, ``source_size`` and ``target`` per source, for any number of sources.

    All uncapped sources get the same number of words per unit of weight. Assuming that the first k
    sources to saturate are capped gives a lower bound on that rate, which is exact for some k.
    """
    sources = doc_stats.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = mixture.weights(sources.withColumn("source", col("group.source")))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialize_scratch_table(sources.withColumn("weight", weight), "sources")
    budget = mixture.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    weight = col("weight")
    limit = col("source_size") * mixture.max_epochs
    sum_columns = {"limits": limit, "weights": weight}
    cumulative = running_totals(
        sources.where(weight > 0), [limit / weight, "group"], sum_columns
    )
    remaining_words = budget - (col("limits") - limit)
    remaining_weight = col("weights_all") - col("weights") + weight
    rate = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.select(
        "group", "source_size", least(weight * rate, limit).alias("target")
    )
