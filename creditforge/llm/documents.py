"""Join decisions computed on narrow tables back to their source documents.

The join ``key`` is a struct of document id and text hash. It matches rows with a null id and
prevents a decision from being applied to a different text with the same id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, min_by, struct, xxhash64

from creditforge.llm.batches import as_text
from creditforge.operators.joins import likely_matches
from creditforge.operators.sizing import can_broadcast, fits_one_task
from creditforge.sources.workspace import materialize_scratch_table


def select_keyed_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select each row's ``key``, ``text`` and any extra columns. ``key.id`` is the document id."""
    return docs.select(
        _document_key(id_column, text_column), as_text(text_column), *extra_columns
    )


def join_to_texts(
    texts: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table covering a subset of the documents, minimizing shuffled text.

    The table is broadcast if its measured size is small enough. Otherwise, inner and semi joins
    first prune unmatched texts with a bounded-size Bloom filter.
    """
    if fits_one_task(lookup_df) and can_broadcast(lookup_df):
        return texts.join(broadcast(lookup_df), on, how)
    if how in ("inner", "left_semi"):
        texts = likely_matches(texts, lookup_df.select(on), lookup_df.count())
    return texts.join(lookup_df, on, how)


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    """Join decisions to documents on ``key``, nesting the document columns in a ``doc`` struct."""
    keyed_docs = docs.select(
        _document_key(id_column, text_column), struct("*").alias("doc")
    )
    return join_to_texts(
        keyed_docs, materialize_scratch_table(decisions, "decisions"), "key", how
    )


def without(
    docs: DataFrame, rejected: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Drop the documents whose ``key`` appears in ``rejected``, preserving all columns."""
    retained_docs = join_decisions(
        docs, rejected.select("key"), "left_anti", id_column, text_column
    )
    return retained_docs.select("doc.*")


def drop_duplicate_documents(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Deduplicate deterministically on id and text. Only rows with duplicate ids are shuffled."""
    id_key = struct(col(id_column).alias("id")).alias("shared_id")
    id_counts = docs.groupBy(id_key).count()
    duplicate_ids = materialize_scratch_table(
        id_counts.where(col("count") > 1).drop("count"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    keyed_docs = docs.select(
        id_key, _document_key(id_column, text_column), struct("*").alias("doc")
    )
    canonical_doc = min_by("doc", xxhash64(col("doc").cast("string"))).alias("doc")
    deduplicated_docs = (
        join_to_texts(keyed_docs, duplicate_ids, "shared_id", "left_semi")
        .groupBy("key")
        .agg(canonical_doc)
    )
    unique_id_docs = join_to_texts(keyed_docs, duplicate_ids, "shared_id", "left_anti")
    return unique_id_docs.select("doc.*").union(deduplicated_docs.select("doc.*"))


def _document_key(id_column: str, text_column: str) -> Column:
    text_hash = xxhash64(col(text_column).cast("string"))
    return struct(col(id_column).alias("id"), text_hash.alias("text_hash")).alias("key")
