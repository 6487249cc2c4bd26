"""Queries that run each operator with production settings on the full tables of a corpus folder."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size, when

from creditforge.llm import spans
from creditforge.llm.credentials import find_secrets
from creditforge.llm.decontamination import flag_contaminated
from creditforge.llm.embedding_dedup import (
    CosineSearchSettings,
    find_near_duplicate_vectors,
)
from creditforge.llm.language import LanguageModel
from creditforge.llm.minhash import MinHashSettings, find_near_duplicates
from creditforge.llm.mixing import Mixture, cycling_weights, build_mixing_plan
from creditforge.llm.pii import find_pii
from creditforge.llm.quality import score_quality
from creditforge.llm.tokens import count_tokens
from creditforge.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    keyword_rules,
    create_rule_table,
)

CONTEXT_TOKENS = 512
MIXTURE = Mixture(cycling_weights([1, 2, 3]), budget_share=1.0, max_epochs=3)

SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Hostname keywords for gambling, adult, pharmacy spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "ads",
    "spam",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sql_definition(name: str) -> str:
    """Load the deliberately naive DuckDB version of a query. Not every query has a SQL version."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings that have the same label and a cosine similarity of at least 0.93."""
    vectors = read_table(spark, folder, "embeddings")
    return find_near_duplicate_vectors(
        vectors, CosineSearchSettings(threshold=0.93), label_column="label"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return score_quality(docs, labels, host=col("source"), path=col("lang")).drop("key")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report credentials per document, with counts and a digest of the three basic kinds."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return _span_report(found, ["assign", "access", "hex"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a copy of a benchmark item, and which one."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document, with counts and a digest of the four basic kinds."""
    found = find_pii(read_table(spark, folder, "documents"))
    return _span_report(found, ["email", "ip", "card", "phone"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the words each document contributes to a mix with source weights 1, 2, 3, 1, ..."""
    return build_mixing_plan(read_table(spark, folder, "documents"), MIXTURE).drop(
        "key"
    )


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(docs, MinHashSettings(threshold=0.85)).drop("key")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its longest matching site ``rule``, else by ``keyword_rule``."""
    rules = create_rule_table(
        spark, [*SITE_RULES, *keyword_rules(BLOCKED_HOST_WORDS, priority=-1)]
    )
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    rule = col("rule")
    is_keyword = col("priority") < 0
    rule_columns = {
        "rule": when(~is_keyword, rule),
        "keyword_rule": when(is_keyword, rule),
    }
    return verdicts.withColumns(rule_columns).drop("priority")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageModel.fit(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _span_report(found: DataFrame, basic_kinds: Sequence[str]) -> DataFrame:
    counts = (
        size(spans.filter_spans_by_kind("spans", [kind]))
        .cast("bigint")
        .alias(f"n_{kind}")
        for kind in basic_kinds
    )
    digest = sha2(
        spans.format_spans(spans.filter_spans_by_kind("spans", basic_kinds)), 256
    )
    formatted = spans.format_spans("spans")
    return found.select(
        "doc_id", *counts, digest.alias("base_sha256"), formatted.alias("spans")
    )
