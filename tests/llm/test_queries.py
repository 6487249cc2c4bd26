"""Test the queries on sample, edge-case (including column name collisions) and empty corpora."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import partial
from hashlib import sha256
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditforge.llm import queries
from tests.llm import test_credentials, test_pii
from tests.llm.support import write_corpus
from tests.support import assert_same_rows, run_concurrently

# Maps each query to its input table. Every query returns one row per input row.
TABLES = {
    "text_near_duplicates": "documents",
    "embedding_near_duplicates": "embeddings",
    "document_languages": "documents",
    "benchmark_contamination": "documents",
    "source_mix": "documents",
    "document_quality": "documents",
    "document_token_counts": "documents",
    "document_secrets": "documents",
    "document_personal_data": "documents",
    "page_verdicts": "pages",
}


def run_all_queries(spark, folder: str) -> dict:
    def run_query(name: str) -> tuple[list, list]:
        result = getattr(queries, name)(spark, folder)
        return result.dtypes, result.collect()

    return run_concurrently({name: partial(run_query, name) for name in TABLES})


def read_documents(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def on_odd(spark, odd_corpus):
    return run_all_queries(spark, odd_corpus)


@pytest.fixture(scope="module")
def on_empty(spark, empty_corpus):
    return run_all_queries(spark, empty_corpus)


@pytest.mark.parametrize("name", TABLES)
def test_returns_one_row_per_edge_case_input_row(on_odd, odd_tables, name):
    _, rows = on_odd[name].result()
    assert Counter(row[0] for row in rows) == Counter(
        odd_tables[TABLES[name]][0].to_pylist()
    )


@pytest.mark.parametrize("name", TABLES)
def test_empty_corpus_returns_empty_result_with_same_schema(on_odd, on_empty, name):
    assert on_empty[name].result() == (on_odd[name].result()[0], [])


def test_documents_without_words_have_zero_quality(on_odd):
    _, rows = on_odd["document_quality"].result()
    assert {row[1:] for row in rows if row.doc_id in (300, 301, 302)} == {
        (None, None, 0.0, False)
    }


@pytest.mark.parametrize("name", ["text_near_duplicates", "page_verdicts"])
def test_query_matches_sql_definition(spark, sample_corpus, name):
    result = getattr(queries, name)(spark, sample_corpus)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_corpus}/{TABLES[name]}.parquet").create_view(
            TABLES[name]
        )
        expected = conn.sql(queries.sql_definition(name))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "basic_spans", "kinds"),
    [
        (
            queries.document_secrets,
            test_credentials.basic_spans,
            ("assign", "access", "hex"),
        ),
        (
            queries.document_personal_data,
            test_pii.basic_spans,
            tuple(test_pii.BASIC_KINDS),
        ),
    ],
)
def test_counts_and_digests_match_reference_spans(
    spark, sample_corpus, query, basic_spans, kinds
):
    expected = []
    for doc in read_documents(sample_corpus):
        spans = basic_spans(doc["text"])
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        digest = sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc["doc_id"], *(counts[kind] for kind in kinds), digest, serialized)
        )
    assert_same_rows(query(spark, sample_corpus).collect(), expected)


def test_flags_exactly_the_documents_containing_benchmark_passages(
    spark, sample_corpus
):
    def normalize(text: str) -> str:
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    benchmark = pq.read_table(f"{sample_corpus}/benchmark.parquet")
    passages = list(map(normalize, benchmark["text"].to_pylist()))
    texts = {
        doc["doc_id"]: normalize(doc["text"]) for doc in read_documents(sample_corpus)
    }
    expected = {
        id_
        for id_, text in texts.items()
        if any(passage in text for passage in passages)
    }
    flagged = (
        queries.benchmark_contamination(spark, sample_corpus)
        .where("contaminated")
        .collect()
    )
    assert {row.doc_id for row in flagged} == expected != set()


def test_predicts_held_out_languages_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    docs = read_documents(sample_corpus)
    labels = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    masked_docs = [
        doc | {"lang": "hidden"} if doc["doc_id"] in labels else doc for doc in docs
    ]
    folder = write_corpus(tmp_path, {"documents": pa.Table.from_pylist(masked_docs)})
    rows = queries.document_languages(spark, folder).collect()
    assert {row.doc_id for row in rows if row.held_out} == set(labels)
    assert {row.lang_pred for row in rows} == set(labels.values())
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.97
    )
