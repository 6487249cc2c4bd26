"""Shared corpus fixtures for end-to-end query tests. All content is synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CLASHING_NAMES,
    DOCUMENTS_DDL,
    replace_words,
    junk,
    prose,
    write_corpus,
)
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, pa.Table]:
    """Build the edge-case corpus tables.

    Documents 0-59 are clean and 100-119 are low quality. Injected duplicates, contamination and
    secrets start at 200, and edge-case rows start at 300.
    """
    benchmark_item = prose(999, 30)
    texts = [(doc_id, prose(doc_id)) for doc_id in range(60)]
    texts += [(doc_id, junk(doc_id)) for doc_id in range(100, 120)]
    texts += [
        (200, prose(1)),
        (201, replace_words(prose(2), [79])),
        (202, f"{prose(202)} {benchmark_item}"),
    ]
    texts += [(203, f'{prose(203)} token = "{"0123abcd" * 5}"')]
    texts += [(300, None), (301, ""), (302, " \n\t"), (303, prose(303, 120_000))]
    texts += [(304, prose(304))] * 2 + [
        (305, prose(305)),
        (305, prose(306)),
        (None, prose(307)),
    ]
    documents = [
        (
            doc_id,
            text,
            *(
                (None,) * 3
                if doc_id in (7, 300)
                else ("en", f"s{len(text) % 3}", len(text))
            ),
        )
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in (*range(30), *range(100, 112))]
    labels += [(None, 1), (31, None), (0, 1), (7_000, 0)]

    vectors = np.random.default_rng(0).normal(size=(6, 8)).tolist()
    embeddings = {
        "vec_id": pa.array([0, 1, 2, 2, None, 3, 4, 5, 6]),
        "embedding": pa.array(
            [*vectors[:3], *vectors[2:], None, []], pa.list_(pa.float32())
        ),
        "label": pa.array([1, 1, 1, 1, 1, None, 2, 2, 2], pa.int32()),
    }
    urls = [(1, "http://a.org/"), (1, "http://a.org/"), (None, "x"), (2, None), (3, "")]
    urls.append((4, f"http://{'a.' * 50_000}com/de/{'b/' * 50_000}"))
    tables = {
        "documents": make_arrow_table(DOCUMENTS_DDL, documents),
        "labels": make_arrow_table("doc_id bigint, quality int", labels),
        "benchmark": make_arrow_table(
            "item_id bigint, text string", [(1, benchmark_item), (2, None), (None, "")]
        ),
        "embeddings": pa.table(embeddings),
        "pages": make_arrow_table("page_id bigint, url string", urls),
    }
    return {name: _with_clashing_columns(table) for name, table in tables.items()}


@pytest.fixture(scope="session")
def odd_corpus(odd_tables, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), odd_tables)


@pytest.fixture(scope="session")
def empty_corpus(odd_tables, tmp_path_factory) -> str:
    tables = {name: table[:0] for name, table in odd_tables.items()}
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), tables)


@pytest.fixture(scope="session")
def sample_corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


def _with_clashing_columns(table: pa.Table) -> pa.Table:
    for name in CLASHING_NAMES:
        if name not in table.column_names:
            table = table.append_column(name, pa.array([name] * table.num_rows))
    return table
