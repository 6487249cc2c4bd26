"""Synthetic text generators, corpus builders and brute-force reference implementations."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "en": "th er ing and tion wh ou ed ly st sh ea".split(),
    "de": "sch ung keit ä ber ein ü tz ge lich pf ß".split(),
    "ru": "ст ов на ени ы ко ль пр щи я го то".split(),
}
# Column names the operators use internally. Input columns with these names must not break them.
CLASHING_NAMES = (
    "id key doc group size count spans quality kept component_id copies shared_id label site "
    "fingerprint token host path rule vector language draw score"
).split()


def generate_words(seed: int, n_words: int, language: str = "en") -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def prose(seed: int, n_words: int = 80, language: str = "en") -> str:
    """Generate synthetic text in nine-word sentences."""
    words = generate_words(seed, n_words, language)
    sentences = (words[start : start + 9] for start in range(0, n_words, 9))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def junk(seed: int) -> str:
    """Generate synthetic low-quality text that is symbol-heavy, all caps or repetitive."""
    words = generate_words(seed, 60)
    variants = (
        "### ".join(words),
        "!! ".join(words[:15] * 4).upper(),
        " ".join(words[:1] * 90),
    )
    return variants[seed % 3]


def replace_words(text: str, positions: Iterable[int], marker: str = "x") -> str:
    """Replace the word at each given position with a placeholder."""
    words = text.split()
    for position in positions:
        words[position] = f"new{marker}{position}"
    return " ".join(words)


def make_texts_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with the given number of partitions."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(n_partitions)


def write_corpus(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table as one Parquet file."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using depth-first search."""
    adjacency = {node: set() for node in nodes}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
