"""Test that word and n-gram hashes map one-to-one to the results of Python's own splitting."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from creditforge.llm.batches import slice_by_size, map_groups
from creditforge.llm.words import (
    RaggedArray,
    ngram_hashes,
    skip_gram_hashes,
    word_hashes,
)
from tests.support import settings

TEXT_FRAGMENTS = ["a", "b", "abcdefg", "abcdefgh", "é", "\0", "\xa0", "😀"]
TEXT_FRAGMENTS += [" ", " ", " ", "\n", "\x0b", "\x1c"]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    samples = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3_000)
    ]
    return ["skipped", "", *samples, "x" * 100_000, "x" * 99_999 + "y", ""]


def assert_one_to_one(actual: RaggedArray, expected: list[list]) -> None:
    assert actual.sizes.tolist() == list(map(len, expected))
    pairs = set(
        zip(actual.values.tolist(), (x for row in expected for x in row), strict=True)
    )
    assert len(pairs) == len(dict(pairs)) == len({x for _, x in pairs})


@pytest.mark.parametrize(("n", "keep_short"), [(1, False), (3, False), (5, True)])
def test_ngrams_map_one_to_one_to_hashes(texts, n, keep_short):
    docs = [text.encode().split() for text in texts[1:]]
    expected = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)] for words in docs
    ]
    if keep_short:
        expected = [
            ngrams or [tuple(words)] * bool(words)
            for ngrams, words in zip(expected, docs)
        ]
    actual = ngram_hashes(
        word_hashes(RaggedArray.of_bytes(pa.array(texts)[1:])), n, keep_short
    )
    assert_one_to_one(actual, expected)
    assert actual.distinct().sizes.tolist() == [len(set(ngrams)) for ngrams in expected]


@pytest.mark.parametrize("batch", [[], [""], ["", " "]])
def test_handles_batch_without_words(batch):
    actual = ngram_hashes(
        word_hashes(RaggedArray.of_bytes(pa.array(batch, pa.string()))), 5, True
    )
    assert actual.distinct().sizes.tolist() == [0] * len(batch)


def test_slices_are_balanced_by_bytes_and_cover_all_rows():
    sizes = [400, 400, 5_000, 10, 10, 900, 0]
    assert [sizes[row_slice] for row_slice in slice_by_size(sizes, 1_000)] == [
        [400, 400],
        [5_000],
        [10, 10],
        [900],
        [0],
    ]


def test_group_spanning_batches_is_complete_and_sorted(spark):
    def collect_ids(groups):
        for group in groups:
            yield [[group["id"].to_pylist()]]

    df = spark.range(50).withColumn("group", col("id") % 4)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = map_groups(
            df, ["group"], ["id"], collect_ids, "ids array<bigint>"
        ).collect()
    assert sorted(row.ids for row in actual) == [
        list(range(start, 50, 4)) for start in range(4)
    ]


@pytest.mark.parametrize("n", [1, 2, 3])
def test_skip_grams_map_one_to_one_to_hashes(texts, n):
    def build_skip_grams(words: list[bytes]) -> list[tuple | None]:
        windows = (words[start : start + n + 1] for start in range(len(words)))
        grams = (
            window[:gap] + window[gap + 1 :]
            for window in windows
            for gap in range(n, 0, -1)
        )
        return [tuple(gram) if len(gram) == n else None for gram in grams]

    expected = [build_skip_grams(text.encode().split()) for text in texts]
    actual = skip_gram_hashes(word_hashes(RaggedArray.of_bytes(pa.array(texts))), n)
    assert_one_to_one(actual, expected)
    assert (actual.values == 0).tolist() == [
        gram is None for grams in expected for gram in grams
    ]
