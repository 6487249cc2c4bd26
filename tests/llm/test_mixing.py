"""Tests for per-source sampling, with targets checked against iterative budget redistribution."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from creditforge.llm.mixing import (
    Mixture,
    cycling_weights,
    mix_sources,
    build_mixing_plan,
    named_weights,
)
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, make_df, settings

DDL = "doc_id bigint, text string, source string"
# Sources are listed in code point order, nulls last.
N_DOCUMENTS = {
    "": 40,
    "Z": 3,
    "a": 900,
    "b": 150,
    "empty": 0,
    "ﬁ": 110,
    "😀": 300,
    None: 200,
}
MIXTURE = Mixture(cycling_weights([1, 2, 3]))


def reference_source_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        rate = (budget - sum(capped_targets.values())) / sum(uncapped_weights.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped_weights
            if rate * uncapped_weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | {
                source: rate * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, count in N_DOCUMENTS.items() for _ in range(count)]
    rows = [("w\xa0w\t" * rng.randrange(1, 40), source) for source in sources]
    rows += [(None, "empty"), (" \r\n", "a"), ("w " * 20_000, "a")]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def plan(spark, docs) -> list:
    return sorted(build_mixing_plan(make_df(spark, DDL, docs), MIXTURE).collect())


def test_each_source_is_within_half_a_document_of_target(docs, plan):
    rows_by_source = defaultdict(list)
    for (_, text, source), row in zip(docs, plan, strict=True):
        assert row.size == len((text or "").encode().split())
        rows_by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {source: 1 + i % 3 for i, source in enumerate(N_DOCUMENTS)}
    targets = reference_source_targets(sizes, weights, sum(sizes.values()))
    assert (
        2 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )

    for source, rows in rows_by_source.items():
        assert_same_rows(
            {row[2:4] for row in rows}, [(sizes[source], float(targets[source]))]
        )
        error = sum(row.taken for row in rows) - targets[source]
        assert abs(error) <= max(row.size for row in rows) / 2
        epochs = targets[source] // max(sizes[source], 1)
        assert all(row.copies - epochs in (0, 1) for row in rows if row.size)
        assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)


def test_plan_is_independent_of_row_order_and_partitioning(spark, docs, plan):
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = build_mixing_plan(
            make_df(spark, DDL, docs[::-1]).repartition(5), MIXTURE
        ).collect()
    assert sorted(actual) == plan


def test_sampling_is_proportional_to_quality(spark):
    rows = [(n, "w", "a") for n in range(20_000)] + [(-1, "w", "unlisted")]
    mixture = Mixture(named_weights({"a": 1}), budget_share=0.05)
    quality = when(col("doc_id") % 2 == 0, 3).otherwise(1)
    sampled = (
        build_mixing_plan(make_df(spark, DDL, rows), mixture, quality)
        .where("taken > 0")
        .collect()
    )
    assert len(sampled) == 1_000 and min(row.doc_id for row in sampled) >= 0
    assert fmean(row.doc_id % 2 == 0 for row in sampled) == pytest.approx(
        0.75, abs=0.04
    )


def test_excess_budget_repeats_each_distinct_row_for_max_epochs(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", None), (2, "", "x")]
    mixed_df = mix_sources(
        make_df(spark, DDL, rows), Mixture(MIXTURE.weights, 10, max_epochs=2)
    )
    expected = [(*row, epoch) for row in rows[1:3] for epoch in (0, 1)]
    assert Counter(map(tuple, mixed_df.collect())) == Counter(expected)


def test_tied_duplicate_rows_are_sampled_individually(spark):
    plan_df = build_mixing_plan(
        make_df(spark, DDL, [(1, "a", "x")] * 10), Mixture(MIXTURE.weights, 0.3)
    )
    assert sorted(row.taken for row in plan_df.collect()) == [0] * 7 + [1] * 3
