"""Tests for connected components against a DFS reference, and per-task bounds on skewed groups."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit

from creditforge.llm.linking import find_components, find_components_within_groups
from creditforge.operators.sizing import ROWS_PER_TASK_SETTING
from tests.llm.support import reference_component_ids
from tests.support import make_df, settings


@pytest.mark.parametrize(
    "rows_per_task", ["2000000", "100"], ids=["one-task", "distributed"]
)
def test_connected_components_match_reference(spark, rows_per_task):
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(400, 520)),
        (900, 901),
        (901, 900),
    ]
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        actual = find_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    assert sorted(actual) == sorted(
        reference_component_ids(set(sum(edges, ())), edges).items()
    )


def test_splitting_skewed_group_preserves_connectivity(spark):
    def make_adjacency_matcher(tile):
        positions = tile["place"].to_numpy()
        return lambda index, candidates: candidates[
            abs(positions[candidates] - positions[index]) <= 1
        ]

    rng = random.Random(2)
    members = [
        (int(n > 290), n, 1, rng.choice([0, rng.randrange(300)])) for n in range(300)
    ]
    members_df = make_df(spark, "group bigint, id bigint, load int, place int", members)
    actual = dict(
        find_components_within_groups(
            members_df, make_adjacency_matcher, block_load=20
        ).collect()
    )
    pairs = combinations(members, 2)
    edges = [(a[1], b[1]) for a, b in pairs if a[0] == b[0] and abs(a[3] - b[3]) <= 1]
    assert {n: actual.get(n, n) for n in range(300)} == reference_component_ids(
        range(300), edges
    )


def test_near_duplicates_use_linear_comparisons_and_bounded_tiles(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_counting_matcher(tile):
        if tile.num_rows > 200:
            raise ValueError("a tile is too large")

        def match_all(_index, candidates):
            n_comparisons.add(len(candidates))
            return candidates

        return match_all

    duplicates_df = spark.range(5_000).withColumns({"group": lit(1), "load": lit(1)})
    components_df = find_components_within_groups(
        duplicates_df, make_counting_matcher, block_load=100
    )
    assert components_df.groupBy("component").count().collect() == [(0, 5_000)]
    assert n_comparisons.value < 2 * 5_000
