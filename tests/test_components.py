"""Test connected components against a reference implementation that merges sets edge by edge."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from creditforge.operators.components import connected_components
from tests.support import make_df


def make_mixed_graph_edges() -> list[tuple[int, int]]:
    """Build a chain, a star, a cycle and random edges, with self-loops, duplicates and extreme IDs."""
    rng = random.Random(1)
    chain = list(pairwise(range(300)))
    star = [(1_000, leaf) for leaf in range(1_001, 1_300)]
    cycle = list(pairwise([-(2**63), -1, 2**63 - 1, -(2**63)]))
    random_edges = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    return [*chain, *star, *cycle, *random_edges, *star[:9], (5, 5), (9_999, 9_999)]


def reference_components(edges: list[tuple[int, int]]) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = frozenset(
                {
                    src,
                    dst,
                    *component_by_node.get(src, ()),
                    *component_by_node.get(dst, ()),
                }
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize(
    "links", [[], [(1, 2)], make_mixed_graph_edges()], ids=["none", "one", "tangled"]
)
def test_connected_components_match_reference(spark, links):
    edges_df = make_df(
        spark, "one bigint, other bigint", [*links, (1, None), (None, None)]
    )
    labels = connected_components(edges_df).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(dict(labels))
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        links
    )
