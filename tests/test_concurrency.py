"""Test concurrent execution of Spark actions."""

from __future__ import annotations

from threading import Barrier

import pytest

from creditforge.concurrency import map_concurrently, run_concurrently


def test_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def append_to_property(suffix: str) -> str:
        sc.setLocalProperty("team", sc.getLocalProperty("team") + suffix)
        barrier.wait()
        return sc.getLocalProperty("team")

    sc.setLocalProperty("team", "risk")
    assert map_concurrently(spark, append_to_property, ["-a", "-b"]) == [
        "risk-a",
        "risk-b",
    ]
    assert sc.getLocalProperty("team") == "risk"


def test_exception_propagates_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
