"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from functools import partial

import pytest

from creditforge.catalogue import QUERIES, sql_definitions
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    settings,
    run_concurrently,
)

DEFINITIONS = sql_definitions()
SCENARIOS = {
    "ordinary": ("small_bank", {}),
    "odd": ("odd_bank", {}),
    "skewed-without-ansi": (
        "odd_bank",
        {**LARGE_DATA_SETTINGS, "spark.sql.ansi.enabled": "false"},
    ),
    "empty": ("empty_bank", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Compare each selected query with its SQL in one scenario and return the futures by name."""
    bank_fixture, conf_overrides = SCENARIOS[request.param]
    bank_path = request.getfixturevalue(bank_fixture)
    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, bank_path), bank_path, DEFINITIONS[name]
        )

    with settings(spark, conf_overrides):
        return run_concurrently(
            {name: partial(compare, name) for name in selected_queries}
        )


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
