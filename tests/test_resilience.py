"""Test that job results are unchanged when shuffle output and cached blocks are lost mid-run."""

from __future__ import annotations

import pytest

from creditforge.plans.jobs import warehouse_credit_risk_job
from creditforge.plans.portfolio import connected_account_groups
from creditforge.plans.yardsticks import roc_curve_points
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    losing_executors,
    settings,
)


@pytest.mark.parametrize(
    "job", [roc_curve_points, connected_account_groups, warehouse_credit_risk_job]
)
def test_executor_loss_does_not_change_results(spark, odd_bank, job):
    expected = job(spark, odd_bank).collect()
    with settings(spark, LARGE_DATA_SETTINGS), losing_executors(spark):
        assert_same_rows(job(spark, odd_bank).collect(), expected)
