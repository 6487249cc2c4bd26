"""Test that physical plans keep the properties needed to scale to a large transaction table."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from creditforge.operators.encoding import one_hot_rows
from creditforge.operators.sizing import (
    DEFAULT_ROWS_PER_TASK,
    ROWS_PER_TASK_SETTING,
    fits_one_task,
)
from creditforge.plans import balances, borrowers, cleaning, features, portfolio
from creditforge.sources import layouts
from creditforge.sources.tables import StoredTable
from tests.support import (
    LARGE_DATA_SETTINGS,
    NO_BROADCASTS,
    assert_same_rows,
    get_executed_plan_nodes,
    make_df,
    get_partition_sizes,
    get_physical_plan,
    settings,
    write_bank,
)

FORBIDDEN_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)


def get_ledger_scan_columns(plan: str) -> list[list[str]]:
    """Return the columns read by each scan of the transaction table."""
    scans = re.findall(r"FileScan parquet \[([^]]*txn_[^]]*)]", plan)
    return [re.findall(r"(\w+)#", columns) for columns in scans]


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle, excluding reused exchanges."""
    shuffles = re.findall(r"(?<!\], )Exchange hashpartitioning\(([^)]*)\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


@pytest.mark.parametrize("query", cleaning.CLEAN_TABLES)
def test_cleaning_is_single_codegen_projection(spark, small_bank, query):
    plan = get_physical_plan(query(spark, small_bank))
    assert plan.splitlines()[1].startswith("*(1) Project")
    assert "Exchange" not in plan


def test_ledger_is_scanned_once_without_shuffle_for_few_loans(spark, small_bank):
    plan = get_physical_plan(balances.balance_lookback_six_horizons(spark, small_bank))
    assert get_ledger_scan_columns(plan) == [["ac_id", "txn_dt", "txn_bal"]]
    assert get_shuffle_keys(plan) == [["account_id", "_anchor"]] * 3


def test_ledger_is_not_shuffled_for_account_with_many_loans(spark, odd_bank):
    with settings(spark, NO_BROADCASTS):
        plan = get_physical_plan(balances.balance_lookback_counts(spark, odd_bank))
    assert "_block" in plan
    assert not any("_block" in keys for keys in get_shuffle_keys(plan))


@pytest.mark.parametrize("rows_per_task", ["100", "400"])
def test_ledger_is_scanned_once_and_prefiltered_for_many_loans(
    spark, small_bank, rows_per_task
):
    with settings(spark, {**LARGE_DATA_SETTINGS, ROWS_PER_TASK_SETTING: rows_per_task}):
        plan = get_physical_plan(features.dummy_feature_matrix(spark, small_bank))
    assert get_ledger_scan_columns(plan) == [["ac_id", "txn_dt", "txn_bal"]]
    # Only the hot-key salting lookup and the Bloom filter bits should be broadcast.
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n(.*)", plan)
    assert [
        line for line in broadcast_inputs if not re.search("LocalTableScan|_bits", line)
    ] == []
    plan_above_scan = plan[: re.search(r"FileScan parquet \[[^]]*txn_", plan).start()]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_above_scan.rpartition("Exchange hash")[2]
    )


def test_small_subset_of_large_loan_table_is_broadcast(spark, small_bank):
    with settings(spark, {**LARGE_DATA_SETTINGS, ROWS_PER_TASK_SETTING: "100"}):
        unrated = borrowers.read_loans(spark, small_bank).where("status IS NULL")
        assert not fits_one_task(unrated)
        history = balances.build_balance_history(
            cleaning.clean_transactions(spark, small_bank)
        )
        plan = get_physical_plan(history.append_to(unrated, "date_loan"))
    assert len(get_ledger_scan_columns(plan)) == 1
    assert get_shuffle_keys(plan) == [["account_id", "_anchor"]] * 3


def month_ends(spark, source):
    history = balances.build_balance_history(cleaning.clean_transactions(spark, source))
    return history.at_month_ends(until_last=col("n") > 0)


@pytest.mark.parametrize(
    "rows_per_task", ["2000000", "1000"], ids=["no-hot-key", "hot-key"]
)
@pytest.mark.parametrize("query", [balances.rolling_balance_stats, month_ends])
def test_per_account_statistics_scan_ledger_once(
    spark, small_bank, query, rows_per_task
):
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        plan = "\n".join(get_executed_plan_nodes(query(spark, small_bank)))
    assert get_ledger_scan_columns(plan) == [["ac_id", "txn_dt", "txn_bal"]]
    shuffles = Counter(map(" ".join, get_shuffle_keys(plan)))
    if rows_per_task == "1000":
        # The shuffles after the salted one move only the daily totals of the hot account.
        assert shuffles.pop("account_id _salt") == 1
        assert set(shuffles) == {"account_id date", "account_id"}
    else:
        assert shuffles == {"account_id": 1}


@pytest.mark.parametrize(("rows_per_task", "n_rereads"), [("2000000", 0), ("1000", 1)])
def test_snapshots_reuse_exchange_only_for_hot_accounts(
    spark, small_bank, rows_per_task, n_rereads
):
    with (
        settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}),
        patch.object(StoredTable, "replace_partitions") as mock_replace,
    ):
        balances.month_end_balance_features(spark, small_bank)
        plan = "\n".join(get_executed_plan_nodes(mock_replace.call_args.args[0]))
    assert get_ledger_scan_columns(plan) == [["ac_id", "txn_dt", "txn_bal"]]
    assert (
        plan.count("ReusedExchange [account_id") == n_rereads and "Subquery" not in plan
    )


@pytest.fixture(scope="module")
def crowded_bank(tmp_path_factory) -> str:
    """One account with 3,000 loans, 3,000 transactions and 3,000 dispositions of distinct types."""
    ids = range(3_000)
    tables = {
        layouts.LOAN: [(n, 1, 970301, 1_200, 12, 100, "A") for n in ids],
        layouts.DISPOSITION: [(n, n, 1, f"type {n}") for n in ids],
        layouts.TRANSACTION: [(n, 1, 970220, *[None] * 7) for n in ids],
    }
    return write_bank(tmp_path_factory.mktemp("crowded-bank"), tables)


def indicators_of_rights(spark, source):
    return one_hot_rows(
        cleaning.clean_dispositions(spark, source), ["type"], ["disp_id"]
    )


@pytest.mark.parametrize(
    "broadcasts", [{}, NO_BROADCASTS], ids=["broadcasts", "no-broadcasts"]
)
@pytest.mark.parametrize(
    "query",
    [
        borrowers.loan_clients,
        borrowers.client_overview,
        balances.loan_window_transactions,
        indicators_of_rights,
    ],
)
def test_skewed_join_output_is_spread_across_partitions(
    spark, crowded_bank, query, broadcasts
):
    with settings(spark, {**broadcasts, "spark.sql.shuffle.partitions": "32"}):
        sizes = get_partition_sizes(query(spark, crowded_bank))
    assert sum(sizes) == 3_000**2
    assert max(sizes) <= DEFAULT_ROWS_PER_TASK


def test_loan_window_date_filter_is_pushed_down_to_parquet(spark, small_bank):
    loans = make_df(
        spark, "date_loan date", [[date(1998, 12, 1)], [date(1998, 12, 3)], [None]]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            balances.read_transactions_for_loan_windows(loans, small_bank)
        )
    assert "GreaterThanOrEqual(txn_dt,980604), LessThanOrEqual(txn_dt,981203)" in plan


def test_large_customer_tables_are_prefiltered_by_semi_join_for_few_loans(
    spark, odd_bank
):
    loans = make_df(
        spark, "loan_id int, account_id int", enumerate([*range(-3, 44), 7, None])
    )
    expected = borrowers.build_borrower_rows(loans, odd_bank)
    with settings(spark, {ROWS_PER_TASK_SETTING: "60"}):
        actual = borrowers.build_borrower_rows(loans, odd_bank)
    semi_join_keys = re.findall(
        r"BroadcastHashJoin \[(\w+)#.*LeftSemi", get_physical_plan(actual)
    )
    assert semi_join_keys == ["ac_id", "clnt_identn_nbr", "card_dspl_id"]
    assert_same_rows(actual.select(expected.columns).collect(), expected.collect())


@pytest.mark.parametrize(
    "query",
    [
        borrowers.client_overview,
        balances.loan_window_transactions,
        balances.card_issue_lookback,
        features.dummy_feature_matrix,
        portfolio.bad_rate_by_segment,
        portfolio.top_overdrawn_loans,
    ],
)
def test_large_input_plans_avoid_cross_joins_udfs_and_single_partitions(
    spark, odd_bank, query
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_physical_plan(query(spark, odd_bank))
    assert [pattern for pattern in FORBIDDEN_PLAN_PATTERNS if pattern in plan] == []
