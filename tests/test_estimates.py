"""Test that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from creditforge.catalogue import sql_definitions
from creditforge.plans.activity import (
    QUANTILE_PERCENTS,
    approx_balance_quantiles,
    approx_distinct_accounts,
)
from creditforge.plans.yardsticks import roc_auc_approx
from creditforge.sources import layouts
from tests.support import append_parquet_file, run_sql, write_bank

DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def crowded_bank(tmp_path_factory) -> str:
    """A bank with accounts and partners beyond sketch capacity and per-file balance distributions."""
    rng = random.Random(1)
    bank = write_bank(tmp_path_factory.mktemp("crowded-bank"), {})
    for part in range(8):
        rows = [
            (
                n,
                n // 2,
                rng.choice((971231, 980101)),
                None,
                None,
                1.0,
                balance,
                None,
                "AB",
                f"{n}",
            )
            for n in range(part * 20_000, (part + 1) * 20_000)
            for balance in [f"{rng.gauss(part * 1_000, 2_000):.2f}"]
        ]
        append_parquet_file(bank, layouts.TRANSACTION, rows)
    return bank


@pytest.fixture(params=["small_bank", "odd_bank", "crowded_bank", "empty_bank"])
def bank(request) -> str:
    return request.getfixturevalue(request.param)


def read_dated_transactions(bank: str, columns: str) -> list[tuple]:
    transactions_sql = DEFINITIONS["clean_transactions"]
    return run_sql(
        bank, f"SELECT date, {columns} FROM ({transactions_sql}) WHERE date IS NOT NULL"
    )[1]


def test_approx_distinct_counts_are_within_five_percent(spark, bank):
    rows_by_period = defaultdict(list, all=[])
    for day, *row in read_dated_transactions(bank, "account_id, bank, account"):
        rows_by_period[f"{day:%Y-%m}"].append(row)
        rows_by_period["all"].append(row)
    estimates = approx_distinct_accounts(spark, bank).collect()
    assert sorted(row.period for row in estimates) == sorted(rows_by_period)
    for period, n_rows, n_accounts, n_partners in estimates:
        accounts = {account for account, *_ in rows_by_period[period]} - {None}
        partners = {
            tuple(partner)
            for _, *partner in rows_by_period[period]
            if None not in partner
        }
        assert n_rows == len(rows_by_period[period])
        assert (n_accounts, n_partners) == pytest.approx(
            (len(accounts), len(partners)), rel=0.05
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, bank):
    balances_by_year = defaultdict(list)
    for day, balance in read_dated_transactions(bank, "balance"):
        if balance is not None:
            balances_by_year[day.year].append(balance)
    estimates = sorted(approx_balance_quantiles(spark, bank).collect())
    assert [row[:2] for row in estimates] == [
        (year, percent)
        for year in sorted(balances_by_year)
        for percent in QUANTILE_PERCENTS
    ]
    for year, percent, n_balances, balance in estimates:
        balances = sorted(balances_by_year[year])
        quantile = percent / 100
        assert n_balances == len(balances) and balance in balances
        assert bisect_left(balances, balance) <= (quantile + 0.001) * n_balances + 1
        assert bisect_right(balances, balance) >= (quantile - 0.001) * n_balances - 1


def test_approx_roc_auc_is_close_to_exact(spark, bank):
    _, [exact] = run_sql(bank, DEFINITIONS["roc_auc_exact"])
    assert tuple(roc_auc_approx(spark, bank).first()) == pytest.approx(exact, abs=0.004)
