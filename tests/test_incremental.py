"""Test that loads, merges and snapshots are idempotent, order-independent and resumable.

All feed lines, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from creditforge.catalogue import QUERIES, sql_definitions
from creditforge.operators.sizing import ROWS_PER_TASK_SETTING
from creditforge.plans import merges
from creditforge.plans.balances import month_end_balance_features
from creditforge.plans.features import warehouse_feature_table
from creditforge.plans.feeds import ingest_loan_csv, salvage_csv_records
from creditforge.plans.merges import refresh_balance_lookback
from creditforge.sources import layouts
from creditforge.sources.bank import ParquetBank
from creditforge.sources.tables import StoredTable
from creditforge.sources.versions import VersionedFolder
from tests.odd_bank import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    append_parquet_file,
    make_df,
    run_sql,
    settings,
    stopping,
    write_bank,
)

DEFINITIONS = sql_definitions()


def make_transaction(
    trans_id: int, account_id: int, packed_date: int, balance: str
) -> tuple:
    return (
        trans_id,
        account_id,
        packed_date,
        "PRIJEM",
        "VKLAD",
        1.0,
        balance,
        None,
        None,
        None,
    )


def run_file_by_file(
    spark, job_name: str, feed: layouts.Layout, base_dir: Path
) -> DataFrame:
    """Run a job once per file of the edge-case feed, out of order and with one file replayed."""
    tables = generate_edge_case_tables()
    for run_index, file_index in enumerate((2, 0, 1, 2)):
        lines = [line for line in tables[feed] if line[1] == f"file {file_index}.csv"]
        bank = write_bank(base_dir / f"bank-{run_index}", {**tables, feed: lines})
        result_df = QUERIES[job_name](spark, bank, f"{base_dir}/stored")
    return result_df


def test_malformed_lines_are_quarantined_with_first_error(spark, tmp_path):
    errors = {
        "1,2,930705,96396,12,8033": "does not split into 7 fields",
        '1,2,930705,96396,12,8033,"A"x': "does not split into 7 fields",
        " ": "does not split into 7 fields",
        ",2,930705,?,12,8033,A": "invalid loan_id",
        "1,2,930229,96396,12,8033,A": "invalid date",
        "1,2,930705,96396,12,80.5,A": "invalid payments",
    }
    raw_lines = [
        layouts.LOAN.header,
        '"1",2,930705,,"",8033,"A, or ""B"""',
        "",
        *errors,
    ]
    lines = [
        (line_number, "july.csv", text) for line_number, text in enumerate(raw_lines)
    ]
    bank = write_bank(tmp_path / "bank", {layouts.LOAN_LINES: lines})
    for _ in range(2):
        valid_df = ingest_loan_csv(spark, bank, f"{tmp_path}/load")
    assert valid_df.collect() == [
        (1, 1, 2, date(1993, 7, 5), None, None, 8033.0, "A, or B")
    ]
    quarantine_df = StoredTable(spark, f"{tmp_path}/load/quarantine").read()
    assert_same_rows(
        quarantine_df.collect(), [(*line, errors[line[2]]) for line in lines[3:]]
    )


def test_salvage_separates_empty_values_invalid_values_and_malformed_lines(
    spark, tmp_path
):
    raw_lines = [
        layouts.LOAN.header,
        '1,2,93x705,,12,8033.00,"A"',
        '2,2,,"1 ""k""",12,5,',
        "",
        "3,2",
    ]
    lines = [
        (line_number, "july.csv", text) for line_number, text in enumerate(raw_lines)
    ]
    bank = write_bank(tmp_path / "bank", {layouts.LOAN_LINES: lines})
    records_df = salvage_csv_records(spark, bank, f"{tmp_path}/load").select(
        "payments", "misfits"
    )
    assert_same_rows(
        records_df.collect(), [(8033.0, ["date=93x705"]), (5.0, ['amount=1 "k"'])]
    )

    def read_table(name: str) -> list:
        return StoredTable(spark, f"{tmp_path}/load/loan_csv/{name}").read().collect()

    issue_counts = {
        name: tuple(counts) for name, _, *counts in read_table("columns") if any(counts)
    }
    assert issue_counts == {"date": (1, 1), "amount": (1, 1), "status": (1, 0)}
    assert read_table("quarantine") == lines[-1:]
    assert {row.texts.payments for row in read_table("records")} == {"8033.00", "5"}


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("merge_transaction_feed", layouts.TRANSACTION_LINES),
        ("merge_loan_feed", layouts.LOAN_LINES),
    ],
)
def test_incremental_merge_matches_full_merge(spark, odd_bank, tmp_path, name, feed):
    assert_matches_sql(
        run_file_by_file(spark, name, feed, tmp_path), odd_bank, DEFINITIONS[name]
    )


def test_incremental_refresh_matches_full_refresh(spark, odd_bank, tmp_path):
    job_name = "refresh_balance_lookback"
    incremental_df = run_file_by_file(
        spark, job_name, layouts.TRANSACTION_LINES, tmp_path
    )
    assert_matches_sql(incremental_df, odd_bank, DEFINITIONS[job_name])


@pytest.mark.parametrize("job", merges.QUERIES)
def test_replayed_feed_publishes_no_new_version(spark, odd_bank, tmp_path, job):
    job(spark, odd_bank, str(tmp_path))
    with patch.object(
        VersionedFolder, "publish", side_effect=AssertionError("published again")
    ):
        job(spark, odd_bank, str(tmp_path))


@pytest.mark.parametrize("job", merges.QUERIES)
def test_merge_avoids_redundant_key_lookup(spark, odd_bank, job):
    with patch(
        "creditforge.sources.tables.with_ids_of", side_effect=AssertionError("searched")
    ):
        merged_df = job(spark, odd_bank)
    assert_matches_sql(merged_df, odd_bank, DEFINITIONS[job.__name__])


@pytest.fixture(scope="module")
def corrected_bank(tmp_path_factory) -> str:
    """4,000 transactions plus duplicates in four files, and a feed that updates rows in each file."""
    lines = [
        (n, "late.csv", f"{n};{n % 7};970221;;;;-{n};;;") for n in range(0, 4_100, 25)
    ]
    loans = [(loan_id, loan_id, 970301, 1_200, 12, 100, "A") for loan_id in range(12)]
    tables = {layouts.TRANSACTION_LINES: lines, layouts.LOAN: loans}
    bank = write_bank(tmp_path_factory.mktemp("corrected-bank"), tables)
    transactions = [
        make_transaction(n, n % 10, 970220, str(n))
        for n in (*range(4_000), *range(1, 60))
    ]
    for part in range(4):
        append_parquet_file(bank, layouts.TRANSACTION, transactions[part::4])
    return bank


def count_rows_written(table_dir: Path) -> int:
    """Count the rows in all files of a stored table, including earlier versions."""
    return sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


@pytest.mark.parametrize("rows_per_task", ["400", "100"], ids=["broadcast", "filtered"])
def test_initial_merge_limits_write_amplification(
    spark, corrected_bank, tmp_path, rows_per_task
):
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        merged_df = merges.merge_transaction_feed(spark, corrected_bank, str(tmp_path))
    assert_matches_sql(merged_df, corrected_bank, DEFINITIONS["merge_transaction_feed"])
    assert count_rows_written(tmp_path) < 4_500


def test_initial_refresh_limits_write_amplification(spark, corrected_bank, tmp_path):
    with settings(spark, {ROWS_PER_TASK_SETTING: "400"}):
        stats_df = refresh_balance_lookback(spark, corrected_bank, str(tmp_path))
    assert_matches_sql(
        stats_df, corrected_bank, DEFINITIONS["refresh_balance_lookback"]
    )
    assert count_rows_written(tmp_path / "balances") < 4_500


def test_initial_table_version_is_complete_before_feed_is_merged(
    spark, corrected_bank, tmp_path
):
    target = f"{tmp_path}/ledger"
    with settings(spark, {ROWS_PER_TASK_SETTING: "400"}):
        with stopping("ledger", published=True):
            merges.merge_transaction_feed(spark, corrected_bank, target)
        initial_df = (
            StoredTable(spark, target).read().select("trans_id", "balance", "outcome")
        )
        merged_df = merges.merge_transaction_feed(spark, corrected_bank, target)
    assert_same_rows(
        initial_df.collect(), [(n, float(n), merges.KEPT) for n in range(4_000)]
    )
    assert_matches_sql(merged_df, corrected_bank, DEFINITIONS["merge_transaction_feed"])


@pytest.mark.parametrize("rows_per_task", ["2000000", "100", "20", "1"])
def test_deduplicate_drops_only_exact_duplicates_regardless_of_feed(
    spark, rows_per_task
):
    distinct_rows = [
        *((n, 1.0) for n in range(300)),
        (5, 2.0),
        (6, None),
        (None, 1.0),
        (None, None),
    ]
    df = make_df(spark, "id bigint, x double", distinct_rows + distinct_rows[:40])
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        for feed_ids in ([], [5, 7, 200, 900, None]):
            deduplicated_df = merges.deduplicate_rows(
                df, "id", make_df(spark, "id bigint", zip(feed_ids))
            )
            assert_same_rows(deduplicated_df.collect(), distinct_rows)


def test_downstream_jobs_read_changes_merged_into_published_tables(
    spark, odd_bank, tmp_path
):
    QUERIES["publish_clean_tables"](spark, odd_bank, str(tmp_path))
    bank = ParquetBank(spark, odd_bank, clean_folder=str(tmp_path))
    for job_name in ("dummy_feature_matrix", "month_end_balance_features"):
        assert_matches_sql(
            QUERIES[job_name](spark, bank), odd_bank, DEFINITIONS[job_name]
        )

    QUERIES["merge_transaction_feed"](spark, bank, f"{tmp_path}/clean_transactions")
    actual_stats = QUERIES["balance_lookback_six_horizons"](spark, bank).collect()
    _, expected_stats = run_sql(odd_bank, DEFINITIONS["refresh_balance_lookback"])
    assert_same_rows(actual_stats, [row[:-1] for row in expected_stats])

    QUERIES["merge_loan_feed"](spark, bank, f"{tmp_path}/clean_loans")
    _, expected_loans = run_sql(odd_bank, DEFINITIONS["merge_loan_feed"])
    assert_same_rows(
        QUERIES["clean_loans"](spark, bank).collect(),
        [row[:7] for row in expected_loans],
    )
    with pytest.raises(ValueError, match="another table"):
        QUERIES["merge_loan_feed"](spark, bank, f"{tmp_path}/clean_cards")


def test_merge_resumes_after_interruption(spark, odd_bank, tmp_path):
    merge = QUERIES["merge_loan_feed"]
    for published in (False, True, False, True):
        with stopping("loans", published):
            merge(spark, odd_bank, f"{tmp_path}/loans")
    merged_df = merge(spark, odd_bank, f"{tmp_path}/loans")
    assert_matches_sql(merged_df, odd_bank, DEFINITIONS["merge_loan_feed"])


@pytest.fixture
def three_loans(tmp_path) -> str:
    """Loans on accounts 1 to 3. Account 1 was overdrawn and account 2 has no transactions."""
    loans = [(loan_id, loan_id, 970301, 1_200, 12, 100, "A") for loan_id in (1, 2, 3)]
    transactions = [
        make_transaction(1, 1, 970220, "-5"),
        make_transaction(2, 1, 970221, "7"),
        make_transaction(3, 3, 970301, "9"),
    ]
    return write_bank(
        tmp_path / "bank", {layouts.LOAN: loans, layouts.TRANSACTION: transactions * 2}
    )


@pytest.fixture
def refresh(spark, three_loans, tmp_path):
    def refresh_min_balances() -> list[tuple]:
        stats_df = refresh_balance_lookback(spark, three_loans, f"{tmp_path}/state")
        return sorted(stats_df.select("loan_id", "min1", "affected").collect())

    return refresh_min_balances


def test_correction_retracts_minimum_despite_interruption(three_loans, refresh):
    append_parquet_file(
        three_loans, layouts.TRANSACTION_LINES, [(1, "late.csv", "1;2;970220;;;;-6;;;")]
    )
    with stopping("touched_days", published=True):
        refresh()
    with stopping("balances", published=True):
        refresh()
    assert refresh() == [(1, 7.0, True), (2, -6.0, True), (3, 9.0, False)]


def test_correction_superseded_after_interruption_is_fully_reverted(
    three_loans, refresh
):
    assert refresh() == [(1, -5.0, False), (2, None, False), (3, 9.0, False)]
    append_parquet_file(
        three_loans, layouts.TRANSACTION_LINES, [(1, "late.csv", "1;2;970220;;;;-6;;;")]
    )
    with stopping("statistics", published=True):
        refresh()
    append_parquet_file(
        three_loans,
        layouts.TRANSACTION_LINES,
        [(2, "later.csv", "1;1;970220;;;;-4;;;")],
    )
    assert refresh() == [(1, -4.0, True), (2, None, False), (3, 9.0, False)]


def test_feed_line_with_null_balance_marks_loans_as_affected(three_loans, refresh):
    append_parquet_file(
        three_loans, layouts.TRANSACTION, [make_transaction(4, None, 970231, "1")] * 2
    )
    lines = [(1, "late.csv", "4;2;970220;;;;;;;"), (2, "late.csv", "3;3;970302;;;;;;;")]
    append_parquet_file(three_loans, layouts.TRANSACTION_LINES, lines)
    assert refresh() == [(1, -5.0, False), (2, None, True), (3, None, True)]


def test_refresh_computes_statistics_for_new_and_redated_loans(three_loans, refresh):
    refresh()
    loans = [
        (1, 1, 970301),
        (2, 2, 970301),
        (3, 3, 970228),
        (4, 1, 970323),
        (5, None, None),
    ]
    loan_table = make_arrow_table(
        layouts.LOAN.ddl, [(*loan, 1_200, 12, 100, "A") for loan in loans]
    )
    pq.write_table(loan_table, f"{three_loans}/bank_loan.parquet/part-000.parquet")
    assert refresh() == [
        (n, min_balance, False)
        for n, min_balance in enumerate((-5.0, None, None, 7.0, None), 1)
    ]


def test_snapshot_rerun_overwrites_only_requested_month(spark, tmp_path):
    transactions = [
        make_transaction(1, 1, 961215, "10"),
        make_transaction(2, 1, 970305, "30"),
    ]
    bank = write_bank(tmp_path / "bank", {layouts.TRANSACTION: transactions})

    def refresh_min_balances(months: list[str] | None) -> list[tuple]:
        snapshots_df = month_end_balance_features(
            spark, bank, f"{tmp_path}/snapshots", months
        )
        return [
            (f"{row.month_end}", row.min6)
            for row in snapshots_df.orderBy("month_end").collect()
        ]

    month_ends = ["1996-12-31", "1997-01-31", "1997-02-28", "1997-03-31"]
    assert refresh_min_balances(None) == [(month_end, 10.0) for month_end in month_ends]
    append_parquet_file(
        bank, layouts.TRANSACTION, [make_transaction(3, 1, 961220, "-1")]
    )
    assert refresh_min_balances(["1997-02"]) == list(
        zip(month_ends, (10.0, 10.0, -1.0, 10.0), strict=True)
    )


@pytest.mark.parametrize(
    "rows_per_task", ["2000000", "2"], ids=["no-hot-key", "hot-key"]
)
def test_only_complete_transactions_extend_snapshot_range(
    spark, tmp_path, rows_per_task
):
    invalid_rows = [
        make_transaction(1, None, 970601, "1"),
        make_transaction(2, 1, 970501, "?"),
        make_transaction(3, 1, 970431, "1"),
    ]
    bank = write_bank(tmp_path, {layouts.TRANSACTION: invalid_rows * 3})

    def compute_mean_balances() -> list[tuple]:
        with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
            snapshots_df = month_end_balance_features(spark, bank)
        return sorted(snapshots_df.select("month_end", "mean6").collect())

    assert compute_mean_balances() == []
    duplicates = [make_transaction(4, 1, 970115, "10")] * 2
    append_parquet_file(
        bank, layouts.TRANSACTION, [*duplicates, make_transaction(5, 1, 970201, "40")]
    )
    assert compute_mean_balances() == [
        (date(1997, 1, 31), 10.0),
        (date(1997, 2, 28), 20.0),
    ]


def test_rerun_overwrites_feature_table(spark, odd_bank, empty_bank, tmp_path):
    assert not warehouse_feature_table(spark, odd_bank, str(tmp_path)).isEmpty()
    overwritten_df = warehouse_feature_table(
        spark, empty_bank, str(tmp_path), float_type="float"
    )
    assert overwritten_df.isEmpty() and dict(overwritten_df.dtypes)["min1"] == "float"
