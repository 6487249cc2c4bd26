"""Account statistics over lookback windows of one to six 30-day periods, as of a given date.

Transactions need an account and a valid date to be included; balance statistics also exclude those
without a parseable balance. Rows are not deduplicated.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, greatest, isnotnull, lit, when

from creditforge.functions.dates import (
    FIRST_DAY,
    LAST_DAY,
    packed_date,
    format_year_month,
)
from creditforge.functions.numbers import nan_to_null
from creditforge.functions.text import unquote
from creditforge.operators.joins import find_hot_keys, salted_join
from creditforge.operators.lookback import (
    MIN_MAX_MEAN,
    PERIOD_DAYS,
    SIX_HORIZONS,
    Lookback,
    trailing_window_join,
)
from creditforge.operators.reshape import stack_records
from creditforge.operators.summaries import count_where, min_max_mean, money_sum
from creditforge.plans.borrowers import BORROWER_KEY, build_borrower_rows, read_loans
from creditforge.plans.cleaning import (
    clean_cards,
    clean_dispositions,
    clean_transactions,
    read_transactions_between,
)
from creditforge.sources import codes
from creditforge.sources.bank import Source, open_bank
from creditforge.sources.layouts import TRANSACTION
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import make_unique_path

LONGEST_WINDOW_DAYS = max(SIX_HORIZONS) * PERIOD_DAYS
BALANCE_STATISTICS = tuple(
    f"{name}{horizon}" for horizon in SIX_HORIZONS for name in MIN_MAX_MEAN
)
# Column names of the balance statistics in long-format reports (one row per window).
BALANCE_COLUMNS = {
    "n_balances": "n",
    "min_balance": "min",
    "max_balance": "max",
    "mean_balance": "mean",
}


def build_balance_history(
    transactions: DataFrame, horizons: Sequence[int] = SIX_HORIZONS
) -> Lookback:
    """Build a ``Lookback`` over clean transactions for point-in-time balance statistics."""
    return Lookback(
        transactions, min_max_mean(col("balance")), "account_id", horizons=horizons
    )


def get_loans_with_balance_statistics(
    spark: SparkSession, source: Source, statistics: Sequence[str] = MIN_MAX_MEAN
) -> DataFrame:
    """Return all loans with the given statistics for each horizon; Spark prunes unused ones."""
    history = build_balance_history(clean_transactions(spark, source))
    return history.append_to(read_loans(spark, source), "date_loan", statistics)


def read_transactions_for_loan_windows(loans: DataFrame, source: Source) -> DataFrame:
    """Read transactions in the loans' lookback date range; new loans need only recent data."""
    spark = loans.sparkSession
    earliest, latest = loans.agg(F.min("date_loan"), F.max("date_loan")).first()
    if earliest is None:
        return clean_transactions(spark, source).where(lit(False))
    return read_transactions_between(
        spark, source, earliest - timedelta(LONGEST_WINDOW_DAYS), latest
    )


def filter_valid_balances(transactions: DataFrame) -> DataFrame:
    """Keep clean transactions with a non-null account, date and balance."""
    return transactions.dropna(subset=["account_id", "date", "balance"])


def balance_lookback_six_horizons(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's min, max and mean balance over 30- to 180-day windows up to its date."""
    return get_loans_with_balance_statistics(spark, source).select(
        "loan_id", *BALANCE_STATISTICS
    )


def balance_lookback_one_horizon(
    spark: SparkSession, source: Source, horizon: int = 1
) -> DataFrame:
    """Return borrower rows with ``minM``, ``maxM`` and ``meanM`` for an arbitrary horizon M."""
    history = build_balance_history(clean_transactions(spark, source), [horizon])
    borrowers = build_borrower_rows(read_loans(spark, source), source, history)
    stat_columns = (f"{name}{horizon}" for name in MIN_MAX_MEAN)
    return borrowers.select(*BORROWER_KEY, "account_id", "date_loan", *stat_columns)


def balance_lookback_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the balances in each loan's lookback windows to identify sparse histories."""
    count_columns = (f"n{horizon}" for horizon in SIX_HORIZONS)
    return get_loans_with_balance_statistics(spark, source, ["n"]).select(
        "loan_id", *count_columns
    )


def lookback_growth_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans with more balances, a lower min or a higher max than at the previous horizon.

    A longer window contains the shorter one, so ``n_violations``, the number of loans whose count
    or range shrinks, should be 0.
    """
    records = []
    for shorter, longer in pairwise(SIX_HORIZONS):
        prev_count, prev_min, prev_max = (
            col(f"{s}{shorter}") for s in ("n", "min", "max")
        )
        curr_count, curr_min, curr_max = (
            col(f"{s}{longer}") for s in ("n", "min", "max")
        )
        is_violation = (
            (curr_count < prev_count) | (curr_min > prev_min) | (curr_max < prev_max)
        )
        checks = (
            curr_count > prev_count,
            curr_min < prev_min,
            curr_max > prev_max,
            is_violation,
        )
        records.append((longer, *map(count_if, checks)))
    columns = [
        "horizon",
        "n_more_balances",
        "n_lower_min",
        "n_higher_max",
        "n_violations",
    ]
    return get_loans_with_balance_statistics(spark, source, ["n", "min", "max"]).agg(
        stack_records(columns, records)
    )


def loan_window_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's lookback transactions, with the shortest horizon that includes each."""
    loans = read_loans(spark, source).select("loan_id", "account_id", "date_loan")
    transactions = clean_transactions(spark, source).select(
        "trans_id", "account_id", "date", "balance"
    )
    joined = trailing_window_join(
        loans, transactions, "account_id", "date_loan", "date", LONGEST_WINDOW_DAYS
    )
    first_horizon = greatest(ceil(col("days_before") / PERIOD_DAYS), lit(1)).cast("int")
    columns = ["loan_id", "account_id", "trans_id", "date_loan", "date", "days_before"]
    return joined.select(*columns, first_horizon.alias("first_horizon"), "balance")


def cashflow_lookback(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate credits, withdrawals and overdraft penalties per loan and horizon."""
    # Compare raw codes: free text such as "credit" is indistinguishable from a translated code.
    txn_type = unquote(col("txn_tp"))
    category = unquote(col("tranaction_characterization"))
    is_credit = txn_type == codes.CREDIT
    is_withdrawal = txn_type == codes.WITHDRAWAL
    amount = nan_to_null(col("txn_amt"))
    cashflow = (
        count_where("n_credits", is_credit)
        + money_sum("credit_amount", when(is_credit, amount))
        + count_where("n_withdrawals", is_withdrawal)
        + money_sum("withdrawal_amount", when(is_withdrawal, amount))
        + count_where("n_sanctions", category == codes.OVERDRAFT_PENALTY)
    )
    raw = open_bank(spark, source).read(TRANSACTION)
    transactions = raw.withColumns(
        {"account_id": col("ac_id"), "date": packed_date(col("txn_dt"))}
    )
    columns = {name: name for name in cashflow.derived}
    history = Lookback(transactions, cashflow, "account_id")
    stats = history.per_horizon(read_loans(spark, source), "date_loan", columns)
    return stats.select("loan_id", "horizon", *columns)


def card_issue_lookback(spark: SparkSession, source: Source) -> DataFrame:
    """Compute balance statistics per card and horizon, as of the exact issue timestamp."""
    cards = clean_cards(spark, source)
    dispositions = clean_dispositions(spark, source).select("disp_id", "account_id")
    cards = salted_join(
        cards, dispositions, "disp_id", "left", left_hot=find_hot_keys(cards, "disp_id")
    )
    history = build_balance_history(clean_transactions(spark, source))
    stats = history.per_horizon(cards, "issued", BALANCE_COLUMNS, exact_time=True)
    return stats.select("card_id", "horizon", *BALANCE_COLUMNS)


def rolling_balance_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling balance statistics per account and active day, with the loan windows."""
    history = build_balance_history(clean_transactions(spark, source))
    return history.on_active_days(active=col("n") > 0)


def month_end_balance_features(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Write month-end balance statistics for all accounts and return the table.

    Snapshots are partitioned by month and extend through the month of the latest balance.
    Given ``months`` such as ``["1997-03"]``, only those partitions are computed and overwritten.
    """
    table = StoredTable(spark, target or make_unique_path(spark, "month-end-balances"))
    start_date = FIRST_DAY
    end_date = LAST_DAY
    cutoff_filter = isnotnull("balance")
    if months is not None:
        month_starts = [datetime.strptime(month, "%Y-%m").date() for month in months]
        months = [f"{start:%Y-%m}" for start in month_starts]
        start_date = min(month_starts) - timedelta(LONGEST_WINDOW_DAYS)
        end_date = _month_end(max(month_starts))
        later_transactions = read_transactions_between(
            spark, source, end_date + timedelta(1), LAST_DAY
        )
        if not filter_valid_balances(later_transactions).isEmpty():
            cutoff_filter = None
    has_balances = isnotnull(f"min{max(SIX_HORIZONS)}")
    history = build_balance_history(
        read_transactions_between(spark, source, start_date, end_date)
    )
    snapshots = history.at_month_ends(until_last_fact=cutoff_filter).where(has_balances)
    month = format_year_month(col("month_end"))
    return table.replace_partitions(snapshots, "month", month, only=months).read()


def _month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


QUERIES = (
    balance_lookback_six_horizons,
    balance_lookback_one_horizon,
    balance_lookback_counts,
    lookback_growth_audit,
    loan_window_transactions,
    cashflow_lookback,
    card_issue_lookback,
    rolling_balance_stats,
    month_end_balance_features,
)
