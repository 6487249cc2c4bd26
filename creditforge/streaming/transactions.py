"""Streaming queries that update tables incrementally as transaction files arrive."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, trunc

from creditforge.operators.joins import with_ids_of
from creditforge.operators.summaries import (
    MAX,
    Summary,
    PartialAggregate,
    count_where,
    min_max_mean,
    money_sum,
    summarise,
)
from creditforge.plans.balances import (
    BALANCE_COLUMNS,
    build_balance_history,
    filter_valid_balances,
)
from creditforge.plans.borrowers import read_loans
from creditforge.plans.cleaning import decode_transactions
from creditforge.sources.bank import Source, open_bank
from creditforge.sources.layouts import TRANSACTION
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import make_unique_path
from creditforge.streaming.runner import (
    StreamOptions,
    read_stream,
    cached,
    upsert_stream_aggregate,
    run_stream,
)

_WINDOW_KEY = ["loan_id", "horizon"]
# Store each window's scaled sum with its statistics so the mean can be updated incrementally.
_WINDOW_COLUMNS = {**BALANCE_COLUMNS, "scaled_sum": "cents"}
_WINDOW_TABLE_DDL = (
    "loan_id bigint, horizon int, n_balances bigint, min_balance double, max_balance double, "
    "mean_balance double, scaled_sum double"
)


def stream_clean_transactions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Clean and deduplicate incoming transactions, no matter how late a duplicate arrives.

    Deduplicating against the target table avoids keeping an unbounded copy of the ids in streaming
    state. It also makes writes idempotent: a micro-batch replayed after a restart adds no rows.
    """

    def write_batch(table: StoredTable, batch_df: DataFrame, _batch_id: int) -> None:
        new_rows = batch_df.distinct()
        if not table.is_blank():
            existing_ids = with_ids_of(
                table.read().select("trans_id"), batch_df, "trans_id"
            )
            new_rows = new_rows.join(existing_ids, "trans_id", "anti")
        # Sort by id so looking up a late duplicate reads only a few Parquet pages per file.
        table.append(new_rows.sortWithinPartitions("trans_id"))

    stream = _read_transaction_stream(spark, source, pace)
    return run_stream(
        stream,
        write_batch,
        target or make_unique_path(spark, "transaction-stream"),
        pace,
    )


def stream_account_balance_stats(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the minimum, maximum, mean and latest balance for each account.

    The latest balance is determined by booking date, then transaction id, not by arrival order.
    """
    latest = Summary(
        {"latest": PartialAggregate(MAX, struct("date", "trans_id", "balance"))},
        {
            "last_date": lambda get_total: get_total("latest")["date"],
            "last_balance": lambda get_total: get_total("latest")["balance"],
        },
    )
    columns = {**BALANCE_COLUMNS, **{name: name for name in latest.derived}}
    balances = filter_valid_balances(_read_transaction_stream(spark, source, pace))
    summary = min_max_mean(col("balance")) + latest
    statistics = summarise(balances, ["account_id"], summary, columns)
    return upsert_stream_aggregate(
        statistics, ["account_id"], target or make_unique_path(spark, "balances"), pace
    )


def stream_monthly_operation_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Aggregate row counts, amounts, overdrafts and null balances by month and operation."""
    group_keys = ["month", "operation"]
    summary = (
        count_where("n_rows", lit(True))
        + money_sum("total_amount", col("amount"))
        + count_where("n_overdrawn", col("balance") < 0)
        + count_where("n_no_balance", isnull("balance"))
    )
    stream = _read_transaction_stream(spark, source, pace).withColumn(
        "month", trunc("date", "month")
    )
    target = target or make_unique_path(spark, "monthly-operations")
    return upsert_stream_aggregate(
        summarise(stream, group_keys, summary), group_keys, target, pace
    )


def stream_balance_lookback(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain balance statistics for each loan and horizon, including late-arriving transactions.

    Without a watermark, a stream cannot be pre-aggregated before a join, so a hot account would be
    processed by a single task. Instead, each micro-batch runs through the batch operator with the
    loans for its accounts, and its partial aggregates are merged into the stored ones. The batch id
    is committed with the results, so a replayed micro-batch is not counted twice.
    """
    bank = open_bank(spark, source)
    summary = min_max_mean(col("balance"))

    def write_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() == batch_id:
            return
        with ExitStack() as stack:
            batch_df = stack.enter_context(cached(filter_valid_balances(batch_df)))
            accounts = stack.enter_context(
                cached(batch_df.select("account_id").distinct())
            )
            loans = with_ids_of(read_loans(spark, bank), accounts, "account_id")
            loans = stack.enter_context(
                cached(loans.select("loan_id", "account_id", "date_loan"))
            )
            totals = _compute_window_totals(loans, batch_df)
            if not table.is_blank():
                batch_totals = stack.enter_context(cached(totals))
                stored_totals = with_ids_of(table.read(), batch_totals, "loan_id")
                stored_totals = stored_totals.withColumnsRenamed(
                    _WINDOW_COLUMNS
                ).select(batch_totals.columns)
                totals = (
                    stored_totals.union(batch_totals)
                    .groupBy(_WINDOW_KEY)
                    .agg(*summary.over_totals())
                )
            statistics = totals.select(*_WINDOW_KEY, *summary.finished(_WINDOW_COLUMNS))
            table.upsert(statistics, _WINDOW_KEY, batch=batch_id)

    stream = _read_transaction_stream(spark, source, pace).select(
        "account_id", "date", "balance"
    )
    target = target or make_unique_path(spark, "balance-lookback-stream")
    return run_stream(stream, write_batch, target, pace, _WINDOW_TABLE_DDL).drop(
        "scaled_sum"
    )


def _compute_window_totals(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute partial aggregates for each loan and horizon with at least one balance in its window."""
    history = build_balance_history(transactions)
    total_columns = {name: name for name in history.summary.totals}
    windows = history.per_horizon(loans, "date_loan", total_columns)
    return windows.where(col("n") > 0).select(*_WINDOW_KEY, *total_columns)


def _read_transaction_stream(
    spark: SparkSession, source: Source, pace: StreamOptions
) -> DataFrame:
    return decode_transactions(read_stream(spark, source, TRANSACTION, pace))


QUERIES = (
    stream_clean_transactions,
    stream_account_balance_stats,
    stream_monthly_operation_counts,
    stream_balance_lookback,
)
