"""Upsert feed records into stored tables and incrementally refresh the loan statistics.

Each stored row tracks its source ``line_id`` and is only replaced by a later line. Merges are
therefore idempotent: a feed can be replayed, applied file by file in any order, or retried after an
interruption with the same result. Only files containing updated rows are rewritten, and a feed with
no new lines is a no-op. The merge target may be a published clean table read by downstream jobs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from creditforge.concurrency import run_concurrently
from creditforge.operators.joins import likely_matches, null_safe_join, with_ids_of
from creditforge.operators.lookback import SIX_HORIZONS, Lookback
from creditforge.operators.reshape import latest_per_key
from creditforge.operators.sizing import fits_one_task, row_count_fits_one_task
from creditforge.operators.summaries import count_where
from creditforge.plans.balances import BALANCE_STATISTICS, build_balance_history
from creditforge.plans.borrowers import read_loans
from creditforge.plans.cleaning import clean_loans, clean_transactions, loan_response
from creditforge.plans.feeds import LOAN_FEED, TRANSACTION_FEED, Feed, accepted_rows
from creditforge.sources.bank import Source, open_bank
from creditforge.sources.tables import FILE_TAG, StoredTable
from creditforge.sources.workspace import make_unique_path, materialize_scratch_table

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
_ACCOUNT_DAY = ("account_id", "date")
_BALANCE_FIELDS = ("trans_id", *_ACCOUNT_DAY, "balance")
# The loan key and the columns that determine its lookback windows.
_LOAN_WINDOW = ("loan_id", "account_id", "date_loan")


def with_merge_columns(clean: DataFrame) -> DataFrame:
    """Add the initial merge metadata: ``outcome`` set to ``kept`` and a null ``line_id``."""
    return clean.withColumns(
        {"outcome": lit(KEPT), "line_id": lit(None).cast("bigint")}
    )


def deduplicate_rows(
    rows: DataFrame, id_column: str, feed: DataFrame | None = None
) -> DataFrame:
    """Remove duplicate rows, assuming IDs are non-null and rows with the same ID are identical.

    Duplicates are rare, so in a large table they are detected by ID and only they are shuffled.
    Rows that a materialized ``feed`` will replace are shuffled with them. This isolates those rows
    in separate files when the result is written, so the merge does not rewrite the other files.
    """
    if fits_one_task(rows):
        return rows.distinct()
    ids = rows.select(id_column)
    if feed is not None:
        ids = ids.union(feed.select(id_column))
    id_counts = ids.groupBy(id_column).count()
    duplicate_ids = materialize_scratch_table(
        id_counts.where(col("count") > 1).drop("count"), "repeated-ids"
    )
    if row_count_fits_one_task(duplicate_ids):
        join_duplicate_ids = partial(rows.join, broadcast(duplicate_ids), id_column)
    else:
        join_duplicate_ids = partial(
            likely_matches, rows, duplicate_ids, duplicate_ids.count()
        )
    return join_duplicate_ids("anti").union(join_duplicate_ids("semi").distinct())


def get_initial_merge_rows(table: StoredTable, clean: DataFrame) -> DataFrame | None:
    """Return the base rows for the first merge, or None if the table has already been merged into.

    Uses the existing rows of a published clean table, or ``clean`` if the table does not exist.
    """
    if not table.exists():
        return clean
    existing_df = table.read()
    if existing_df.columns[: len(clean.columns)] != clean.columns:
        raise ValueError(
            f"the target holds another table, with {', '.join(existing_df.columns)}"
        )
    return None if "line_id" in existing_df.columns else existing_df


def latest_lines(feed_rows: DataFrame, key: str) -> DataFrame:
    """Return the latest feed row per key, materialized so that lines are parsed only once."""
    return materialize_scratch_table(
        latest_per_key(feed_rows, [key], "line_id"), "latest-lines"
    )


def get_pending_changes(
    table: StoredTable, latest: DataFrame, key: str, *preimage_columns: str
) -> DataFrame:
    """Return the :func:`latest_lines` that are new or supersede a stored row, with an ``outcome``.

    The ``stored`` struct holds the ``preimage_columns`` of the row being replaced. That row's file
    is also recorded so the merge does not rescan the table. The result is materialized.
    """
    preimage = struct("outcome", "line_id", *preimage_columns).alias("stored")
    existing_df = with_ids_of(table.located(), latest, key).select(
        key, preimage, FILE_TAG
    )
    is_newer = coalesce(col("line_id") > col("stored.line_id"), lit(True))
    outcome = when(col("stored.outcome") != INSERTED, UPDATED).otherwise(INSERTED)
    changes = (
        latest.join(existing_df, key, "left")
        .where(is_newer)
        .withColumn("outcome", outcome)
    )
    return materialize_scratch_table(changes, "changes")


def upsert_transactions(table: StoredTable, latest: DataFrame) -> None:
    """Upsert the latest transaction records into the ledger table."""
    table.merge(get_pending_changes(table, latest, "trans_id"), "trans_id")


def upsert_loans(table: StoredTable, latest: DataFrame) -> None:
    """Upsert the latest loan records, preserving the original label in ``previous_response``."""
    changes = get_pending_changes(table, latest, "loan_id", "previous_response")
    table.merge(changes.select("*", "stored.previous_response"), "loan_id")


def upsert_balances(
    ledger: StoredTable, dirty_days: StoredTable, latest: DataFrame
) -> None:
    """Record the affected account-days, then upsert the latest records into the ledger.

    An updated transaction retains its original, pre-feed account and date in ``first_stored``.
    """
    changes = get_pending_changes(
        ledger, latest, "trans_id", *_ACCOUNT_DAY, "first_stored"
    )
    old_account_day = struct(*(f"stored.{name}" for name in _ACCOUNT_DAY))
    dirty_days.append(
        changes.select(inline(array(struct(*_ACCOUNT_DAY), old_account_day)))
    )
    is_first_change = col("stored.outcome") == KEPT
    first_stored = when(is_first_change, old_account_day).otherwise(
        col("stored.first_stored")
    )
    ledger.merge(changes.withColumn("first_stored", first_stored), "trans_id")


def refresh_statistics(
    statistics: StoredTable,
    dirty_days: StoredTable,
    loans: DataFrame,
    ledger: DataFrame,
) -> None:
    """Recompute statistics for new loans and loans whose window changed or contains a dirty day.

    A correction can remove a window's minimum, so statistics are recomputed rather than adjusted.
    Dirty days are cleared last, so the next run completes an interrupted one regardless of its
    feed. The ``affected`` flag is derived from the current ledger, independent of run history.
    """
    flagged_df = _flag_affected_loans(loans, dirty_days.read(), "touched")
    existing_df = statistics.read().select(*_LOAN_WINDOW, lit(True).alias("known"))
    stale_df = null_safe_join(flagged_df, existing_df, _LOAN_WINDOW, "left")
    stale_df = materialize_scratch_table(
        stale_df.where(col("touched") | isnull("known")), "due-loans"
    )
    if not stale_df.isEmpty():
        current_and_original_days = inline(array(struct(*_ACCOUNT_DAY), "first_stored"))
        changed_days = ledger.where(isnotnull("line_id")).select(
            current_and_original_days
        )
        stale_df = materialize_scratch_table(
            _flag_affected_loans(stale_df, changed_days, "affected"), "due-loans"
        )
        statistics.upsert(_compute_balance_statistics(stale_df, ledger), ["loan_id"])
    dirty_days.clear()


def merge_transaction_feed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge new and corrected transactions into the ledger table and return it.

    The first run loads the deduplicated clean transactions. ``outcome`` indicates whether a row is
    unchanged since that load (kept), was replaced (updated) or came only from the feed (inserted).
    """
    table = StoredTable(spark, target or make_unique_path(spark, "transactions"))

    def read_initial_rows() -> DataFrame | None:
        return get_initial_merge_rows(table, clean_transactions(spark, source))

    read_feed = partial(
        latest_lines, _read_accepted_rows(spark, source, TRANSACTION_FEED), "trans_id"
    )
    latest, transactions = run_concurrently(spark, read_feed, read_initial_rows)
    if transactions is not None:
        table.replace(
            with_merge_columns(deduplicate_rows(transactions, "trans_id", latest))
        )
    upsert_transactions(table, latest)
    return table.read().select(*TRANSACTION_FEED.fields, "outcome", "line_id")


def merge_loan_feed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge new loans and status updates, and return all loans with current and original labels."""
    table = StoredTable(spark, target or make_unique_path(spark, "loans"))
    loans = get_initial_merge_rows(table, clean_loans(spark, source))
    if loans is not None:
        table.replace(
            with_merge_columns(loans.withColumn("previous_response", loan_response()))
        )
    upsert_loans(
        table, latest_lines(_read_accepted_rows(spark, source, LOAN_FEED), "loan_id")
    )
    response = loan_response().alias("response")
    return table.read().select(
        *LOAN_FEED.fields, "outcome", response, "previous_response"
    )


def refresh_balance_lookback(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Refresh the stored balance statistics of all loans from the transaction feed.

    The first run writes deduplicated ``balances`` and the ``statistics`` derived from them. A loan
    is ``affected`` if its window contains the latest feed version of a transaction or the original
    version that it replaced.
    """
    target = target or make_unique_path(spark, "balance-lookback")
    table_names = ("balances", "touched_days", "statistics")
    ledger, dirty_days, statistics = (
        StoredTable(spark, f"{target}/{name}") for name in table_names
    )
    loans = read_loans(spark, source).withColumn("affected", lit(False))

    def initialize_tables(transactions: DataFrame, latest: DataFrame) -> None:
        balances = transactions.select(*_BALANCE_FIELDS)
        account_day_schema = balances.select(*_ACCOUNT_DAY).schema
        dirty_days.create_if_missing(account_day_schema)
        if not ledger.exists():
            initial_df = with_merge_columns(
                deduplicate_rows(balances, "trans_id", latest)
            )
            ledger.replace(
                initial_df.withColumn(
                    "first_stored", lit(None).cast(account_day_schema)
                )
            )
        if not statistics.exists():
            statistics.replace(_compute_balance_statistics(loans, ledger.read()))

    feed_rows = _read_accepted_rows(spark, source, TRANSACTION_FEED).select(
        "line_id", *_BALANCE_FIELDS
    )
    read_feed = partial(latest_lines, feed_rows, "trans_id")
    read_transactions = partial(clean_transactions, spark, source)
    latest, transactions = run_concurrently(spark, read_feed, read_transactions)
    initialize_tables(transactions, latest)
    upsert_balances(ledger, dirty_days, latest)
    refresh_statistics(statistics, dirty_days, loans, ledger.read())
    return statistics.read().select("loan_id", *BALANCE_STATISTICS, "affected")


def _read_accepted_rows(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    return accepted_rows(open_bank(spark, source).read(feed.lines), feed)


def _flag_affected_loans(
    loans: DataFrame, account_days: DataFrame, name: str
) -> DataFrame:
    """Flag loans whose longest lookback window contains any of the given account-days."""
    max_horizon = max(SIX_HORIZONS)
    lookback = Lookback(
        account_days, count_where("n", lit(True)), "account_id", horizons=[max_horizon]
    )
    counts_df = lookback.append_to(loans.select(*_LOAN_WINDOW), "date_loan", ["n"])
    return counts_df.select(*_LOAN_WINDOW, (col(f"n{max_horizon}") > 0).alias(name))


def _compute_balance_statistics(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    loan_windows = loans.select(*_LOAN_WINDOW, "affected")
    return build_balance_history(transactions).append_to(loan_windows, "date_loan")


QUERIES = (merge_transaction_feed, merge_loan_feed, refresh_balance_lookback)
