"""Joins between clients and their accounts, loans and cards.

A *borrower row* is a loan, a disposition of its account, and a card of that disposition. Accounts,
dispositions, clients and cards have unique ids, so a join can be skewed only on the foreign key
side; the hot keys of that side are salted. The join between loans and account holders is
many-to-many, so it is salted based on its output size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from creditforge.operators.joins import (
    HotKeys,
    find_hot_keys,
    many_to_many_join,
    salted_join,
    mark_null_key_hot,
    with_ids_of,
)
from creditforge.operators.lookback import Lookback
from creditforge.operators.reshape import project, stack_records, union_all
from creditforge.operators.sizing import fits_one_task, row_count_fits_one_task
from creditforge.plans import cleaning
from creditforge.sources.bank import Source
from creditforge.sources.workspace import materialize_scratch_table

BORROWER_KEY = ("loan_id", "disp_id", "card_id")
# Joined output columns, grouped by source table: account, disposition, loan, client and card.
OVERVIEW_COLUMNS = (
    ("account_id", "district_id_bank", "frequency", "date_acct")
    + ("disp_id", "client_id", "type_disp")
    + ("loan_id", "date_loan", "amount", "duration", "payments", "status")
    + ("birth_number", "district_id_client", "gender")
    + ("card_id", "type_card", "date_card")
)


def account_dispositions(spark: SparkSession, source: Source) -> DataFrame:
    """Full outer join accounts and dispositions, keeping unmatched rows from both sides."""
    joined = _join_dispositions(
        _read_accounts(spark, source), _read_dispositions(spark, source)
    )
    return joined.withColumnRenamed("district_id_bank", "district_id")


def accounts_with_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Left join accounts to loans and add the account age in days at loan origination."""
    loans = read_loans(spark, source)
    hot_account_ids = find_hot_keys(loans, "account_id")
    joined = salted_join(
        _read_accounts(spark, source),
        loans,
        "account_id",
        "left",
        right_hot=hot_account_ids,
    )
    columns = [
        "account_id",
        "frequency",
        "date_acct",
        "loan_id",
        "date_loan",
        "amount",
        "status",
    ]
    return joined.select(
        *columns, datediff("date_loan", "date_acct").alias("days_open")
    )


def client_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Build a denormalized view that includes every account, disposition, client and card.

    Loans appear only if their account is known. They cause the most fan-out, so they join last.
    """
    dispositions = _read_dispositions(spark, source)
    cards = _read_cards(spark, source)
    loans = read_loans(spark, source)
    hot_client_ids = find_hot_keys(dispositions, "client_id")
    hot_disp_ids = find_hot_keys(cards, "disp_id")
    joined = _join_dispositions(_read_accounts(spark, source), dispositions)
    joined = _full_join_skewed(
        joined, _read_clients(spark, source), "client_id", hot_client_ids, None
    )
    joined = _full_join_skewed(joined, cards, "disp_id", None, hot_disp_ids)
    key_count_inputs = (
        salted_join(dispositions, cards, "disp_id", "left", right_hot=hot_disp_ids),
        loans,
    )
    joined = many_to_many_join(
        joined, loans, "account_id", "left", counted=key_count_inputs, spread_nulls=True
    )
    return joined.select(*OVERVIEW_COLUMNS)


def loan_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the borrower rows, i.e. the rows of :func:`client_overview` that have a loan."""
    return build_borrower_rows(read_loans(spark, source), source).select(
        *OVERVIEW_COLUMNS
    )


def build_borrower_rows(
    loans: DataFrame, source: Source, history: Lookback | None = None
) -> DataFrame:
    """Build borrower rows for ``loans``, with optional ``history`` statistics as of ``date_loan``.

    A loan is dropped only if its ``account_id`` matches neither an account nor a disposition.
    """
    spark = loans.sparkSession
    accounts = _read_accounts(spark, source)
    dispositions = _read_dispositions(spark, source)
    clients = _read_clients(spark, source)
    cards = _read_cards(spark, source)
    if not fits_one_task(dispositions) and row_count_fits_one_task(loans):
        # A left join cannot broadcast its left side, so a small batch of loans would shuffle all
        # customer data. Broadcast semi joins filter to the relevant customers during the scan.
        accounts = with_ids_of(accounts, loans, "account_id")
        dispositions = materialize_scratch_table(
            with_ids_of(dispositions, loans, "account_id"), "rights"
        )
        clients = with_ids_of(clients, dispositions, "client_id")
        cards = with_ids_of(cards, dispositions, "disp_id")

    hot_client_ids = find_hot_keys(dispositions, "client_id")
    hot_disp_ids = find_hot_keys(cards, "disp_id")
    holders = salted_join(
        dispositions, clients, "client_id", "left", left_hot=hot_client_ids
    )
    holders = salted_join(holders, cards, "disp_id", "left", right_hot=hot_disp_ids)

    hot_account_ids = find_hot_keys(loans, "account_id")
    disp_cards = salted_join(
        dispositions, cards, "disp_id", "left", right_hot=hot_disp_ids
    )
    accounts = accounts.withColumn("_has_account", lit(True))
    joined = history.append_to(loans, "date_loan") if history else loans
    joined = salted_join(
        joined, accounts, "account_id", "left", left_hot=hot_account_ids
    )
    joined = many_to_many_join(
        joined, holders, "account_id", "left", counted=(loans, disp_cards)
    )
    return joined.where(col("_has_account") | isnotnull("disp_id")).drop("_has_account")


def join_stage_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the expected row, account and loan counts after each borrower join stage.

    The stages are: 1 accounts with dispositions, 2 with loans, 3 with clients, 4 with cards, which
    is :func:`client_overview`, and 5 only rows with a loan, which is :func:`loan_clients`. The
    counts are derived from per-key cardinalities without building the joined rows, so they are an
    independent check on the joins.
    """
    # An account yields one row per disposition (or disposition and card), or one if it has none.
    disp_rows = greatest("accounts", "rights")
    card_rows = greatest("accounts", "card_rows")
    is_known_account = isnotnull("account_id") & (disp_rows > 0)
    matched_loans = when(is_known_account, col("loans")).otherwise(0)
    loan_fanout = _at_least_one(matched_loans)
    n_accounts = count_if(is_known_account)
    n_loans = _sum_or_zero(matched_loans)
    orphan_clients = col("lone_clients")
    orphan_cards = col("lone_cards")
    stages = [
        (1, _sum_or_zero(disp_rows), n_accounts, lit(0).cast("bigint")),
        (2, _sum_or_zero(disp_rows * loan_fanout), n_accounts, n_loans),
        (
            3,
            _sum_or_zero(disp_rows * loan_fanout + orphan_clients),
            n_accounts,
            n_loans,
        ),
        (
            4,
            _sum_or_zero(card_rows * loan_fanout + orphan_clients + orphan_cards),
            n_accounts,
            n_loans,
        ),
        (
            5,
            _sum_or_zero(card_rows * matched_loans),
            count_if(matched_loans > 0),
            n_loans,
        ),
    ]
    counts = stack_records(["stage", "n_rows", "n_accounts", "n_loans"], stages)
    return _count_join_matches_per_account(spark, source).agg(counts)


def read_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Read clean loans, renaming ``date`` to ``date_loan`` to avoid ambiguity in joins."""
    return cleaning.clean_loans(spark, source).withColumnRenamed("date", "date_loan")


def _read_accounts(spark: SparkSession, source: Source) -> DataFrame:
    renames = {"district_id": "district_id_bank", "date": "date_acct"}
    return cleaning.clean_accounts(spark, source).withColumnsRenamed(renames)


def _read_dispositions(spark: SparkSession, source: Source) -> DataFrame:
    return cleaning.clean_dispositions(spark, source).withColumnRenamed(
        "type", "type_disp"
    )


def _read_clients(spark: SparkSession, source: Source) -> DataFrame:
    clients = cleaning.clean_clients(spark, source)
    return clients.withColumnRenamed("district_id", "district_id_client")


def _read_cards(spark: SparkSession, source: Source) -> DataFrame:
    renames = {"type": "type_card", "issued": "date_card"}
    return cleaning.clean_cards(spark, source).withColumnsRenamed(renames)


def _join_dispositions(accounts: DataFrame, dispositions: DataFrame) -> DataFrame:
    hot_account_ids = find_hot_keys(dispositions, "account_id")
    return salted_join(
        accounts, dispositions, "account_id", "full", right_hot=hot_account_ids
    )


def _full_join_skewed(
    rows: DataFrame, table: DataFrame, key: str, left_hot: HotKeys, right_hot: HotKeys
) -> DataFrame:
    """Run a salted full join, also salting the null keys left by an earlier outer join."""
    left_hot = mark_null_key_hot(left_hot, rows, key)
    return salted_join(rows, table, key, "full", left_hot=left_hot, right_hot=right_hot)


def _count_join_matches_per_account(spark: SparkSession, source: Source) -> DataFrame:
    """Count ``accounts``, ``rights`` (dispositions), ``card_rows`` and ``loans`` per account.

    Clients and cards with no matching disposition are counted under a null ``account_id``, as
    ``lone_clients`` and ``lone_cards``.
    """
    dispositions = _read_dispositions(spark, source)
    card_counts = (
        _read_cards(spark, source).groupBy("disp_id").agg(F.count("*").alias("n_cards"))
    )
    disp_card_counts = dispositions.withColumn("known", lit(1)).join(
        card_counts, "disp_id", "full"
    )
    has_disposition = isnotnull("known")
    holder_ids = dispositions.select("client_id").distinct()
    orphan_clients = _read_clients(spark, source).join(holder_ids, "client_id", "anti")
    measures = (
        "accounts",
        "rights",
        "card_rows",
        "loans",
        "lone_clients",
        "lone_cards",
    )

    def project_counts(df: DataFrame, **counts: Column | int) -> DataFrame:
        count_columns = {name: lit(counts.get(name, 0)) for name in measures}
        return project(df, account_id="account_id", **count_columns)

    partial_counts = [
        project_counts(_read_accounts(spark, source), accounts=1),
        project_counts(read_loans(spark, source), loans=1),
        project_counts(
            orphan_clients.withColumn("account_id", lit(None)), lone_clients=1
        ),
        project_counts(
            disp_card_counts,
            rights=col("known"),
            card_rows=when(has_disposition, _at_least_one("n_cards")),
            lone_cards=when(~has_disposition, col("n_cards")),
        ),
    ]
    sums = (_sum_or_zero(name).alias(name) for name in measures)
    return union_all(partial_counts).groupBy("account_id").agg(*sums)


def _at_least_one(count: Column | str) -> Column:
    return greatest(count, lit(1))


def _sum_or_zero(amount: Column | str) -> Column:
    return zeroifnull(F.sum(amount))


QUERIES = (
    account_dispositions,
    accounts_with_loans,
    client_overview,
    loan_clients,
    join_stage_counts,
)
