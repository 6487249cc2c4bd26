"""Reports on loan portfolio composition and bad rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    try_divide,
    when,
    zeroifnull,
)

from creditforge.operators.components import connected_components
from creditforge.operators.joins import find_hot_keys, salted_join
from creditforge.operators.profile import (
    class_distribution,
    unpivot_columns,
    value_counts,
)
from creditforge.operators.ranking import top_k
from creditforge.operators.reshape import project
from creditforge.plans.balances import build_balance_history
from creditforge.plans.borrowers import read_loans, loan_clients
from creditforge.plans.cleaning import (
    clean_accounts,
    clean_dispositions,
    clean_districts,
    clean_loans,
    clean_transactions,
    loan_response,
)
from creditforge.plans.features import with_flags
from creditforge.sources.bank import Source
from creditforge.sources.codes import RUNNING_STATUSES
from creditforge.sources.workspace import materialize_scratch_table

SEGMENT_FEATURES = ("frequency", "type_disp", "type_card", "gender", "duration")


def loan_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans per status, most frequent first; null statuses form their own group."""
    counts_df = value_counts(clean_loans(spark, source), ["status"])
    return project(counts_df, status="value", n_loans="n_rows", position="position")


def borrower_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count borrower rows per status, card ownership, holder type and card type, ignoring nulls."""
    borrowers = with_flags(loan_clients(spark, source))
    columns = ["status", "has_card", "type_disp", "type_card"]
    return value_counts(borrowers, columns, drop_nulls=True).drop("n_positions")


def class_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the class distribution (good, bad, unlabelled) of borrower rows and loans."""
    borrowers = with_flags(loan_clients(spark, source))
    return class_distribution(borrowers, "response", n_loans="loan_id")


def bad_rate_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the bad rate of borrower rows per categorical feature level, including null."""
    labelled_df = with_flags(loan_clients(spark, source)).where(isnotnull("response"))
    unpivoted_df = unpivot_columns(
        labelled_df, SEGMENT_FEATURES, keep=["loan_id", "response"]
    )
    n_rows = count("*")
    n_bad = count_if(col("response") == 0)
    return unpivoted_df.groupBy(
        col("column_name").alias("feature"), col("value").alias("level")
    ).agg(
        n_rows.alias("n_rows"),
        count_distinct("loan_id").alias("n_loans"),
        n_bad.alias("n_bad"),
        (n_bad / n_rows).alias("bad_rate"),
    )


def bad_rate_by_district(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the bad loan rate per branch district, with its salary and unemployment figures.

    Loans with an unknown account or district are grouped into one row with a null district.
    """
    district_columns = [
        "district_id",
        "district_name",
        "region",
        "avg_sal",
        "unemployment_rate_95",
    ]
    districts = clean_districts(spark, source).withColumn("branch", col("district_id"))
    branches = project(
        clean_accounts(spark, source), account_id="account_id", branch="district_id"
    )
    is_bad = loan_response() == 0
    aggregations = {
        "n_loans": count("*"),
        "n_bad": count_if(is_bad),
        "bad_amount": F.sum(when(is_bad, col("amount"))),
    }
    sums = [zeroifnull(F.sum(name)).alias(name) for name in aggregations]
    # Pre-aggregate loans before each join to avoid skew from hot account or district keys.
    labelled_df = clean_loans(spark, source).where(isnotnull(loan_response()))
    per_account = labelled_df.groupBy("account_id").agg(
        *(c.alias(name) for name, c in aggregations.items())
    )
    per_branch = (
        per_account.join(branches, "account_id", "left").groupBy("branch").agg(*sums)
    )
    per_district = (
        per_branch.join(districts, "branch", "full")
        .groupBy(*district_columns)
        .agg(*sums)
    )
    bad_rate = try_divide("n_bad", "n_loans").alias("bad_rate")
    return per_district.select(
        *district_columns, "n_loans", "n_bad", bad_rate, "bad_amount"
    )


def top_overdrawn_loans(
    spark: SparkSession, source: Source, n_loans: int = 20
) -> DataFrame:
    """Return the largest active loans with an overdraft in the 180 days before origination."""
    is_active = col("status").isin(*RUNNING_STATUSES) & isnotnull("amount")
    history = build_balance_history(clean_transactions(spark, source), [6])
    loans = history.append_to(
        read_loans(spark, source).where(is_active), "date_loan", ["min"]
    )
    overdrawn_df = loans.where(col("min6") < 0)
    report_df = overdrawn_df.select("loan_id", "account_id", "amount", "status", "min6")
    return top_k(report_df, n_loans, [desc("amount"), "loan_id"])


def connected_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts linked by shared clients, and return each account with its group's loan totals.

    Each group is a connected component identified by its minimum account ID. It counts as a single
    risk exposure because its borrowers can draw on each other's funds.
    """
    dispositions = clean_dispositions(spark, source).where(isnotnull("account_id"))
    components = connected_components(_build_account_edges(dispositions)).toDF(
        "account_id", "component"
    )
    loan_totals = (
        clean_loans(spark, source)
        .groupBy("account_id")
        .agg(
            count("*").alias("n_loans"),
            count_if(loan_response() == 0).alias("n_bad_loans"),
            F.sum("amount").alias("loan_amount"),
        )
    )
    members = materialize_scratch_table(
        dispositions.select("account_id")
        .distinct()
        .join(components, "account_id", "left")
        .join(loan_totals, "account_id", "left")
        .withColumn("component", coalesce("component", "account_id")),
        "group-members",
    )
    group_totals = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        count("*").alias("n_accounts"),
        *(zeroifnull(F.sum(name)).alias(name) for name in loan_totals.columns[1:]),
    )
    accounts = members.select("account_id", "component")
    hot_keys = find_hot_keys(accounts, "component")
    return salted_join(accounts, group_totals, "component", left_hot=hot_keys).drop(
        "component"
    )


def _build_account_edges(rights: DataFrame) -> DataFrame:
    """Build edges from each client's accounts to that client's minimum account ID.

    This yields the same connected components as linking all pairs.
    """
    client_accounts = rights.where(isnotnull("client_id")).select(
        "client_id", "account_id"
    )
    id_ranges = client_accounts.groupBy("client_id").agg(
        F.min("account_id").alias("first"), F.max("account_id").alias("last")
    )
    multi_account_clients = id_ranges.where(col("first") < col("last"))
    edges = salted_join(
        client_accounts,
        multi_account_clients,
        "client_id",
        left_hot=find_hot_keys(client_accounts, "client_id"),
    )
    return edges.select("account_id", "first")


QUERIES = (
    loan_status_counts,
    borrower_value_counts,
    class_balance,
    bad_rate_by_segment,
    bad_rate_by_district,
    top_overdrawn_loans,
    connected_account_groups,
)
