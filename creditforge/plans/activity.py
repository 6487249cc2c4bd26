"""Reports over the full transaction history. Each uses a single shuffle of partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
    year,
)

from creditforge.functions.dates import format_year_month
from creditforge.functions.numbers import nan_to_null
from creditforge.functions.text import unquote
from creditforge.operators.reshape import constant_rows, project
from creditforge.operators.summaries import (
    count_where,
    min_max_mean,
    money_sum,
    summarise,
)
from creditforge.plans.balances import BALANCE_COLUMNS
from creditforge.plans.cleaning import clean_transactions
from creditforge.sources.bank import Source, open_bank
from creditforge.sources.codes import REMITTANCE
from creditforge.sources.layouts import ORDER, TRANSACTION

WHOLE_PERIOD = "all"
QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Sketches keep 2**14 hashes: exact up to that many values, about 0.8% standard error beyond.
SKETCH_SIZE_BITS = 14


def account_balance_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's minimum, maximum and mean balance over its full history."""
    summary = count_where("n_rows", lit(True)) + min_max_mean(col("balance"))
    columns = {"n_rows": "n_rows", **BALANCE_COLUMNS}
    return summarise(
        clean_transactions(spark, source), ["account_id"], summary, columns
    )


def orders_vs_remittances(spark: SparkSession, source: Source) -> DataFrame:
    """Compare standing orders with actual remittances, per account and raw payment code.

    Null accounts or codes match each other. Grouping the union of both sides does this in one
    shuffle, whereas a null-safe outer join of two aggregates takes four.
    """
    bank = open_bank(spark, source)

    def select_payments(
        df: DataFrame, code_col: str, amount_col: str, is_order: bool
    ) -> DataFrame:
        return project(
            df,
            account_id="ac_id",
            code=unquote(col(code_col)),
            amount=nan_to_null(col(amount_col)),
            is_order=lit(is_order),
        )

    transfers = bank.read(TRANSACTION).where(unquote(col("mode_of_txn")) == REMITTANCE)
    remittances = select_payments(
        transfers, "tranaction_characterization", "txn_amt", is_order=False
    )
    orders = select_payments(
        bank.read(ORDER), "pymt_characterization", "amt", is_order=True
    )
    is_order = col("is_order")
    amount = col("amount")
    summary = (
        count_where("n_orders", is_order)
        + money_sum("order_amount", when(is_order, amount))
        + count_where("n_remittances", ~is_order)
        + money_sum("remitted_amount", when(~is_order, amount))
    )
    return summarise(orders.union(remittances), ["account_id", "code"], summary)


def approx_distinct_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct accounts and external counterparties per month and across ``all`` months.

    The overall row merges the monthly sketches instead of rescanning the transactions. Theta
    sketches keep the smallest hashes, so estimates are unaffected by row order or duplicates.
    """
    transactions = clean_transactions(spark, source).where(isnotnull("date"))
    partner = when(
        isnotnull("bank") & isnotnull("account"), xxhash64("bank", "account")
    )
    sketch_inputs = {"n_accounts": col("account_id"), "n_partners": partner}
    monthly = transactions.groupBy(trunc("date", "month").alias("month")).agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_agg(value, SKETCH_SIZE_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    periods = array(format_year_month(col("month")), lit(WHOLE_PERIOD))
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_SIZE_BITS)).alias(name)
        for name in sketch_inputs
    )
    default_total = constant_rows(spark, ["period", "n_rows"], [(WHOLE_PERIOD, 0)])
    sketches = monthly.withColumn("period", explode(periods))
    sketches = sketches.unionByName(default_total, allowMissingColumns=True)
    return sketches.groupBy("period").agg(F.sum("n_rows").alias("n_rows"), *estimates)


def approx_balance_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate balance quantiles per year to monitor drift in the feature inputs."""
    balances = clean_transactions(spark, source).where(isnotnull("date"))
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    yearly = balances.groupBy(year("date").alias("year")).agg(
        count("balance").alias("n_balances"),
        percentile_approx("balance", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    by_percent = map_from_arrays(lit(list(QUANTILE_PERCENTS)), "quantiles")
    exploded = yearly.select("*", explode(by_percent).alias("percent", "balance"))
    return exploded.select("year", "percent", "n_balances", "balance")


QUERIES = (
    account_balance_stats,
    orders_vs_remittances,
    approx_distinct_accounts,
    approx_balance_quantiles,
)
