"""Single-feature and rule-based baselines for classifying loans as good or bad.

These serve as benchmarks for the random forest and show which lookback horizons are worth computing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from creditforge.operators.lookback import SIX_HORIZONS, Lookback
from creditforge.operators.metrics import (
    approximate_roc_auc,
    compare_with_baseline,
    confusion_matrices,
    roc_auc,
    roc_auc_per_feature,
    roc_points,
)
from creditforge.operators.reshape import project
from creditforge.operators.splits import TEST, TRAIN
from creditforge.operators.summaries import min_max_decimal_mean
from creditforge.plans.balances import (
    BALANCE_STATISTICS,
    get_loans_with_balance_statistics,
)
from creditforge.plans.borrowers import read_loans
from creditforge.plans.cleaning import clean_loans, clean_transactions, loan_response
from creditforge.plans.features import LOAN_TERMS
from creditforge.plans.training import BACKTEST_START
from creditforge.sources.bank import Source
from creditforge.sources.workspace import checkpoint

_CLASS_COUNT_COLUMNS = {"n_positive": "n_good", "n_negative": "n_bad"}


def roc_auc_exact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC of a baseline that ranks smaller loans as lower risk."""
    auc_df = roc_auc(_score_by_loan_size(spark, source), "score", "label")
    return auc_df.withColumnsRenamed(_CLASS_COUNT_COLUMNS)


def roc_auc_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate :func:`roc_auc_exact` to within 0.004 in a single pass without sorting."""
    auc_df = approximate_roc_auc(_score_by_loan_size(spark, source), "score", "label")
    return auc_df.withColumnsRenamed(_CLASS_COUNT_COLUMNS)


def roc_curve_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return the true and false positive rates and precision at every loan amount threshold."""
    return roc_points(_score_by_loan_size(spark, source), "score", "label")


def overdraft_rule_metrics(
    spark: SparkSession, source: Source, start: date = BACKTEST_START
) -> DataFrame:
    """Return recall, precision and ROC AUC for the 180-day no-overdraft rule.

    The rule predicts a good loan if the account had no overdraft in that window. Loans granted on
    or after ``start`` form the test split, and earlier loans form the training split.
    """
    loans = project(
        get_loans_with_balance_statistics(spark, source, ["min"]),
        label=loan_response(),
        score="min6",
        prediction=_never_overdrawn(6),
        split=when(col("date_loan") < start, TRAIN).otherwise(TEST),
    )
    scored_df = checkpoint(loans.dropna(subset=["label", "score"]))
    return compare_with_baseline(scored_df, "score", "label", "prediction")


def overdraft_rule_confusion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the no-overdraft rule's confusion matrix per horizon, as counts and proportions."""
    loans = get_loans_with_balance_statistics(spark, source, ["min"]).withColumn(
        "response", loan_response()
    )
    rules = {horizon: _never_overdrawn(horizon) for horizon in SIX_HORIZONS}
    confusion_df = confusion_matrices(loans, "response", rules, "horizon")
    return confusion_df.withColumnRenamed("n_rows", "n_loans").drop("label_rows")


def lookback_feature_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Return the univariate ROC AUC of each balance statistic and loan term.

    Means use decimal arithmetic so that equal means tie exactly.
    """
    summary = min_max_decimal_mean(col("balance"))
    lookback = Lookback(clean_transactions(spark, source), summary, "account_id")
    loans = read_loans(spark, source).withColumn("response", loan_response())
    features_df = lookback.append_to(loans, "date_loan")
    auc_df = roc_auc_per_feature(
        features_df, (*BALANCE_STATISTICS, *LOAN_TERMS), "response"
    )
    return auc_df.withColumnsRenamed(_CLASS_COUNT_COLUMNS)


def _score_by_loan_size(spark: SparkSession, source: Source) -> DataFrame:
    score = -col("amount").cast("bigint")
    return project(clean_loans(spark, source), score=score, label=loan_response())


def _never_overdrawn(horizon: int) -> Column:
    return (col(f"min{horizon}") >= 0).cast("int")


QUERIES = (
    roc_auc_exact,
    roc_auc_approx,
    roc_curve_points,
    overdraft_rule_metrics,
    overdraft_rule_confusion,
    lookback_feature_auc,
)
