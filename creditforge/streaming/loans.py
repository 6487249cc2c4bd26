"""Streaming job that scores incoming loan files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditforge.concurrency import run_concurrently
from creditforge.plans.balances import build_balance_history
from creditforge.plans.cleaning import clean_transactions
from creditforge.plans.feeds import LOAN_FEED, accepted_rows
from creditforge.plans.scoring import compute_mean_scores, scoring_forest
from creditforge.sources.bank import Source, open_bank
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import make_unique_path
from creditforge.streaming.runner import StreamOptions, read_stream, cached, run_stream

_LINE_SCORES_DDL = "line_id bigint, loan_id bigint, n_scored bigint, probability double, prediction int"


def stream_score_loans(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
    model_path: str | None = None,
) -> DataFrame:
    """Write one prediction per well-formed loan line, averaged over its borrower rows.

    Uses the random forest at ``model_path``; without one, the first run trains it and saves it as
    ``model``. Transactions are read once at startup and aggregated into daily totals sorted by
    account. Each micro-batch reads only the totals for its own accounts. Restart the stream to pick
    up newer transactions.
    """
    bank, target = open_bank(spark, source), target or make_unique_path(
        spark, "loan-score-stream"
    )
    model, history = run_concurrently(
        spark,
        lambda: scoring_forest(spark, bank, target, model_path),
        build_balance_history(clean_transactions(spark, bank)).stored_by_key,
    )

    def write_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() == batch_id:
            return
        with cached(batch_df.withColumnRenamed("date", "date_loan")) as loans_df:
            scores_df = compute_mean_scores(
                loans_df, history.of_keys(loans_df), bank, model, "line_id", "loan_id"
            )
            table.append(
                scores_df.withColumnRenamed("n_scorable", "n_scored"), batch=batch_id
            )

    stream_df = accepted_rows(
        read_stream(spark, bank, LOAN_FEED.lines, pace), LOAN_FEED
    )
    return run_stream(stream_df, write_batch, target, pace, _LINE_SCORES_DDL)


QUERIES = (stream_score_loans,)
