"""End-to-end jobs that train and evaluate a random forest on raw tables, and score incoming feeds.

Each job writes its reports as tables under the target directory and returns the main report.
Reports on the raw tables run concurrently with feature engineering.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from creditforge.concurrency import map_concurrently, run_concurrently
from creditforge.operators.forest import (
    LARGE_FOREST,
    SMALL_FOREST,
    Forest,
    ForestSettings,
)
from creditforge.operators.metrics import compare_with_baseline, confusion_matrix
from creditforge.operators.profile import class_distribution, null_audit
from creditforge.operators.splits import TRAIN, random_split, split_sizes
from creditforge.plans.audits import table_shapes
from creditforge.plans.balances import build_balance_history
from creditforge.plans.borrowers import BORROWER_KEY, join_stage_counts
from creditforge.plans.features import (
    DUMMY_FEATURES,
    FORMULA_FEATURES,
    Examples,
    feature_table,
    build_formula_examples,
    select_features,
)
from creditforge.plans.feeds import FEEDS, Feed, rejected_lines
from creditforge.plans.merges import merge_loan_feed, merge_transaction_feed
from creditforge.plans.portfolio import loan_status_counts
from creditforge.plans.scoring import compute_mean_scores, scoring_forest
from creditforge.plans.training import Experiment, held_out, roc_curves, with_auc
from creditforge.sources.bank import CsvBank, Source, open_bank
from creditforge.sources.codes import FINISHED_STATUSES
from creditforge.sources.layouts import (
    ACCOUNT,
    BANK_TABLES,
    CARD,
    CLIENT,
    DISPOSITION,
    LOAN,
    TRANSACTION,
)
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import (
    checkpoint,
    make_unique_path,
    materialize_scratch_table,
)

log = logging.getLogger(__name__)

REPORTED_DECIMALS = 2
_PREDICTION_COLUMNS = ("label", "split", "probability", "prediction")

# A report builder; calling it may trigger Spark jobs eagerly.
Report = Callable[[], DataFrame]


def warehouse_credit_risk_job(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: ForestSettings = SMALL_FOREST,
    features: Sequence[str] = FORMULA_FEATURES,
) -> DataFrame:
    """Train the small forest on warehouse tables and score every complete borrower row.

    Uses the formula encoding and a random 75/25 split; ``test_auc`` is the test set AUC. Writes
    ``loan_status_counts``, ``feature_nulls``, ``set_aside_rows`` and ``predictions``.
    """
    bank = open_bank(spark, source)
    bank.check_schemas([ACCOUNT, CARD, CLIENT, DISPOSITION, LOAN, TRANSACTION])
    write_reports = partial(
        _store_reports, spark, target or make_unique_path(spark, "warehouse-job")
    )

    def write_source_reports() -> dict[str, DataFrame]:
        return write_reports(loan_status_counts=lambda: loan_status_counts(spark, bank))

    def build_predictions(complete_df: DataFrame) -> DataFrame:
        scored_df = _fit_and_predict_formula(complete_df, settings).select(
            *BORROWER_KEY, *_PREDICTION_COLUMNS
        )
        scored_df = checkpoint(scored_df)
        return with_auc(scored_df, "test_auc", held_out(scored_df))

    def write_model_reports() -> dict[str, DataFrame]:
        features_df = select_features(
            feature_table(spark, bank), features, FORMULA_FEATURES
        )
        examples = Examples.of(features_df)
        return write_reports(
            feature_nulls=lambda: null_audit(examples.rows, (*features, "response")),
            set_aside_rows=lambda: examples.set_aside,
            predictions=lambda: build_predictions(examples.complete),
        )

    _, reports = run_concurrently(spark, write_source_reports, write_model_reports)
    return reports["predictions"]


def warehouse_prediction_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: ForestSettings = SMALL_FOREST,
) -> DataFrame:
    """Return the warehouse job's predictions with selected input columns and the raw tree votes.

    Each tree's votes for the bad and good classes sum to one. Writes the test rows to ``target``.
    """
    scored_df = _fit_and_predict_formula(
        Examples.of(feature_table(spark, source)).complete, settings
    )
    input_columns = "birth_number_", "date_acct_", "gen", "amount", "payments"
    vote_columns = col("votes")[0].alias("votes_bad"), col("votes")[1].alias(
        "votes_good"
    )
    output_columns = "label", "split", *vote_columns, "probability", "prediction"
    report_df = materialize_scratch_table(
        scored_df.select(*BORROWER_KEY, *input_columns, *output_columns), "predictions"
    )
    StoredTable(spark, target or make_unique_path(spark, "prediction-report")).replace(
        held_out(report_df)
    )
    return report_df


def file_credit_risk_job(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: ForestSettings = LARGE_FOREST,
    features: Sequence[str] = DUMMY_FEATURES,
) -> DataFrame:
    """Train the large forest on eight CSV exports and compare it with an always-good baseline.

    Uses the dummy matrix and a stratified 75/25 split. Writes ``file_shapes``, ``file_faults``,
    ``join_stages``, ``feature_nulls``, ``class_balance``, ``set_aside_rows``, ``split_sizes``,
    ``tree_stats``, ``feature_importance``, ``roc_curves``, ``confusion_matrix`` and ``metrics``.
    Returns ``metrics``.
    """
    bank = open_bank(spark, source, default_kind=CsvBank)
    bank.check_schemas(BANK_TABLES)
    write_reports = partial(
        _store_reports, spark, target or make_unique_path(spark, "file-job")
    )

    def write_source_reports() -> dict[str, DataFrame]:
        return write_reports(
            file_shapes=lambda: table_shapes(spark, bank),
            join_stages=lambda: join_stage_counts(spark, bank),
            **({"file_faults": bank.faults} if isinstance(bank, CsvBank) else {}),
        )

    def write_model_reports() -> dict[str, DataFrame]:
        return write_reports(
            **_build_experiment_reports(
                spark, Experiment.run(spark, bank, settings, features)
            )
        )

    _, reports = run_concurrently(spark, write_source_reports, write_model_reports)
    return reports["metrics"]


def daily_credit_risk_job(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Merge the loan and transaction feeds and rescore all open loans.

    Uses the forest at ``model_path``; if omitted, the first run trains one on the unmerged tables
    and saves it as ``model``. Maintains the merged ``loans`` and ``transactions`` tables and
    accumulates malformed lines across runs under ``quarantine``. Overwrites and returns ``scores``.
    """
    bank, target = open_bank(spark, source), target or make_unique_path(
        spark, "daily-job"
    )

    def quarantine_rejected_lines(feed: Feed) -> None:
        table = StoredTable(spark, f"{target}/quarantine/{feed.lines.name}")
        rejected_df = rejected_lines(bank.read(feed.lines), feed)
        existing_df = table.create_if_missing(rejected_df.schema).read()
        table.append(rejected_df.join(existing_df, "line_id", "anti"))

    forest, loans, ledger, *_ = run_concurrently(
        spark,
        partial(scoring_forest, spark, bank, target, model_path),
        partial(merge_loan_feed, spark, bank, f"{target}/loans"),
        partial(merge_transaction_feed, spark, bank, f"{target}/transactions"),
        *(partial(quarantine_rejected_lines, feed) for feed in FEEDS),
    )
    is_open = isnull("status") | ~col("status").isin(*FINISHED_STATUSES)
    loans = loans.where(is_open).withColumnRenamed("date", "date_loan")
    loans = materialize_scratch_table(
        build_balance_history(ledger).append_to(loans, "date_loan"), "open-loans"
    )
    loan_date = col("date_loan").alias("date")
    loan_details_df = loans.select(
        "loan_id", "account_id", loan_date, "status", "min6", "max6", "mean6"
    )
    scores = loan_details_df.join(
        compute_mean_scores(loans, None, bank, forest, "loan_id"), "loan_id"
    )
    return StoredTable(spark, f"{target}/scores").replace(scores).read()


def _fit_and_predict_formula(
    complete_df: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Add ``label`` and ``split``, fit a forest on the training split, and score all rows."""
    vectors, feature_names = build_formula_examples(complete_df)
    split_df = vectors.withColumn(
        "split", random_split(BORROWER_KEY, seed=settings.seed)
    )
    forest = Forest.fit(
        split_df.where(col("split") == TRAIN), feature_names, BORROWER_KEY, settings
    )
    return forest.score(split_df, votes=True)


def _build_experiment_reports(
    spark: SparkSession, experiment: Experiment
) -> dict[str, Report]:
    examples = experiment.examples
    forest = experiment.forest
    predictions = checkpoint(experiment.predictions())

    def compute_metrics() -> DataFrame:
        metrics_df = compare_with_baseline(
            predictions, "probability", "label", "prediction"
        )
        rounded_columns = {
            name: F.round(name, REPORTED_DECIMALS) for name in metrics_df.columns[1:]
        }
        return metrics_df.withColumns(rounded_columns)

    return {
        "metrics": compute_metrics,
        "roc_curves": lambda: roc_curves(held_out(predictions)),
        "feature_nulls": lambda: null_audit(
            examples.rows, (*forest.feature_names, "response")
        ),
        "class_balance": lambda: class_distribution(
            examples.rows, "response", n_loans="loan_id"
        ),
        "set_aside_rows": lambda: examples.set_aside,
        "split_sizes": lambda: split_sizes(predictions, "label"),
        "tree_stats": lambda: forest.tree_stats(spark),
        "feature_importance": lambda: forest.importances(spark),
        "confusion_matrix": lambda: confusion_matrix(
            held_out(predictions), "label", "prediction"
        ),
    }


def _store_reports(
    spark: SparkSession, target: str, **reports: Report
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return StoredTable(spark, f"{target}/{name}").replace(reports[name]()).read()

    stored_reports = dict(
        zip(reports, map_concurrently(spark, write_report, reports), strict=True)
    )
    log.info("stored %s under %s", ", ".join(reports), target)
    return stored_reports


QUERIES = (
    warehouse_credit_risk_job,
    warehouse_prediction_report,
    file_credit_risk_job,
    daily_credit_risk_job,
)
