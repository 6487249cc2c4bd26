"""Train and save a model, then score existing and proposed loans in separate runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    forall,
    isnull,
    lit,
    try_divide,
    when,
)

from creditforge.functions.numbers import nan_to_null
from creditforge.operators.encoding import feature_array
from creditforge.operators.forest import (
    LARGE_FOREST,
    Forest,
    ForestSettings,
    NoTrainingExamplesError,
    predicted_class,
)
from creditforge.operators.lookback import Lookback
from creditforge.operators.reshape import project
from creditforge.plans.balances import (
    build_balance_history,
    read_transactions_for_loan_windows,
)
from creditforge.plans.borrowers import BORROWER_KEY, read_loans
from creditforge.plans.cleaning import clean_accounts, loan_response
from creditforge.plans.features import (
    DUMMY_FEATURES,
    to_dummy_matrix,
    build_borrower_features,
    build_matrix_examples,
)
from creditforge.plans.training import assemble_labelled_vectors
from creditforge.sources.bank import Source
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import make_unique_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProposedLoan:
    """The terms of a loan that has not been granted; ``duration`` is in months."""

    loan_date: date = date(1998, 12, 31)
    amount: int = 144_000
    duration: int = 36
    payments: float = 4_000.0


def train_and_save_forest(
    spark: SparkSession,
    source: Source,
    model_path: str,
    settings: ForestSettings = LARGE_FOREST,
    features: Sequence[str] = DUMMY_FEATURES,
) -> Forest:
    """Train a forest on all complete labelled rows, and save it with its feature names.

    Raises ``NoTrainingExamplesError`` if there are no such rows, leaving any saved model unchanged.
    """
    vectors = assemble_labelled_vectors(
        build_matrix_examples(spark, source, features).complete, features
    )
    forest = Forest.fit(vectors, features, BORROWER_KEY, settings)
    forest.save(spark, model_path)
    return forest


def scoring_forest(
    spark: SparkSession,
    source: Source,
    target: str,
    model_path: str | None,
    retrain: bool = False,
) -> Forest:
    """Load the forest from ``model_path``, defaulting to ``model`` under ``target``.

    The default model is trained first if it is missing or ``retrain`` is set. With no training
    examples and no previously saved model, nothing is saved and all predictions are null.
    """
    if model_path is not None:
        return Forest.load(spark, model_path)
    default_path = f"{target}/model"
    if retrain or not Forest.is_saved(spark, default_path):
        try:
            train_and_save_forest(spark, source, default_path)
        except NoTrainingExamplesError as error:
            log.warning("%s", error)
    if Forest.is_saved(spark, default_path):
        return Forest.load(spark, default_path)
    return Forest(None, DUMMY_FEATURES, LARGE_FOREST.n_trees)


def score_matrix(matrix: DataFrame, forest: Forest, *keep: str) -> DataFrame:
    """Return the ``keep`` columns with ``scorable``, ``probability`` and ``prediction``.

    Features are selected by the names saved with the forest. Rows with missing features are
    retained with null scores: they are scored as zero vectors and then masked, which avoids
    scanning the matrix twice.
    """
    vectors = matrix.select(
        *keep, feature_array(forest.feature_names).alias("features")
    )
    is_scorable = forall("features", lambda value: nan_to_null(value).isNotNull())
    zero_vector = array_repeat(lit(0.0), len(forest.feature_names))
    filled_features = when(col("scorable"), col("features")).otherwise(zero_vector)
    input_df = vectors.withColumn("scorable", is_scorable).withColumn(
        "features", filled_features
    )
    score_columns = ("probability", "prediction")
    masked_scores = {name: when(col("scorable"), col(name)) for name in score_columns}
    return forest.score(input_df).withColumns(masked_scores)


def score_loans(
    loans: DataFrame,
    history: Lookback | None,
    source: Source,
    forest: Forest,
    *keep: str,
) -> DataFrame:
    """Score the borrower rows of the given loans with :func:`score_matrix`.

    If ``history`` is None, ``loans`` must already contain the balance statistics.
    """
    features_df = build_borrower_features(loans, history, source)
    return score_matrix(to_dummy_matrix(features_df, *keep), forest, *keep)


def compute_mean_scores(
    loans: DataFrame,
    history: Lookback | None,
    source: Source,
    forest: Forest,
    *key: str,
) -> DataFrame:
    """Aggregate borrower scores per loan: ``n_scorable``, mean ``probability`` and ``prediction``.

    Loans with no scorable borrower rows get a count of 0 and null scores.
    """
    scores = score_loans(loans, history, source, forest, *key).drop("prediction")
    n_scorable = count_if("scorable")
    # Sum as decimals so that the mean does not depend on row order.
    probability_sum = F.sum(col("probability").cast("decimal(19,18)")).cast("double")
    return (
        scores.unionByName(loans.select(*key), allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            n_scorable.alias("n_scorable"),
            try_divide(probability_sum, n_scorable).alias("probability"),
        )
        .withColumn("prediction", predicted_class(col("probability")))
    )


def score_unrated_loans(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score unlabelled loans and write the predictions to ``scores``.

    Uses the forest at ``model_path``; if omitted, first trains one and saves it as ``model``.
    """
    target = target or make_unique_path(spark, "loan-scores")
    forest = scoring_forest(spark, source, target, model_path, retrain=True)
    unlabelled_df = read_loans(spark, source).where(isnull(loan_response()))
    scores = score_loans(
        unlabelled_df,
        _build_history_for_loans(unlabelled_df, source),
        source,
        forest,
        *BORROWER_KEY,
    )
    return StoredTable(spark, f"{target}/scores").replace(scores).read()


def loan_eligibility_job(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    model_path: str | None = None,
    proposal: ProposedLoan = ProposedLoan(),
) -> DataFrame:
    """Score a proposed loan for the holders of every account and write the results to ``scores``.

    Uses the forest at ``model_path``; if omitted, the first run trains one on the existing loans
    and saves it as ``model``. Only the last 180 days of the ledger are read for scoring.
    """
    target = target or make_unique_path(spark, "eligibility")
    forest = scoring_forest(spark, source, target, model_path)
    loans = project(
        clean_accounts(spark, source),
        account_id="account_id",
        date_loan=lit(proposal.loan_date),
        amount=lit(proposal.amount),
        duration=lit(proposal.duration),
        payments=lit(proposal.payments),
        status=lit(None).cast("string"),
    )
    output_columns = "account_id", "disp_id", "card_id", "client_id", "min6"
    scores = score_loans(
        loans, _build_history_for_loans(loans, source), source, forest, *output_columns
    )
    return StoredTable(spark, f"{target}/scores").replace(scores).read()


def _build_history_for_loans(loans: DataFrame, source: Source) -> Lookback:
    return build_balance_history(read_transactions_for_loan_windows(loans, source))


QUERIES = (score_unrated_loans, loan_eligibility_job)
