"""Train/test splits, random forest training and model evaluation on borrower rows.

The default ``settings`` use 100 trees with a maximum depth of 10, and seed 42 for both the split
and the forest. All 34 features are used unless ``features`` specifies a subset.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditforge.concurrency import map_concurrently
from creditforge.functions.dates import epoch_seconds
from creditforge.operators.encoding import feature_array
from creditforge.operators.forest import (
    LARGE_FOREST,
    SMALL_FOREST,
    Forest,
    ForestSettings,
)
from creditforge.operators.metrics import (
    compare_with_baseline,
    confusion_matrix,
    roc_auc,
    roc_points,
)
from creditforge.operators.reshape import union_all
from creditforge.operators.splits import (
    TEST,
    TRAIN,
    random_fold,
    random_split,
    split_sizes,
    stratified_split,
)
from creditforge.plans.balances import BALANCE_STATISTICS
from creditforge.plans.borrowers import BORROWER_KEY, loan_clients
from creditforge.plans.features import (
    DUMMY_FEATURES,
    Examples,
    borrower_flags,
    build_matrix_examples,
    select_features,
)
from creditforge.sources.bank import Source
from creditforge.sources.workspace import checkpoint, make_unique_path

log = logging.getLogger(__name__)

# Loans granted on or after this date form the holdout set for out-of-time backtests.
BACKTEST_START = date(1998, 1, 1)
FEATURE_SETS = {
    "all": DUMMY_FEATURES,
    "no_gender": tuple(name for name in DUMMY_FEATURES if name != "gender"),
    "no_balances": tuple(
        name for name in DUMMY_FEATURES if name not in BALANCE_STATISTICS
    ),
}


@dataclass(frozen=True)
class Experiment:
    """A random forest fitted on a stratified training split of the dummy-encoded feature matrix."""

    examples: Examples
    split: DataFrame
    forest: Forest

    @classmethod
    def run(
        cls,
        spark: SparkSession,
        source: Source,
        settings: ForestSettings = LARGE_FOREST,
        features: Sequence[str] = DUMMY_FEATURES,
    ) -> Self:
        """Build the features and train the forest. The result can be reused across reports."""
        return cls.on(
            build_matrix_examples(spark, source, features), settings, features
        )

    @classmethod
    def on(
        cls, examples: Examples, settings: ForestSettings, features: Sequence[str]
    ) -> Self:
        """Train on precomputed examples, which may contain a superset of ``features``."""
        vectors = assemble_labelled_vectors(examples.complete, features)
        split_df = stratified_split(vectors, "label", BORROWER_KEY, seed=settings.seed)
        train_df = split_df.where(col("split") == TRAIN)
        return cls(
            examples, split_df, Forest.fit(train_df, features, BORROWER_KEY, settings)
        )

    def predictions(self) -> DataFrame:
        """Return every example with its label, split, probability and prediction."""
        return self.forest.score(self.split)


def assemble_labelled_vectors(
    matrix: DataFrame, features: Sequence[str] = DUMMY_FEATURES
) -> DataFrame:
    """Convert complete feature matrix rows to key, ``features`` array and ``label`` columns."""
    selected_df = select_features(matrix, features, DUMMY_FEATURES)
    vector = feature_array(features).alias("features")
    label = col("response").alias("label")
    return selected_df.select(*BORROWER_KEY, vector, label)


def held_out(predictions: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return predictions.where(col("split") == TEST)


def roc_curves(predictions: DataFrame) -> DataFrame:
    """Return ROC points for the ``model`` and for a ``baseline`` with a constant score of 1."""
    scores = {"model": col("probability"), "baseline": lit(1.0)}
    return union_all(
        roc_points(predictions.withColumn("score", score), "score", "label")
        .select(lit(curve).alias("curve"), "*")
        .drop("precision")
        for curve, score in scores.items()
    )


def with_auc(
    predictions: DataFrame, name: str, eval_df: DataFrame | None = None
) -> DataFrame:
    """Add a constant column with the ROC AUC of ``eval_df``, which defaults to all predictions."""
    eval_df = predictions if eval_df is None else eval_df
    auc = roc_auc(eval_df, "probability", "label").first().auc
    log.info("%s: %s", name, auc)
    return predictions.withColumn(name, lit(auc).cast("double"))


def split_random(spark: SparkSession, source: Source) -> DataFrame:
    """Randomly split borrower rows 75/25 at the row level."""
    borrowers = loan_clients(spark, source)
    return borrowers.select(*BORROWER_KEY, random_split(BORROWER_KEY).alias("split"))


def split_by_loan(spark: SparkSession, source: Source) -> DataFrame:
    """Split borrower rows 75/25, grouped by loan to prevent leakage between train and test."""
    borrowers = loan_clients(spark, source)
    return borrowers.select(*BORROWER_KEY, random_split(["loan_id"]).alias("split"))


def split_stratified(spark: SparkSession, source: Source) -> DataFrame:
    """Split labelled borrower rows exactly 75/25 within each class and log the split sizes."""
    borrowers = checkpoint(
        borrower_flags(spark, source).select(*BORROWER_KEY, "response")
    )
    return stratified_split(borrowers, "response", BORROWER_KEY)


def stratified_split_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows labelled good and bad in each split from :func:`split_stratified`."""
    return split_sizes(split_stratified(spark, source), "response")


def forest_predictions(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = LARGE_FOREST,
    features: Sequence[str] = DUMMY_FEATURES,
) -> DataFrame:
    """Return the predicted probability and class for every row of a stratified 75/25 split."""
    return Experiment.run(spark, source, settings, features).predictions()


def forest_tree_stats(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = LARGE_FOREST,
    features: Sequence[str] = DUMMY_FEATURES,
) -> DataFrame:
    """Return the size and depth of each tree, along with the averages across the forest."""
    return Experiment.run(spark, source, settings, features).forest.tree_stats(spark)


def forest_feature_importance(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = LARGE_FOREST,
    features: Sequence[str] = DUMMY_FEATURES,
) -> DataFrame:
    """Rank the forest's features by importance and flag the top 20."""
    importances = Experiment.run(spark, source, settings, features).forest.importances(
        spark
    )
    return importances.withColumn("top20", col("position") <= 20)


def forest_confusion_matrix(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = LARGE_FOREST,
    features: Sequence[str] = DUMMY_FEATURES,
) -> DataFrame:
    """Return the test set confusion matrix as counts and proportions per true class."""
    predictions = held_out(
        Experiment.run(spark, source, settings, features).predictions()
    )
    return confusion_matrix(predictions, "label", "prediction")


def forest_roc_curve(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = LARGE_FOREST,
    features: Sequence[str] = DUMMY_FEATURES,
) -> DataFrame:
    """Return all test set ROC points for the forest and a baseline that always predicts good."""
    predictions = Experiment.run(spark, source, settings, features).predictions()
    return roc_curves(checkpoint(held_out(predictions)))


def forest_metrics(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = LARGE_FOREST,
    features: Sequence[str] = DUMMY_FEATURES,
) -> DataFrame:
    """Return unrounded recall, precision and ROC AUC for the baseline and the train/test splits."""
    predictions = checkpoint(
        Experiment.run(spark, source, settings, features).predictions()
    )
    return compare_with_baseline(predictions, "probability", "label", "prediction")


def forest_feature_choice(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: ForestSettings = LARGE_FOREST,
    feature_sets: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run a feature ablation, training one forest per feature set on the same rows and split.

    The default sets are all features, all except gender, and all except the balance statistics.
    Each forest is saved under the name of its feature set for use by the scoring jobs.
    """
    target = target or make_unique_path(spark, "forests")
    examples, feature_sets = build_matrix_examples(spark, source), dict(
        feature_sets or FEATURE_SETS
    )

    def evaluate_feature_set(name: str) -> DataFrame:
        experiment = Experiment.on(examples, settings, feature_sets[name])
        forest = experiment.forest
        if forest.model:
            forest.save(spark, f"{target}/{name}")
            forest = Forest.load(spark, f"{target}/{name}")
        scores = checkpoint(forest.score(experiment.split))
        metadata = {
            "feature_set": lit(name),
            "n_features": lit(len(forest.feature_names)),
        }
        return with_auc(scores, "test_auc", held_out(scores)).withColumns(metadata)

    results = union_all(map_concurrently(spark, evaluate_feature_set, feature_sets))
    result_columns = "n_features", "label", "split", "probability", "test_auc"
    return results.select("feature_set", *BORROWER_KEY, *result_columns)


def forest_cross_validation(
    spark: SparkSession,
    source: Source,
    n_folds: int = 4,
    features: Sequence[str] = DUMMY_FEATURES,
) -> DataFrame:
    """Return out-of-fold probabilities and ROC AUC for the small and large forests.

    Folds are grouped by loan to prevent leakage between clients who share a loan. Features are
    computed once, and all forests are trained concurrently.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    examples = assemble_labelled_vectors(
        build_matrix_examples(spark, source, features).complete, features
    )
    examples = examples.withColumn("fold", random_fold(["loan_id"], n_folds))

    def cross_validate(settings: ForestSettings) -> DataFrame:
        def score_fold(fold: int) -> DataFrame:
            is_holdout = col("fold") == fold
            forest = Forest.fit(
                examples.where(~is_holdout), features, BORROWER_KEY, settings
            )
            return checkpoint(forest.score(examples.where(is_holdout)))

        scores = union_all(map_concurrently(spark, score_fold, range(n_folds)))
        return with_auc(scores, "cv_auc").withColumn("n_trees", lit(settings.n_trees))

    results = union_all(
        map_concurrently(spark, cross_validate, (SMALL_FOREST, LARGE_FOREST))
    )
    return results.select(
        *BORROWER_KEY, "n_trees", "label", "fold", "probability", "cv_auc"
    )


def forest_out_of_time_backtest(
    spark: SparkSession,
    source: Source,
    start: date = BACKTEST_START,
    settings: ForestSettings = LARGE_FOREST,
    features: Sequence[str] = DUMMY_FEATURES,
) -> DataFrame:
    """Train a forest on loans granted before ``start`` and score those granted on or after it."""
    matrix = build_matrix_examples(
        spark, source, sorted({*features, "date_loan"})
    ).complete
    is_train = col("date_loan") < epoch_seconds(lit(start))
    train_df = assemble_labelled_vectors(matrix.where(is_train), features)
    test_df = assemble_labelled_vectors(matrix.where(~is_train), features)
    predictions = checkpoint(
        Forest.fit(train_df, features, BORROWER_KEY, settings).score(test_df)
    )
    n_train = lit(train_df.count()).cast("bigint").alias("n_train")
    scored_df = predictions.select(
        *BORROWER_KEY, "label", n_train, "probability", "prediction"
    )
    return with_auc(scored_df, "test_auc")


QUERIES = (
    split_random,
    split_by_loan,
    split_stratified,
    stratified_split_sizes,
    forest_predictions,
    forest_tree_stats,
    forest_feature_importance,
    forest_confusion_matrix,
    forest_roc_curve,
    forest_metrics,
    forest_feature_choice,
    forest_cross_validation,
    forest_out_of_time_backtest,
)
