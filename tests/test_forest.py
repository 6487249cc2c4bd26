"""Test random forest accuracy, determinism, persistence and degenerate training sets."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, col, desc, when

from creditforge.operators.forest import SMALL_FOREST, Forest, NoTrainingExamplesError
from tests.support import assert_same_rows, make_df, pairwise_auc, stopping

FEATURE_NAMES = ("signal", "noise", "constant")


def examples(spark, ids) -> DataFrame:
    """Build labelled examples where ``signal`` is the only predictive feature."""
    rng = random.Random(1)
    values = [(n, n % 2, rng.gauss(n % 2, 0.3), rng.random(), 7.0) for n in ids]
    df = make_df(
        spark, "id int, label int, signal double, noise double, constant double", values
    )
    return df.select("id", "label", array(*FEATURE_NAMES).alias("features"))


def fit(rows: DataFrame) -> Forest:
    return Forest.fit(rows, FEATURE_NAMES, ["id"], SMALL_FOREST)


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    return examples(spark, range(2_400))


@pytest.fixture(scope="module")
def forest(rows) -> Forest:
    return fit(rows.where("id < 2000"))


def test_forest_generalises_to_holdout_rows(forest, rows):
    predictions = forest.score(rows.where("id >= 2000")).collect()
    assert pairwise_auc((row.probability, row.label) for row in predictions) > 0.97
    assert all(row.prediction == (row.probability > 0.5) for row in predictions)


def test_predictive_feature_has_highest_importance(spark, forest):
    importances = forest.importances(spark).orderBy("position").collect()
    assert tuple(row.feature for row in importances) == FEATURE_NAMES
    assert importances[0].importance > 0.9 and importances[2].importance == 0


def test_fit_is_independent_of_row_order_and_partitioning(forest, rows):
    retrained_forest = fit(
        rows.where("id < 2000").repartition(5).sortWithinPartitions(desc("id"))
    )
    assert retrained_forest.score(rows).collect() == forest.score(rows).collect()


def test_save_is_atomic_and_round_trip_preserves_scores(spark, forest, rows, tmp_path):
    path = f"{tmp_path}/model"
    with stopping("model"):
        forest.save(spark, path)
    assert not Forest.is_saved(spark, path)
    with pytest.raises(FileNotFoundError):
        Forest.load(spark, path)
    forest.save(spark, path)
    loaded_forest = Forest.load(spark, path)
    assert loaded_forest.feature_names == FEATURE_NAMES
    assert loaded_forest.score(rows).collect() == forest.score(rows).collect()


def test_fit_handles_infinite_feature_values(rows):
    signed_infinity = when(col("label") == 1, math.inf).otherwise(-math.inf)
    train_df = rows.where("id < 50").withColumn(
        "features", array_repeat(signed_infinity, len(FEATURE_NAMES))
    )
    assert all(
        row.probability == row.label for row in fit(train_df).score(train_df).collect()
    )


def test_forest_fit_on_empty_data_does_not_overwrite_saved_model(
    spark, forest, rows, tmp_path
):
    forest.save(spark, str(tmp_path))
    with pytest.raises(NoTrainingExamplesError):
        fit(examples(spark, [])).save(spark, str(tmp_path))
    assert (
        Forest.load(spark, str(tmp_path)).score(rows).collect()
        == forest.score(rows).collect()
    )


@pytest.mark.parametrize(
    ("ids", "expected"),
    [([], (None, None)), ([1], (1.0, 1)), ([0, 2, 4], (0.0, 0))],
    ids=["none", "one", "one-class"],
)
def test_degenerate_training_set_produces_constant_model(spark, rows, ids, expected):
    constant_forest = fit(examples(spark, ids))
    scores_df = (
        constant_forest.score(rows).select("probability", "prediction").distinct()
    )
    assert_same_rows(scores_df.collect(), [expected])
    assert {row.importance for row in constant_forest.importances(spark).collect()} == {
        0.0
    }
    assert {row[1:] for row in constant_forest.tree_stats(spark).collect()} == {
        (1, 0, 1, 0)
    }
