"""Test classifier metrics against hand-computed values, their definitions and Spark's evaluator."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, lit

from creditforge.operators.metrics import (
    approximate_roc_auc,
    compare_with_baseline,
    confusion_matrix,
    roc_auc,
    roc_auc_per_feature,
    roc_points,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    make_df,
    pairwise_auc,
    settings,
)

DDL = "score double, label int"
EXAMPLE_SCORES = [(0.9, 1), (0.8, 1), (0.8, 0), (0.3, 1), (0.1, 0)]
INVALID_SCORES = [(None, 1), (math.nan, 0), (0.5, None)]


def generate_scores(n_rows: int, seed: int) -> list[tuple[float, int]]:
    """Generate scores correlated with the label, about a third tied, plus a few edge cases."""
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.8) for _ in range(n_rows)]
    samples = [
        (0.5 if rng.random() < 1 / 3 else rng.gauss(label, 1), label)
        for label in labels
    ]
    return [*samples, (math.inf, 0), (-math.inf, 1), (0.0, 1), (-0.0, 0)]


def test_roc_points_group_tied_scores(spark):
    points = roc_points(
        make_df(spark, DDL, EXAMPLE_SCORES + INVALID_SCORES), "score", "label"
    )
    assert points.columns == [
        "point",
        "threshold",
        "tp",
        "fp",
        "tpr",
        "fpr",
        "precision",
    ]
    expected = [
        (0, None, 0, 0, 0.0, 0.0, 0.0),
        (1, 0.9, 1, 0, 1 / 3, 0.0, 1.0),
        (2, 0.8, 2, 1, 2 / 3, 0.5, 2 / 3),
        (3, 0.3, 3, 1, 1.0, 0.5, 0.75),
        (4, 0.1, 3, 2, 1.0, 1.0, 0.6),
    ]
    assert_same_rows(points.collect(), expected)


def test_auc_counts_ties_as_half(spark):
    auc_df = roc_auc(
        make_df(spark, DDL, EXAMPLE_SCORES + INVALID_SCORES), "score", "label"
    )
    assert auc_df.collect() == [(3, 2, 0.75)]


def test_auc_across_partitions_matches_pairwise_trapezoid_and_evaluator(spark):
    scored = generate_scores(1_500, seed=1)
    df = make_df(spark, DDL, scored)
    with settings(spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "11"}):
        auc = roc_auc(df, "score", "label").first().auc
        points = roc_points(df, "score", "label").orderBy("point").collect()
    trapezoid_auc = sum(
        (b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in pairwise(points)
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    zero_normalized_df = df.withColumn("score", col("score") + 0.0)
    assert [point.point for point in points] == list(range(len(dict(scored)) + 1))
    for expected in (
        pairwise_auc(scored),
        trapezoid_auc,
        evaluator.evaluate(zero_normalized_df),
    ):
        assert auc == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("area_of", [roc_auc, approximate_roc_auc])
@pytest.mark.parametrize("sizes", [(0, 0), (2, 0), (0, 2)])
def test_auc_is_null_without_both_classes(spark, area_of, sizes):
    df = make_df(
        spark, DDL, [(0.5, 1)] * sizes[0] + [(0.5, 0)] * sizes[1] + INVALID_SCORES
    )
    assert area_of(df, "score", "label").collect() == [(*sizes, None)]


@pytest.mark.parametrize(
    "scored",
    [
        EXAMPLE_SCORES,
        generate_scores(4_000, seed=2),
        [(1.0, n % 2) for n in range(100)],
        [(float(n), 1) for n in range(20_000)] + [(6_000.5, 0)],
    ],
    ids=["tiny", "mixed", "all-tied", "one-negative"],
)
def test_approximate_auc_is_within_error_bound(spark, scored):
    estimate = approximate_roc_auc(
        make_df(spark, DDL, scored), "score", "label"
    ).first()
    assert estimate.n_positive + estimate.n_negative == len(scored)
    assert estimate.auc == pytest.approx(pairwise_auc(scored), abs=1.5 / 400)


def test_auc_per_feature_includes_all_null_features(spark):
    df = make_df(spark, DDL, EXAMPLE_SCORES)
    df = df.withColumns({"reverse": -col("score"), "blank": lit(None).cast("int")})
    auc_df = roc_auc_per_feature(df, ["score", "reverse", "blank"], "label")
    expected = [("score", 3, 2, 0.75), ("reverse", 3, 2, 0.25), ("blank", 0, 0, None)]
    assert_same_rows(auc_df.collect(), expected)


def test_compares_model_with_all_positive_baseline(spark):
    scored = [(*row, "test") for row in EXAMPLE_SCORES] + [(0.2, 0, "train")]
    df = make_df(spark, f"{DDL}, split string", scored)
    df = df.withColumn("prediction", (col("score") > 0.5).cast("int"))
    expected = [
        ("recall", 1.0, 2 / 3, 0),
        ("precision", 0.6, 2 / 3, 0),
        ("roc", 0.5, 0.75, None),
    ]
    report = compare_with_baseline(df, "score", "label", "prediction")
    assert_same_rows(report.collect(), expected)


def test_confusion_matrix_includes_zero_count_cells(spark):
    df = make_df(
        spark, "label int, guess int", [(1, 1)] * 3 + [(1, 0), (1, None), (None, 0)]
    )
    expected = [
        (0, 0, 0, 0, None),
        (0, 1, 0, 0, None),
        (1, 0, 1, 4, 0.25),
        (1, 1, 3, 4, 0.75),
    ]
    assert_same_rows(confusion_matrix(df, "label", "guess").collect(), expected)
