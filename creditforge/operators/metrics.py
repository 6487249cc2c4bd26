"""Binary classification metrics. Labels and predictions are 0 or 1; 1 is the positive class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc_nulls_first,
    isnotnull,
    lit,
    percentile_approx,
    size,
    try_divide,
    when,
    zeroifnull,
)

from creditforge.functions.numbers import nan_to_null, ratio_or_zero
from creditforge.operators.ranking import running_totals
from creditforge.operators.reshape import constant_rows, project, stack_records
from creditforge.operators.splits import TEST, TRAIN

CHANCE_AUC = 0.5


def roc_points(rows: DataFrame, score: str, label: str) -> DataFrame:
    """Compute the ROC curve, with one ``point`` per distinct score in descending order.

    Point 0 is the origin. ``tp`` and ``fp`` count the positives and negatives that score at least
    ``threshold``; ``tpr`` and ``fpr`` are the corresponding rates, null if the class is empty.
    The result also includes ``precision``.
    """
    counts = _count_by_score(rows, score, label)
    origin = constant_rows(
        rows.sparkSession, counts.columns, [(lit(None).cast("double"), 0, 0)]
    )
    curve = running_totals(
        counts.union(origin),
        [desc_nulls_first("threshold")],
        {"position": lit(1), "tp": col("positives"), "fp": col("negatives")},
    )
    return project(
        curve,
        point=col("position") - 1,
        threshold="threshold",
        tp="tp",
        fp="fp",
        tpr=try_divide("tp", "tp_all"),
        fpr=try_divide("fp", "fp_all"),
        precision=ratio_or_zero("tp", col("tp") + col("fp")),
    )


def roc_auc(
    rows: DataFrame, score: str, label: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC per group, returning ``n_positive``, ``n_negative`` and ``auc``.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting half. It is null if either class is empty. Pair counts come from running totals, so the
    pairs are never materialised.
    """
    counts = _count_by_score(rows, score, label, groups)
    ranked = running_totals(
        counts, ["threshold"], {"negatives_so_far": col("negatives")}, groups
    )
    # Weight concordant pairs 2 and ties 1. Use decimals: the sum overflows 64 bits on large tables.
    pair_weight = col("negatives_so_far") * 2 - col("negatives")
    weighted_pairs = F.sum(col("positives").cast("decimal(18,0)") * pair_weight).cast(
        "double"
    )
    n_positive = zeroifnull(F.sum("positives"))
    n_negative = zeroifnull(F.sum("negatives"))
    return ranked.groupBy(*groups).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(weighted_pairs, n_positive * 2.0 * n_negative).alias("auc"),
    )


def roc_auc_per_feature(
    rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute :func:`roc_auc` with each feature as the score; always one row per ``feature``."""
    records = ((name, col(name).cast("double")) for name in features)
    scores = rows.select(label, stack_records(["feature", "score"], records))
    features_df = constant_rows(
        rows.sparkSession, ["feature"], ([name] for name in features)
    )
    auc_df = features_df.join(
        roc_auc(scores, "score", label, ["feature"]), "feature", "left"
    )
    return auc_df.fillna(0, ["n_positive", "n_negative"])


def approximate_roc_auc(
    rows: DataFrame, score: str, label: str, n_quantiles: int = 400
) -> DataFrame:
    """Approximate :func:`roc_auc` to within ``1.5 / n_quantiles``, in one pass without a sort.

    Each class is represented by evenly spaced quantiles of its scores. The error in each class's
    distribution is at most half a quantile step plus a quarter step of sketch error, and the AUC
    error is bounded by the sum over both classes. The class counts are exact.
    """
    scored = _select_scored_rows(rows, score, label)
    midpoints = lit([(step + 0.5) / n_quantiles for step in range(n_quantiles)])

    def estimate_quantiles(class_label: int) -> Column:
        scores = when(col(label) == class_label, col("threshold"))
        return percentile_approx(scores, midpoints, 4 * n_quantiles)

    def add_pair_weights(acc: Column, positive: Column) -> Column:
        n_lower = size(F.filter("_negatives", lambda negative: negative < positive))
        n_lower_or_equal = size(
            F.filter("_negatives", lambda negative: negative <= positive)
        )
        return acc + n_lower + n_lower_or_equal

    sketches = scored.agg(
        count_if(col(label) == 1).alias("n_positive"),
        count_if(col(label) == 0).alias("n_negative"),
        estimate_quantiles(1).alias("_positives"),
        estimate_quantiles(0).alias("_negatives"),
    )
    area = aggregate("_positives", lit(0.0), add_pair_weights) / (2 * n_quantiles**2)
    auc = when(col("n_negative") > 0, area)
    return sketches.select("n_positive", "n_negative", auc.alias("auc"))


def confusion_matrices(
    rows: DataFrame,
    label: str,
    predictions: Mapping[int | str, Column],
    key_column: str,
) -> DataFrame:
    """Compute a confusion matrix per prediction in one pass, with its key in ``key_column``.

    Each matrix has four rows, one per ``label`` and ``prediction`` pair, holding the cell count
    ``n_rows``, the true class count ``label_rows`` and their ratio ``share``. Rows with a null
    prediction are excluded from that prediction's matrix.
    """
    records = []
    for (key, prediction), actual in product(predictions.items(), (0, 1)):
        class_prediction = when(col(label) == actual, prediction)
        label_rows = count(class_prediction)
        for predicted in (0, 1):
            n_rows = count_if(class_prediction == predicted)
            share = try_divide(n_rows, label_rows)
            records.append((key, actual, predicted, n_rows, label_rows, share))
    columns = [key_column, "label", "prediction", "n_rows", "label_rows", "share"]
    return rows.agg(stack_records(columns, records))


def confusion_matrix(rows: DataFrame, label: str, prediction: str) -> DataFrame:
    """Compute :func:`confusion_matrices` for a single prediction column."""
    return confusion_matrices(rows, label, {prediction: col(prediction)}, "_name").drop(
        "_name"
    )


def compare_with_baseline(
    rows: DataFrame, score: str, label: str, prediction: str, split: str = "split"
) -> DataFrame:
    """Return recall, precision and ROC AUC rows, with columns ``baseline``, ``test`` and ``train``.

    The baseline predicts 1 for every test row. A zero denominator gives 0; AUC is null if a split
    is missing a class. The input is read twice, so checkpoint it if it is expensive to compute.
    """
    is_positive = col(label) == 1
    in_test = col(split) == TEST
    in_train = col(split) == TRAIN
    flagged = col(prediction) == 1
    recall, precision = ["recall"], ["precision"]
    for in_split, predicted in (
        (in_test, lit(True)),
        (in_test, flagged),
        (in_train, flagged),
    ):
        true_positives = count_if(in_split & predicted & is_positive)
        recall.append(ratio_or_zero(true_positives, count_if(in_split & is_positive)))
        precision.append(ratio_or_zero(true_positives, count_if(in_split & predicted)))
    rates_df = rows.agg(
        stack_records(["metric", "baseline", TEST, TRAIN], [recall, precision])
    )
    auc_df = roc_auc(rows, score, label, [split]).agg(
        lit("roc"),
        lit(CHANCE_AUC),
        F.max(when(in_test, col("auc"))),
        F.max(when(in_train, col("auc"))),
    )
    return rates_df.union(auc_df)


def _select_scored_rows(
    rows: DataFrame, score: str, label: str, groups: Sequence[str] = ()
) -> DataFrame:
    threshold = nan_to_null(col(score).cast("double"))
    scored = rows.select(*groups, label, threshold.alias("threshold"))
    return scored.where(isnotnull("threshold") & isnotnull(label))


def _count_by_score(
    rows: DataFrame, score: str, label: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Count positives and negatives per score, so ties are aggregated before any sort."""
    return (
        _select_scored_rows(rows, score, label, groups)
        .groupBy(*groups, "threshold")
        .agg(
            count_if(col(label) == 1).alias("positives"),
            count_if(col(label) == 0).alias("negatives"),
        )
    )
