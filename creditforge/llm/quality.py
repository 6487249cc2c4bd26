"""Document quality classifier that combines text features with host and path priors.

A logistic regression on text features scores each document. Aggregating these scores estimates the
rate of good documents for every host and for every path within a host. Empirical Bayes shrinkage
pulls each path's rate toward its host's, and each host's toward the corpus mean. Shrinkage is
stronger for small groups and when the true variance between groups is low. The path's rate is then
used as the prior, which is updated with the document's own text score.
"""

from __future__ import annotations

import logging
import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from creditforge.llm.batches import Columns, map_texts
from creditforge.llm.documents import select_keyed_texts, without
from creditforge.llm.sampling import bounded_sample
from creditforge.llm.words import RaggedArray, ngram_hashes, word_hashes
from creditforge.operators.joins import lookup_join
from creditforge.sources.workspace import materialize_scratch_table

log = logging.getLogger(__name__)

# Each character class yields one feature, based on its fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>",
    "separators": "|/\\_=~",
    "symbols": "#$%&*+@^",
}
_IN_CLASS = np.array(
    [[chr(b) in chars for chars in _CHARACTER_CLASSES.values()] for b in range(256)]
)
FEATURES = (
    *_CHARACTER_CLASSES,
    "repeated_words",
    "repeated_trigrams",
    "entropy",
    "log_words",
)

_RIDGE, _NEWTON_STEPS, _MIN_SPREAD = 1.0, 25, 0.05
# Scores are summed as fixed-point integers so that the totals do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
# Lower and upper bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1e6


@dataclass(frozen=True)
class QualitySettings:
    """Quality filter settings. Documents scoring at least ``min_quality`` are kept.

    The model is trained on at most ``max_examples`` labelled documents, sampled by hash. Site priors
    are clipped to stay ``prior_margin`` away from 0 and 1, so strong evidence always overrides them.
    """

    min_quality: float = 0.5
    max_examples: int = 50_000
    prior_margin: float = 0.02


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: QualitySettings = QualitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Score every document, training on the ids in ``labels`` (1 for good, 0 for bad).

    Returns one row per input row: its id, the text-only ``text_score``, the ``site_prior`` from
    other documents with the same host and path, the combined ``quality``, the ``kept`` flag and
    its ``key``.

    Texts that are null or have no words get quality 0. A null host or path forms its own group.
    Labels other than 0 or 1, or with a null id, are ignored; an id with both labels counts as half
    good. The model needs examples of both classes: without them, all three scores are null and every
    document with a word is kept. Rows with a null id are scored, and duplicates get the same score.
    """
    site = struct(host.alias("host"), path.alias("path")).alias("site")
    texts = select_keyed_texts(docs, id_column, text_column, site)
    features_df = map_texts(
        texts, _extract_features, "n_words bigint, features array<float>"
    )
    features_df = materialize_scratch_table(features_df, "text-features")
    labels = labels.select(col(id_column).alias("id"), col(label_column).alias("label"))
    model = _Regression.fit(
        *_sample_training_examples(features_df, labels, settings.max_examples)
    )

    has_words = col("n_words") > 0
    if model:
        scored = _with_site_priors(
            features_df.withColumn("logit", model.logit()), has_words
        )
        margin = settings.prior_margin
        prior = least(greatest("prior", lit(margin)), lit(1 - margin))
        evidence = col("logit") - model.base_logit
        quality = when(
            has_words, _sigmoid(evidence + F.log(prior / (1 - prior)))
        ).otherwise(0.0)
        scores = (
            when(has_words, _sigmoid(col("logit"))),
            when(has_words, prior),
            quality,
        )
        is_kept = quality >= settings.min_quality
    else:
        log.warning(
            "the labels lack good or bad examples; no text is rejected for its quality"
        )
        scored = features_df
        scores = [lit(None).cast("double")] * 3
        is_kept = has_words
    output_columns = id_column, "text_score", "site_prior", "quality", "kept", "key"
    return scored.select("key.id", *scores, is_kept, "key").toDF(*output_columns)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: QualitySettings = QualitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Drop documents rejected by :func:`score_quality`, and all rows with the same id and text."""
    columns = id_column, text_column, label_column
    scores = score_quality(docs, labels, host, path, settings, *columns)
    return without(docs, scores.where(~col("kept")), id_column, text_column)


def _extract_features(texts: pa.Array) -> Columns:
    """Compute word counts and :data:`FEATURES`. Square roots amplify small character ratios."""
    raw = RaggedArray.of_bytes(texts)
    counts = np.stack(
        [np.bincount(raw[index], minlength=256) for index in range(len(raw))]
    )
    n_bytes = np.maximum(raw.sizes, 1)[:, None]
    entropy = (counts / n_bytes * np.log2(n_bytes / np.maximum(counts, 1))).sum(axis=1)
    words = word_hashes(raw)
    repetition_ratios = [
        (ngrams.sizes - ngrams.distinct().sizes) / np.maximum(ngrams.sizes, 1)
        for ngrams in (words, ngram_hashes(words, 3))
    ]
    char_features = np.sqrt(counts.astype(float) @ _IN_CLASS / n_bytes)
    features = np.column_stack(
        [char_features, *repetition_ratios, entropy, np.log1p(words.sizes)]
    )
    return words.sizes, list(features.astype(np.float32))


def _sample_training_examples(
    features_df: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    labels = labels.withColumn("label", col("label").cast("double"))
    labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("good"))
    )
    examples = features_df.where(col("n_words") > 0).withColumn("draw", xxhash64("key"))
    examples = examples.select("key.id", "draw", "features")
    examples = lookup_join(examples, materialize_scratch_table(labels, "labels"), "id")
    sample = bounded_sample(examples, col("draw"), lit(0), max_examples, max_examples)
    table = sample.distinct().toArrow().sort_by("draw")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return features.astype(float), table["good"].to_numpy()


@dataclass(frozen=True)
class _Regression:
    """Logistic regression. Every prediction includes ``base_logit``, the training set's log-odds."""

    weights: np.ndarray
    intercept: float
    base_logit: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> _Regression | None:
        """Fit on standardised features using Newton's method with L2 regularisation."""
        if not 0 < labels.sum() < len(labels):
            return None
        means = features.mean(axis=0)
        stds = np.maximum(features.std(axis=0), _MIN_SPREAD)
        design = np.column_stack([(features - means) / stds, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        ridge = _RIDGE * np.eye(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ weights / 2)) / 2
            hessian = design.T * (probs * (1 - probs)) @ design + ridge
            weights -= np.linalg.solve(
                hessian, design.T @ (probs - labels) + ridge @ weights
            )
        coefs = weights[:-1] / stds
        base_rate = labels.mean()
        return cls(
            coefs,
            float(weights[-1] - coefs @ means),
            math.log(base_rate / (1 - base_rate)),
        )

    def logit(self) -> Column:
        terms = (
            col("features")[i] * weight
            for i, weight in enumerate(self.weights.tolist())
        )
        return sum(terms, lit(self.intercept))


def _with_site_priors(scored: DataFrame, is_eligible: Column) -> DataFrame:
    """Add a leave-one-out ``prior``: each document and path is excluded from its own prior."""
    scored = scored.withColumn(
        "units", F.round(_sigmoid(col("logit")) * _FIXED_POINT_SCALE).cast("bigint")
    )
    totals = count("*").alias("n"), F.sum("units").alias("good")
    paths = scored.where(is_eligible).groupBy("site").agg(*totals)
    paths = materialize_scratch_table(
        paths.withColumn("host", struct("site.host")), "path-quality"
    )
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    hosts = materialize_scratch_table(hosts, "host-quality")
    corpus_rate, host_strength, path_strength = _estimate_prior_parameters(hosts, paths)

    def smooth_rate(
        scaled_sum: Column, n: Column, prior_mean: Column | float, strength: float
    ) -> Column:
        return (scaled_sum / _FIXED_POINT_SCALE + prior_mean * strength) / (
            n + strength
        )

    n, good = col("n"), col("good")
    host_rate = smooth_rate(
        col("host_good") - good, col("host_n") - n, corpus_rate, host_strength
    )
    sites = lookup_join(paths, hosts, "host")
    sites = sites.select("site", n, good, host_rate.alias("host_share"))
    joined = lookup_join(
        scored, materialize_scratch_table(sites, "site-quality"), "site", "left"
    )
    prior = smooth_rate(good - col("units"), n - 1, col("host_share"), path_strength)
    return joined.withColumn("prior", prior)


def _estimate_prior_parameters(
    hosts: DataFrame, paths: DataFrame
) -> tuple[float, float, float]:
    """Estimate the corpus-wide rate of good documents and the host and path prior strengths.

    Uses the method of moments on the variance between hosts, and between paths within a host, in
    excess of sampling noise. A beta prior of strength s explains 1 / (s + 1) of the variance.
    """

    def compute_moments(
        groups: DataFrame, count_column: str, sum_column: str
    ) -> tuple[float, ...]:
        size = col(count_column).cast("double")
        n_good = col(sum_column) / _FIXED_POINT_SCALE
        sums = (
            F.sum(term) for term in (size, n_good, size * size, n_good * n_good / size)
        )
        return tuple(groups.agg(count("*"), *sums).first())

    n_hosts, n_docs, n_good, squared_sizes, host_squares = compute_moments(
        hosts, "host_n", "host_good"
    )
    n_paths, *_, path_squares = compute_moments(paths, "n", "good")
    sizes = col("n").cast("double")
    per_host = paths.groupBy("host").agg(
        (F.sum(sizes * sizes) / F.sum(sizes)).alias("typical")
    )
    rate = n_good / n_docs

    def estimate_strength(sum_squares: float, dof: int, weight: float) -> float:
        excess = sum_squares - dof * rate * (1 - rate)
        if dof < 1 or excess <= 0:
            return _STRONGEST
        estimate = rate * (1 - rate) * (weight - dof) / excess - 1
        return float(f"{min(max(estimate, _WEAKEST), _STRONGEST):.4g}")

    between = host_squares - n_good * rate, n_hosts - 1, n_docs - squared_sizes / n_docs
    weighted_size_sum = per_host.agg(F.sum("typical")).first()[0]
    within = path_squares - host_squares, n_paths - n_hosts, n_docs - weighted_size_sum
    # Round off the trailing digits, which depend on floating-point summation order.
    return round(rate, 6), estimate_strength(*between), estimate_strength(*within)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))
