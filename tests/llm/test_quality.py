"""Test the quality classifier's held-out accuracy and the shrinkage of host and path priors."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from creditforge.llm.quality import QualitySettings, score_quality
from creditforge.llm.queries import read_table
from tests.llm.support import junk, prose
from tests.support import assert_same_rows, make_df

DDL = "doc_id bigint, text string, host string, path string"
# (good, bad) document counts for each (host, path).
SITES = {
    ("wiki", "/articles"): (200, 2),
    ("wiki", "/talk"): (150, 5),
    ("wiki", "/new"): (1, 0),
    ("farm", "/deals"): (4, 150),
    ("farm", "/offers"): (3, 120),
    ("farm", "/new"): (1, 0),
    ("forum", "/guides"): (90, 10),
    ("forum", "/spam"): (10, 90),
    ("tiny", "/"): (1, 0),
    (None, None): (1, 0),
}


def score(spark, docs: list[tuple], labels: list[tuple], **options) -> list:
    dfs = make_df(spark, DDL, docs), make_df(
        spark, "doc_id bigint, quality int", labels
    )
    scores_df = score_quality(
        *dfs, col("host"), col("path"), QualitySettings(**options)
    )
    return scores_df.drop("key").collect()


def odds(probability: float) -> float:
    return probability / (1 - probability)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    samples = [
        (site, n < good)
        for site, (good, bad) in SITES.items()
        for n in range(good + bad)
    ]
    docs = [
        (n, (prose if good else junk)(n), *site)
        for n, (site, good) in enumerate(samples)
    ]
    return docs, [(n, int(good)) for n, (_, good) in enumerate(samples)]


@pytest.fixture(scope="module")
def scores(spark, corpus) -> list:
    docs, labels = corpus
    return sorted(score(spark, docs, labels[::5]))


def test_classifies_unlabelled_documents_correctly(scores, corpus):
    assert [(row.doc_id, row.kept) for row in scores] == corpus[1]


def test_prior_tracks_observed_rate_for_large_sites_and_parent_for_sparse_sites(
    scores, corpus
):
    priors_by_site = defaultdict(list)
    for row, doc in zip(scores, corpus[0], strict=True):
        priors_by_site[doc[2:]].append(row.site_prior)
    prior = {site: fmean(priors) for site, priors in priors_by_site.items()}
    base_rate = fmean(label for _, label in corpus[1])
    assert prior["forum", "/guides"] == pytest.approx(0.9, abs=0.04)
    assert prior["forum", "/spam"] == pytest.approx(0.1, abs=0.04)
    assert prior["wiki", "/new"] > 0.95 and prior["farm", "/new"] < 0.05
    assert prior["tiny", "/"] == prior[None, None] == pytest.approx(base_rate, abs=0.01)


def test_quality_is_bayesian_update_of_site_prior_with_text_score(scores, corpus):
    base_odds = odds(fmean(label for _, label in corpus[1][::5]))
    for row in scores:
        expected = odds(row.site_prior) * odds(row.text_score) / base_odds
        assert math.isclose(odds(row.quality), expected, rel_tol=1e-6)


def test_scores_are_independent_of_row_order(spark, scores, corpus):
    assert sorted(score(spark, corpus[0][::-1], corpus[1][::5])) == scores


def test_held_out_accuracy_and_flat_priors_on_sample_corpus(spark, sample_corpus):
    docs, labels = (
        read_table(spark, sample_corpus, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    settings = QualitySettings(max_examples=200)
    scores_df = score_quality(
        docs, labels.where(~is_held_out), docs.source, docs.lang, settings
    )
    true_labels = dict(labels.where(is_held_out).select("doc_id", "quality").collect())
    rows = [row for row in scores_df.collect() if row.doc_id in true_labels]
    assert fmean(row.kept for row in rows if true_labels[row.doc_id] == 1) >= 0.98
    assert fmean(row.kept for row in rows if true_labels[row.doc_id] == 0) <= 0.1
    assert all(0.75 < row.site_prior < 0.95 for row in rows)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 0), (None, 0), (4, None), (4, 7)]])
def test_rejects_only_texts_without_words_when_a_class_is_missing(spark, labels):
    docs = [
        (1, "a", "h", "/"),
        (2, None, "h", "/"),
        (None, "c", None, None),
        (4, junk(4), "", ""),
    ]
    expected = [(id_, None, None, None, id_ != 2) for id_, *_ in docs]
    assert_same_rows(score(spark, docs, labels), expected)
