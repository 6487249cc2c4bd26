"""Test random forest queries and jobs: check holdout accuracy and recompute reports in Python.

Each query trains its own model, so matching results also show that training is deterministic.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from functools import partial
from inspect import signature
from statistics import fmean
from unittest.mock import patch

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, size

from creditforge.catalogue import QUERIES, sql_definitions
from creditforge.operators.forest import Forest, ForestSettings
from creditforge.plans.balances import BALANCE_STATISTICS
from creditforge.plans.features import DUMMY_FEATURES
from creditforge.plans.scoring import ProposedLoan, score_matrix
from creditforge.plans.training import Experiment, forest_out_of_time_backtest, held_out
from creditforge.sources import layouts
from creditforge.sources.bank import ParquetBank, export_csv, open_bank
from creditforge.sources.tables import StoredTable
from tests.learnable_bank import LEARNABLE_IDS, generate_learnable_tables
from tests.odd_bank import generate_edge_case_tables, pack_date
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    run_sql,
    run_concurrently,
    stopping,
    write_bank,
)

DEFINITIONS = sql_definitions()
# Expected row count of each query when all input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "forest_cross_validation": 0,
    "forest_feature_choice": 0,
    "daily_credit_risk_job": 0,
    "file_credit_risk_job": 3,
    "loan_eligibility_job": 0,
    "warehouse_prediction_report": 0,
    "score_unrated_loans": 0,
    "warehouse_credit_risk_job": 0,
    "forest_predictions": 0,
    "forest_tree_stats": 100,
    "forest_feature_importance": 34,
    "forest_confusion_matrix": 4,
    "forest_roc_curve": 2,
    "forest_metrics": 3,
    "forest_out_of_time_backtest": 0,
}
QUERIES_WITH_TARGET = [
    name
    for name in EMPTY_INPUT_ROW_COUNTS
    if "target" in signature(QUERIES[name]).parameters
]
START_OF_1998 = (date(1998, 1, 1) - date(1970, 1, 1)).days * 86_400


def run_queries(spark, bank_path: str, folder) -> dict:
    csv_source = export_csv(open_bank(spark, bank_path), f"{folder}/files")

    def run_query(name: str) -> list[Row]:
        source = csv_source if name == "file_credit_risk_job" else bank_path
        target_args = [f"{folder}/{name}"] if name in QUERIES_WITH_TARGET else []
        return QUERIES[name](spark, source, *target_args).collect()

    return run_concurrently(
        {name: partial(run_query, name) for name in EMPTY_INPUT_ROW_COUNTS}
    )


def run_reference_sql(bank_path: str, name: str) -> list[Row]:
    columns, rows = run_sql(bank_path, DEFINITIONS[name])
    row_factory = Row(*(column for column, _ in columns))
    return [row_factory(*row) for row in rows]


def complete(rows: list[Row]) -> list[Row]:
    return [row for row in rows if None not in {**row.asDict(), "card_id": 0}.values()]


def compute_auc(rows: list[Row]) -> float:
    return pairwise_auc((row.probability, row.label) for row in rows)


def filter_by_split(rows: list[Row], split: str) -> list[Row]:
    return [row for row in rows if row.split == split]


def assert_scores_cover(scored: list[Row], examples: list[Row]) -> None:
    """Assert each example has one row, with its label and a prediction matching its probability."""
    expected = [(*row[:3], row.response) for row in examples]
    assert_same_rows([(*row[:3], row.label) for row in scored], expected)
    assert all(0 <= row.probability <= 1 for row in scored)
    assert all(
        row.prediction == (row.probability > 0.5)
        for row in scored
        if "prediction" in row
    )


def assert_model_learnt_signal(holdout_rows: list[Row]) -> None:
    """Assert a high AUC on the learnable rows only, since edge-case rows have random labels."""
    assert (
        compute_auc([row for row in holdout_rows if row.loan_id in LEARNABLE_IDS])
        > 0.95
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("model-queries")


@pytest.fixture(scope="module")
def result(spark, learnable_bank, folder):
    futures = run_queries(spark, learnable_bank, folder)
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def stored(spark, result, folder):
    def read_report(job: str, name: str):
        result(job)
        return StoredTable(spark, f"{folder}/{job}/{name}").read()

    return read_report


@pytest.fixture(scope="module")
def matrix(learnable_bank) -> list[Row]:
    return run_reference_sql(learnable_bank, "dummy_feature_matrix")


@pytest.fixture(scope="module")
def examples(matrix) -> list[Row]:
    return complete(matrix)


@pytest.fixture(scope="module")
def formula_examples(learnable_bank) -> list[Row]:
    """Complete warehouse rows; fewer than `examples`, which encodes a null category as zeros."""
    return complete(run_reference_sql(learnable_bank, "warehouse_feature_table"))


@pytest.fixture(scope="module")
def predictions(result) -> list[Row]:
    return result("forest_predictions")


def test_predictions_cover_stratified_split_of_complete_rows(predictions, examples):
    assert_scores_cover(predictions, examples)
    class_counts = Counter(row.response for row in examples)
    expected_counts = {
        label: math.floor(count / 4 + 0.5) for label, count in class_counts.items()
    }
    assert (
        Counter(row.label for row in filter_by_split(predictions, "test"))
        == expected_counts
    )
    assert_model_learnt_signal(filter_by_split(predictions, "test"))


def test_confusion_matrix_counts_test_predictions(result, predictions):
    counts = Counter(
        (row.label, row.prediction) for row in filter_by_split(predictions, "test")
    )
    expected = [
        (
            label,
            prediction,
            counts[label, prediction],
            total,
            counts[label, prediction] / total,
        )
        for label in (0, 1)
        for total in [counts[label, 0] + counts[label, 1]]
        for prediction in (0, 1)
    ]
    assert_same_rows(result("forest_confusion_matrix"), expected)


def test_roc_curves_have_one_point_per_distinct_test_score(result, predictions):
    rows = filter_by_split(predictions, "test")
    n_positive, n_negative = (
        sum(row.label == label for row in rows) for label in (1, 0)
    )
    expected = [(curve, 0, None, 0, 0, 0.0, 0.0) for curve in ("baseline", "model")]
    expected.append(("baseline", 1, 1.0, n_positive, n_negative, 1.0, 1.0))
    for point, threshold in enumerate(
        sorted({row.probability for row in rows}, reverse=True), 1
    ):
        accepted_labels = [row.label for row in rows if row.probability >= threshold]
        tp = accepted_labels.count(1)
        fp = accepted_labels.count(0)
        expected.append(
            ("model", point, threshold, tp, fp, tp / n_positive, fp / n_negative)
        )
    assert_same_rows(result("forest_roc_curve"), expected)


def test_metrics_match_values_recomputed_from_predictions(result, predictions):
    def compute_metrics(rows: list[Row]) -> tuple[float, float, float]:
        recall = fmean(row.prediction for row in rows if row.label)
        return (
            recall,
            fmean(row.label for row in rows if row.prediction),
            compute_auc(rows),
        )

    test = filter_by_split(predictions, "test")
    train = filter_by_split(predictions, "train")
    baseline = (1.0, fmean(row.label for row in test), 0.5)
    expected = zip(
        ("recall", "precision", "roc"),
        baseline,
        compute_metrics(test),
        compute_metrics(train),
    )
    assert_same_rows(result("forest_metrics"), expected)


def test_tree_stats_describe_100_binary_trees(result):
    trees = result("forest_tree_stats")
    sizes = [tree.n_nodes for tree in trees]
    depths = [tree.depth for tree in trees]
    assert sorted(tree.tree_index for tree in trees) == list(range(100))
    assert all(
        n % 2 == 1 and 2 * depth < n < 2 ** (depth + 1)
        for n, depth in zip(sizes, depths)
    )
    assert {tree[3:] for tree in trees} == {(sum(sizes) // 100, sum(depths) // 100)}
    assert len(set(sizes)) > 1


def test_balance_features_dominate_feature_importance(result):
    ranked = sorted(
        result("forest_feature_importance"), key=lambda row: (-row.importance, row[0])
    )
    assert sorted(row.feature for row in ranked) == sorted(DUMMY_FEATURES)
    assert [row[2:] for row in ranked] == [(n, n <= 20) for n in range(1, 35)]
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert (
        sum(row.importance for row in ranked if row.feature in BALANCE_STATISTICS) > 0.5
    )


def test_cross_validation_keeps_each_loan_in_one_fold(result, examples):
    rows = result("forest_cross_validation")
    folds = {(row.loan_id, row.fold) for row in rows}
    assert len(folds) == len(dict(folds)) and set(dict(folds).values()) == {0, 1, 2, 3}
    by_n_trees = defaultdict(list)
    for row in rows:
        by_n_trees[row.n_trees].append(row)
    assert set(by_n_trees) == {20, 100}
    for scored in by_n_trees.values():
        assert_scores_cover(scored, examples)
        assert_same_rows({(row.cv_auc,) for row in scored}, [(compute_auc(scored),)])
        assert_model_learnt_signal(scored)


def test_backtest_scores_out_of_time_loans(result, examples):
    rows = result("forest_out_of_time_backtest")
    holdout_examples = [row for row in examples if row.date_loan >= START_OF_1998]
    assert_scores_cover(rows, holdout_examples)
    expected = (len(examples) - len(holdout_examples), compute_auc(rows))
    assert_same_rows({(row.n_train, row.test_auc) for row in rows}, [expected])
    assert_model_learnt_signal(rows)


def test_backtest_does_not_leak_future_labels(spark, result, tmp_path):
    tables = generate_learnable_tables()
    tables[layouts.LOAN] = [
        (
            (*loan[:-1], "B")
            if loan[0] in LEARNABLE_IDS and loan[2] >= 980101 and loan[-1]
            else loan
        )
        for loan in tables[layouts.LOAN]
    ]
    relabelled = forest_out_of_time_backtest(
        spark, write_bank(tmp_path, tables)
    ).collect()
    expected = {
        row[:3]: row.probability for row in result("forest_out_of_time_backtest")
    }
    assert {row[:3]: row.probability for row in relabelled} == expected


def test_unrated_rows_are_scored_only_with_complete_features(result, matrix):
    unrated = {row[:3]: row for row in matrix if row.response is None}
    scores = result("score_unrated_loans")
    assert_same_rows([row[:3] for row in scores], unrated)
    by_overdraft = defaultdict(list)
    for row in scores:
        features = unrated[row[:3]]
        assert row.scorable == all(
            features[name] is not None for name in DUMMY_FEATURES
        )
        assert (row.probability is not None) == row.scorable
        assert row.prediction == (row.probability > 0.5 if row.scorable else None)
        if row.loan_id in LEARNABLE_IDS:
            by_overdraft[features.min6 < 0].append(row.probability)
    assert fmean(by_overdraft[True]) < 0.2 and fmean(by_overdraft[False]) > 0.8


def test_scoring_with_saved_model_does_not_retrain(
    spark, result, learnable_bank, folder
):
    model_path = f"{folder}/score_unrated_loans/model"
    with patch.object(Forest, "fit", side_effect=AssertionError("trained again")):
        scores = QUERIES["score_unrated_loans"](
            spark, learnable_bank, model_path=model_path
        )
    assert set(scores.collect()) == set(result("score_unrated_loans"))


def test_warehouse_job_scores_random_train_test_split(result, formula_examples):
    rows = result("warehouse_credit_risk_job")
    test = filter_by_split(rows, "test")
    assert_scores_cover(rows, formula_examples)
    assert abs(len(test) - len(rows) / 4) <= 2 * math.sqrt(len(rows)) + 1
    assert_same_rows({(row.test_auc,) for row in rows}, [(compute_auc(test),)])
    assert_model_learnt_signal(test)


def test_warehouse_job_writes_reports(stored, learnable_bank, matrix, formula_examples):
    read_report = partial(stored, "warehouse_credit_risk_job")
    queries = {
        "loan_status_counts": "loan_status_counts",
        "feature_nulls": "feature_null_audit",
    }
    for name, query in queries.items():
        assert_matches_sql(read_report(name), learnable_bank, DEFINITIONS[query])
    assert read_report("set_aside_rows").count() == len(matrix) - len(formula_examples)


def test_file_job_returns_rounded_forest_metrics(result):
    expected = [
        (metric, *(math.floor(value * 100 + 0.5) / 100 for value in values))
        for metric, *values in result("forest_metrics")
    ]
    assert_same_rows(result("file_credit_risk_job"), expected)


def test_file_job_reports_match_standalone_queries(
    result, stored, learnable_bank, predictions
):
    read_report = partial(stored, "file_credit_risk_job")
    for name in ("tree_stats", "confusion_matrix"):
        assert_same_rows(read_report(name).collect(), result(f"forest_{name}"))
    ranking = [row[:3] for row in result("forest_feature_importance")]
    assert_same_rows(read_report("feature_importance").collect(), ranking)
    assert_same_rows(read_report("roc_curves").collect(), result("forest_roc_curve"))
    split_sizes = Counter((row.split, row.label) for row in predictions)
    assert {
        row[:2]: row.n_rows for row in read_report("split_sizes").collect()
    } == split_sizes
    assert {row.n_complete_rows for row in read_report("feature_nulls").collect()} == {
        len(predictions)
    }
    assert_matches_sql(
        read_report("join_stages"), learnable_bank, DEFINITIONS["join_stage_counts"]
    )
    assert_matches_sql(
        read_report("class_balance"), learnable_bank, DEFINITIONS["class_balance"]
    )
    _, profile = run_sql(learnable_bank, DEFINITIONS["table_profile"])
    assert_same_rows(read_report("file_shapes").collect(), [row[:4] for row in profile])


def test_prediction_report_includes_votes_and_inputs(
    spark, result, folder, formula_examples
):
    rows = result("warehouse_prediction_report")
    inputs = {row[:3]: row for row in formula_examples}
    actual = [
        (*row[:3], row.label, row.split, row.probability, row.prediction)
        for row in rows
    ]
    assert_same_rows(actual, [row[:-1] for row in result("warehouse_credit_risk_job")])
    for row in rows:
        assert all(row[name] == inputs[row[:3]][name] for name in row.__fields__[3:8])
        assert (
            row.votes_good == pytest.approx(20 * row.probability) == 20 - row.votes_bad
        )
    stored_df = StoredTable(spark, f"{folder}/warehouse_prediction_report").read()
    assert_same_rows(stored_df.collect(), filter_by_split(rows, "test"))


def test_feature_choice_saves_one_model_per_feature_set(
    spark, result, predictions, folder
):
    by_feature_set = defaultdict(list)
    for row in result("forest_feature_choice"):
        by_feature_set[row.feature_set, row.n_features].append(row)
    assert set(by_feature_set) == {("all", 34), ("no_gender", 33), ("no_balances", 16)}
    for rows in by_feature_set.values():
        assert_same_rows(
            [row[1:4] + row[5:7] for row in rows], [row[:5] for row in predictions]
        )
        assert_same_rows(
            {(row.test_auc,) for row in rows},
            [(compute_auc(filter_by_split(rows, "test")),)],
        )
    expected = {row[:3]: row.probability for row in predictions}
    assert {row[1:4]: row.probability for row in by_feature_set["all", 34]} == expected
    assert (
        by_feature_set["no_balances", 16][0].test_auc
        < by_feature_set["no_gender", 33][0].test_auc - 0.1
    )
    saved_model = Forest.load(spark, f"{folder}/forest_feature_choice/no_gender")
    assert set(DUMMY_FEATURES) - set(saved_model.feature_names) == {"gender"}


def test_proposed_loan_score_matches_real_loan(
    spark, result, learnable_bank, folder, tmp_path
):
    offer = ProposedLoan(date(1997, 6, 1), 60_000, 24, 2_500.0)
    tables = generate_learnable_tables()
    job = QUERIES["loan_eligibility_job"]
    target = f"{folder}/loan_eligibility_job"
    with patch.object(Forest, "fit", side_effect=AssertionError("trained again")):
        scores = job(spark, learnable_bank, target, proposal=offer).collect()
    terms = (
        pack_date(offer.loan_date),
        offer.amount,
        offer.duration,
        int(offer.payments),
        None,
    )
    tables[layouts.LOAN] = [
        (account_id, account_id, *terms) for account_id, *_ in tables[layouts.ACCOUNT]
    ]
    matrix = QUERIES["dummy_feature_matrix"](spark, write_bank(tmp_path, tables))
    forest = Forest.load(spark, f"{folder}/score_unrated_loans/model")
    expected = score_matrix(matrix, forest, "loan_id", "disp_id", "card_id", "min6")
    assert_same_rows([row[:3] + row[4:] for row in scores], expected.collect())
    client_by_disp = {
        disp_id: client_id for disp_id, client_id, *_ in tables[layouts.DISPOSITION]
    }
    assert all(row.client_id == client_by_disp.get(row.disp_id) for row in scores)
    assert any(row.scorable for row in scores)
    assert_same_rows(
        [row[:4] for row in result("loan_eligibility_job")], [r[:4] for r in scores]
    )


def test_daily_job_scores_open_loans_after_merging_feeds(
    spark, result, learnable_bank, folder
):
    rows = result("daily_credit_risk_job")
    clean_dir = f"{folder}/clean"
    QUERIES["publish_clean_tables"](spark, learnable_bank, clean_dir)
    QUERIES["merge_loan_feed"](spark, learnable_bank, f"{clean_dir}/clean_loans")
    QUERIES["merge_transaction_feed"](
        spark, learnable_bank, f"{clean_dir}/clean_transactions"
    )
    merged_bank = ParquetBank(spark, learnable_bank, clean_folder=clean_dir)
    forest = Forest.load(spark, f"{folder}/score_unrated_loans/model")
    probs_by_loan = defaultdict(list)
    scores = score_matrix(
        QUERIES["dummy_feature_matrix"](spark, merged_bank), forest, "loan_id"
    )
    for row in scores.where("scorable").collect():
        probs_by_loan[row.loan_id].append(row.probability)

    balance_rows = QUERIES["balance_lookback_six_horizons"](
        spark, merged_bank
    ).collect()
    stats_by_loan = {row.loan_id: row[-3:] for row in balance_rows}
    expected = []
    for loan in run_reference_sql(learnable_bank, "merge_loan_feed"):
        probs = probs_by_loan.get(loan.loan_id)
        score = (
            (len(probs), fmean(probs), int(fmean(probs) > 0.5))
            if probs
            else (0, None, None)
        )
        if loan.status not in ("A", "B"):
            expected.append(
                (*loan[:3], loan.status, *stats_by_loan[loan.loan_id], *score)
            )
    assert_same_rows(rows, expected)


def test_daily_job_supports_incremental_runs_and_restarts(
    spark, result, stored, folder, tmp_path
):
    tables = generate_learnable_tables()
    feeds = (layouts.LOAN_LINES, layouts.TRANSACTION_LINES)
    expected = result("daily_credit_risk_job")
    model_path = f"{folder}/daily_credit_risk_job/model"
    job = partial(
        QUERIES["daily_credit_risk_job"],
        target=f"{tmp_path}/job",
        model_path=model_path,
    )
    later_batch, earlier_batch = (
        write_bank(
            tmp_path / f"{part}",
            tables | {feed: tables[feed][part::2] for feed in feeds},
        )
        for part in (1, 0)
    )
    with patch.object(Forest, "fit", side_effect=AssertionError("trained again")):
        with stopping("scores"):
            job(spark, later_batch)
        job(spark, earlier_batch)
        assert_same_rows(job(spark, later_batch).collect(), expected)
    for name in (f"quarantine/{feed.name}" for feed in feeds):
        single_run_rows = stored("daily_credit_risk_job", name).collect()
        assert_same_rows(
            StoredTable(spark, f"{tmp_path}/job/{name}").read().collect(),
            single_run_rows,
        )
        assert single_run_rows


@pytest.mark.parametrize(
    ("name", "is_held_out"),
    [
        ("forest_predictions", lambda row: row.split == "test"),
        ("warehouse_credit_risk_job", lambda row: row.split == "test"),
        ("forest_feature_choice", lambda row: row.split == "test"),
        ("forest_cross_validation", None),
    ],
)
def test_training_excludes_holdout_rows(spark, odd_bank, name, is_held_out):
    original_fit, train_sets = Forest.fit, []

    def fit_spy(examples, feature_names, keys, _settings):
        train_sets.append(frozenset(map(tuple, examples.select(*keys).collect())))
        assert not {"response", "label", "status", *keys} & set(feature_names)
        return original_fit(
            examples, feature_names, keys, ForestSettings(n_trees=1, max_depth=1)
        )

    with patch.object(Forest, "fit", fit_spy):
        rows = QUERIES[name](spark, odd_bank).collect()
    holdout_filters = (
        [is_held_out]
        if is_held_out
        else [lambda row, k=k: row.fold == k for k in range(4)]
    )
    expected = {
        frozenset(
            (row.loan_id, row.disp_id, row.card_id)
            for row in rows
            if not in_holdout(row)
        )
        for in_holdout in holdout_filters
    }
    assert set(train_sets) == expected and all(
        0 < len(keys) < len(rows) for keys in train_sets
    )


def test_unlabelled_input_produces_no_scores_or_model(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables[layouts.LOAN] = [(*loan[:-1], None) for loan in tables[layouts.LOAN]]
    bank_path = write_bank(tmp_path / "bank", tables)
    scores = QUERIES["score_unrated_loans"](
        spark, bank_path, f"{tmp_path}/job"
    ).collect()
    assert {row[3:] for row in scores} == {(True, None, None), (False, None, None)}
    assert not Forest.is_saved(spark, f"{tmp_path}/job/model")


def test_encoding_and_training_support_over_10000_categories(spark, tmp_path):
    ids = range(10_001)
    tables = {
        layouts.ACCOUNT: [(n, 1, f"code {n}", 930101) for n in ids],
        layouts.CLIENT: [(1, "700101", 1)],
        layouts.DISPOSITION: [(n, 1, n, "OWNER") for n in ids],
        layouts.LOAN: [(n, n, 970301, 1_200, 12, 100, "AB"[n % 2]) for n in ids],
        layouts.TRANSACTION: [
            (n, n, 970220, None, None, None, "5", *[None] * 3) for n in ids
        ],
    }
    bank_path = write_bank(tmp_path, tables)
    vectors = QUERIES["formula_feature_vectors"](spark, bank_path)
    actual = vectors.select(size("features"), array_position("features", 1.0)).collect()
    assert sorted(actual) == [
        (10_026, position) for position in (0, *range(27, 10_027))
    ]
    stump = ForestSettings(n_trees=1, max_depth=1)
    assert QUERIES["warehouse_credit_risk_job"](
        spark, bank_path, settings=stump
    ).count() == len(ids)


def test_queries_handle_empty_input(spark, empty_bank, tmp_path):
    futures = run_queries(spark, empty_bank, tmp_path)
    assert {
        name: len(future.result()) for name, future in futures.items()
    } == EMPTY_INPUT_ROW_COUNTS


def test_forest_meets_depth_and_auc_thresholds_on_large_dataset(spark, large_bank):
    experiment = Experiment.run(spark, large_bank)
    test = held_out(experiment.predictions()).collect()
    assert len(test) > 1_000
    assert compute_auc(test) >= 0.7
    assert experiment.forest.tree_stats(spark).first().avg_depth > 5


def test_other_evaluations_meet_auc_threshold_on_large_dataset(spark, large_bank):
    def get_min_auc(name: str) -> float:
        df = QUERIES[name](spark, large_bank)
        return df.agg(F.min(df.columns[-1])).first()[0]

    names = (
        "warehouse_credit_risk_job",
        "forest_cross_validation",
        "forest_out_of_time_backtest",
    )
    for future in run_concurrently(
        {name: partial(get_min_auc, name) for name in names}
    ).values():
        assert future.result() >= 0.7
