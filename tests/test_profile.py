"""Test the profiling, ranking and reshaping operators on generic DataFrames."""

from __future__ import annotations

import math
import random
from itertools import accumulate

from pyspark.sql.functions import col, desc

from creditforge.operators.profile import (
    class_distribution,
    null_audit,
    shape,
    value_counts,
)
from creditforge.operators.ranking import running_totals, top_k
from creditforge.operators.reshape import cast_columns, latest_per_key
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, make_df, settings

DDL = "id int, text string, x double"
ROWS = [
    (1, "NaN", 1.0),
    (1, "", math.nan),
    (2, None, None),
    (3, "b", 2.0),
    (4, "b", 3.0),
]


def test_shape_counts_distinct_ids(spark):
    assert shape(make_df(spark, DDL, ROWS), n_ids="id").collect() == [
        (5, 3, "id,text,x", 4)
    ]


def test_null_audit_counts_nan_only_in_numeric_columns(spark):
    expected = [("id", 5, 0, 3), ("text", 5, 1, 3), ("x", 5, 2, 3)]
    assert_same_rows(null_audit(make_df(spark, DDL, ROWS)).collect(), expected)


def test_value_counts_sort_nulls_last_or_drop_them(spark):
    def get_ranked_counts(drop_nulls: bool) -> list[tuple]:
        counts = value_counts(make_df(spark, DDL, ROWS), ["text"], drop_nulls)
        return sorted(counts.select("position", "value", "n_rows").collect())

    assert get_ranked_counts(drop_nulls=False) == [
        (1, "b", 2),
        (2, "", 1),
        (3, "NaN", 1),
        (4, None, 1),
    ]
    assert get_ranked_counts(drop_nulls=True) == [
        (1, "b", 2),
        (2, "", 1),
        (3, "NaN", 1),
    ]


def test_class_distribution_includes_null_labels(spark):
    df = make_df(spark, "label int, loan int", [(1, 1), (1, 1), (1, 2), (None, 3)])
    distribution = class_distribution(df, "label", n_loans="loan")
    assert_same_rows(distribution.collect(), [(1, 3, 2, 0.75), (None, 1, 1, 0.25)])


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.randrange(-5, 9)) for n in range(500)
    ]
    expected = []
    for group in ("a", "b", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        totals = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, total, totals[-1])
            for row, total in zip(group_rows, totals, strict=True)
        ]
    df = make_df(spark, "name string, n int, amount int", rows)
    with settings(spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "13"}):
        totals = running_totals(df, [desc("n")], {"total": col("amount")}, ["name"])
        assert_same_rows(
            totals.select(*df.columns, "total", "total_all").collect(), expected
        )


def test_top_k_ranks_start_at_one(spark):
    assert top_k(spark.range(100), 2, [desc("id")]).collect() == [(1, 99), (2, 98)]
    assert top_k(spark.range(1), 2, ["id"]).collect() == [(1, 0)]


def test_latest_per_key_preserves_nulls(spark):
    versions = [(1, "old", 1.0), (1, None, 2.0), (None, "only", 1.0)]
    latest = latest_per_key(make_df(spark, DDL, versions), ["id"], "x")
    assert_same_rows(latest.collect(), versions[1:])


def test_cast_columns_returns_null_for_invalid_values(spark):
    df = make_df(spark, DDL, [(1, "12", 0.5), (2, "?", 1.5)])
    cast_df = cast_columns(df, {"text": "int", "x": "float"})
    assert cast_df.dtypes == [("id", "int"), ("text", "int"), ("x", "float")]
    assert cast_df.collect() == [(1, 12, 0.5), (2, None, 1.5)]
