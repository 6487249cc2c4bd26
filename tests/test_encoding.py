"""Indicators and formula vectors against pandas and Spark's own RFormula."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array

from creditforge.operators.encoding import (
    FormulaEncoding,
    find_levels,
    level_index,
    one_hot_columns,
    one_hot_rows,
)
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, make_df, settings

CATEGORIES = ["card", "holder"]
EDGE_CASE_ROWS = [
    (1, "gold", "owner"),
    (2, "gold", "owner"),
    (3, "Gold", None),
    (4, "", "owner"),
    (5, None, "owner"),
    (6, "a.b `c`", "owner"),
    (7, "😀", "owner"),
    (8, "ﬁ", "owner"),
]


@pytest.fixture
def odd_rows(spark):
    return make_df(spark, "id int, card string, holder string", EDGE_CASE_ROWS)


@pytest.fixture
def dummies():
    return pd.get_dummies(
        pd.DataFrame(EDGE_CASE_ROWS, columns=["id", *CATEGORIES]), dtype=int
    )


def test_indicator_columns_equal_those_of_pandas(odd_rows, dummies):
    encoded = one_hot_columns(odd_rows, find_levels(odd_rows, CATEGORIES, max_levels=7))
    assert [row.asDict() for row in sorted(encoded.collect())] == dummies.to_dict(
        "records"
    )


@pytest.mark.parametrize(
    "regime", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "salted"]
)
def test_indicator_rows_equal_those_of_pandas(spark, odd_rows, dummies, regime):
    with settings(spark, regime):
        encoded = one_hot_rows(odd_rows, CATEGORIES, ["id"]).collect()
    assert_same_rows(encoded, dummies.melt("id").itertuples(index=False))


def test_fixed_levels_give_zeros_for_unlisted_values(odd_rows):
    encoded = one_hot_columns(odd_rows, {"card": ["gold", "junior"]})
    assert encoded.columns == ["id", "holder", "card_gold", "card_junior"]
    assert [row[2:] for row in sorted(encoded.collect())] == [(1, 0)] * 2 + [(0, 0)] * 6


def test_too_many_levels_are_an_error(odd_rows):
    with pytest.raises(ValueError, match="more than 3 levels"):
        find_levels(odd_rows, CATEGORIES, max_levels=3)


def test_formula_vectors_equal_those_of_rformula(spark):
    values = [(n, n * 0.5, "bbacc"[n % 5], "xyy"[n % 3], n % 2) for n in range(30)]
    rows = make_df(
        spark, "id int, x double, card string, holder string, response int", values
    )
    expected = RFormula(formula="response ~ .").fit(rows).transform(rows)
    encoding = FormulaEncoding.fit(rows, ["id", "x"], CATEGORIES)
    assert encoding.feature_names() == ["id", "x", "card_0", "card_1", "holder_0"]
    assert_same_rows(
        encoding.encode(rows).select("features").collect(),
        expected.select(vector_to_array("features")).collect(),
    )


def test_formula_levels_may_be_empty_text_or_alone(odd_rows):
    by_frequency = ["gold", "", "Gold", "a.b `c`", "ﬁ", "😀"]
    encoding = FormulaEncoding.fit(odd_rows, [], CATEGORIES)
    assert encoding.feature_names() == [f"card_{index}" for index in range(5)]
    for card, vector in encoding.encode(odd_rows).select("card", "features").collect():
        assert vector == [float(card == level) for level in by_frequency[:-1]]
    index = (
        level_index(odd_rows, CATEGORIES)
        .orderBy("column_name", "level_index")
        .collect()
    )
    assert [row.level for row in index] == [*by_frequency, "owner"]
    assert [row.level for row in index if row.dropped] == ["😀", "owner"]
