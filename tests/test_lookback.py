"""Test lookback statistics against hand-computed cases and a brute-force reference."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql.functions import col, input_file_name, isnotnull

from creditforge.operators.lookback import Lookback, trailing_window_join
from creditforge.operators.sizing import (
    CONSTANT_ROWS,
    ROWS_PER_PARTITION_SETTING,
    ROWS_PER_TASK_SETTING,
)
from creditforge.operators.summaries import min_max_decimal_mean, min_max_mean
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    make_df,
    get_partition_sizes,
    get_physical_plan,
    settings,
)

FACT_DDL = "key bigint, date date, x double"
ANCHOR_DDL = "id int, key bigint, day date"
HORIZONS, PERIOD_DAYS = (1, 2, 5), 10
STATISTICS = ("n", "min", "max", "mean")
PARTITION_ROWS = 200

SKEW_SCENARIOS = {
    "no-busy-key": {},
    "one-busy-key": {**LARGE_DATA_SETTINGS, ROWS_PER_TASK_SETTING: "7500"},
    "one-hot-key": {**LARGE_DATA_SETTINGS, ROWS_PER_TASK_SETTING: "150"},
    "all-keys-busy": LARGE_DATA_SETTINGS,
}


def generate_rows(n_rows: int, seed: int) -> list[tuple]:
    """Generate (key, date, amount) rows spanning the epoch, with nulls, duplicates and a hot key."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    rows = [
        (
            maybe_null(rng.choice([0, 0, 0, *range(1, 8)])),
            maybe_null(date(1969, 7, 1) + timedelta(rng.randrange(400))),
            maybe_null(rng.randrange(-9_999, 9_999) / 100),
        )
        for _ in range(n_rows)
    ]
    return rows + rows[:10]


FACTS = generate_rows(800, seed=1)
ANCHORS = [(n, key, day) for n, (key, day, _) in enumerate(generate_rows(200, seed=2))]


def window(key: int | None, day: date | None, n_days: int) -> list[tuple]:
    if key is None or day is None:
        return []
    return [
        f for f in FACTS if f[0] == key and f[1] and 0 <= (day - f[1]).days <= n_days
    ]


def reference_statistics(key: int | None, day: date | None) -> list:
    stats = []
    for horizon in HORIZONS:
        values = [
            x for _, _, x in window(key, day, horizon * PERIOD_DAYS) if x is not None
        ]
        stats += (
            [len(values), min(values), max(values), fmean(values)]
            if values
            else [0, None, None, None]
        )
    return stats


@pytest.fixture(params=SKEW_SCENARIOS)
def history(request, spark):
    facts_df = make_df(spark, FACT_DDL, FACTS)
    with settings(spark, SKEW_SCENARIOS[request.param]):
        yield Lookback(
            facts_df, min_max_mean(col("x")), "key", "date", HORIZONS, PERIOD_DAYS
        )


@pytest.fixture
def hand_worked(spark):
    """A lookback over balances dated from 181 days before 1993-07-05 to one day after it."""
    balances = {-1: 1.0, 0: 900.5, 30: 10_000.0, 31: 25.0, 180: 7.0, 181: 3.0}
    facts = [
        (1, date(1993, 7, 5) - timedelta(days_before), x)
        for days_before, x in balances.items()
    ]
    return Lookback(make_df(spark, FACT_DDL, facts), min_max_mean(col("x")), "key")


@pytest.fixture(
    params=[(2_000, 0), (8_000, 0), (8_000, 3_000)], ids=["short", "long", "hot-key"]
)
def many_keys(request, spark):
    """Yield a lookback with one active day per key, and the key count. Key 0 may be a hot key."""
    n_keys, n_extra_rows = request.param
    facts = [
        (key, date(1998, 1, 1), 1.0) for key in (*range(n_keys), *[0] * n_extra_rows)
    ]
    lookback = Lookback(make_df(spark, FACT_DDL, facts), min_max_mean(col("x")), "key")
    limits = {
        ROWS_PER_PARTITION_SETTING: str(PARTITION_ROWS),
        ROWS_PER_TASK_SETTING: "1000",
    }
    with settings(spark, limits):
        yield lookback, n_keys


def test_window_bounds_are_inclusive(spark, hand_worked):
    loan = (1, 1, date(1993, 7, 5))
    loan_without_history = (2, 2, date(1993, 7, 5))
    result_df = hand_worked.append_to(
        make_df(spark, ANCHOR_DDL, [loan, loan, loan_without_history]), "day"
    )
    expected_stats = (
        900.5,
        10_000.0,
        5_450.25,
        *(25.0, 10_000.0, 10_925.5 / 3) * 4,
        7.0,
        1e4,
        2_733.125,
    )
    assert result_df.columns[3:7] == ["min1", "max1", "mean1", "min2"]
    assert_same_rows(
        result_df.collect(),
        [loan + expected_stats] * 2 + [loan_without_history + (None,) * 18],
    )


def test_exact_time_excludes_oldest_day_after_midnight(spark, hand_worked):
    anchors = [
        (0, 1, datetime(1993, 7, 5)),
        (9, 1, datetime(1993, 7, 5, 9)),
        (-1, 1, None),
    ]
    anchors_df = make_df(spark, "hour int, key bigint, moment timestamp_ntz", anchors)

    def get_window_counts(exact_time: bool) -> list[int]:
        counts_df = hand_worked.per_horizon(
            anchors_df, "moment", {"found": "n"}, exact_time
        )
        return [row.found for row in counts_df.orderBy("hour", "horizon").collect()]

    midnight_counts = [2, 3, 3, 3, 3, 4]
    assert get_window_counts(exact_time=True) == [0] * 6 + midnight_counts + [
        1,
        3,
        3,
        3,
        3,
        3,
    ]
    assert (
        get_window_counts(exact_time=False)
        == [0] * 6 + midnight_counts + midnight_counts
    )


@pytest.mark.parametrize(
    "anchors", [ANCHORS[:40], ANCHORS], ids=["few-per-key", "many-per-key"]
)
def test_appended_statistics_match_reference(spark, history, anchors):
    result_df = history.append_to(
        make_df(spark, ANCHOR_DDL, anchors), "day", STATISTICS
    )
    expected = [
        (n, key, day, *reference_statistics(key, day)) for n, key, day in anchors
    ]
    assert_same_rows(result_df.collect(), expected)


def test_statistics_from_stored_daily_aggregates_match_reference(spark, history):
    anchors = [anchor for anchor in ANCHORS if anchor[1] in (0, 5, None)]
    anchors_df = make_df(spark, ANCHOR_DDL, anchors)
    stored_lookback = history.stored_by_key().of_keys(anchors_df)
    assert {row.key for row in stored_lookback.facts.collect()} == {0, 5}
    expected = [
        (n, key, day, *reference_statistics(key, day)) for n, key, day in anchors
    ]
    assert_same_rows(
        stored_lookback.append_to(anchors_df, "day", STATISTICS).collect(), expected
    )


def test_active_day_statistics_match_reference(history):
    active_days = {(key, day) for key, day, x in FACTS if None not in (key, day, x)}
    result_df = history.on_active_days(STATISTICS, active=col("n") > 0)
    assert_same_rows(
        result_df.collect(),
        [(*anchor, *reference_statistics(*anchor)) for anchor in active_days],
    )


def test_month_end_statistics_match_reference(history):
    month_starts = (
        date(year, month, 1) for year in (1969, 1970) for month in range(1, 13)
    )
    anchors = [
        (key, start - timedelta(1)) for start in month_starts for key in range(8)
    ]
    expected = [
        (*anchor, *reference_statistics(*anchor))
        for anchor in anchors
        if window(*anchor, history.max_days)
    ]
    assert_same_rows(history.at_month_ends(STATISTICS).collect(), expected)


def test_month_end_planning_scans_facts_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(fact: tuple) -> tuple:
        rows_read.add(1)
        return fact

    facts_df = spark.createDataFrame(
        spark.sparkContext.parallelize(FACTS, 2).map(count_read), FACT_DDL
    )
    lookback = Lookback(facts_df, min_max_mean(col("x")), "key")
    lookback.at_month_ends()
    assert rows_read.value == len(FACTS)
    lookback.at_month_ends(until_last_fact=isnotnull("x"))
    assert rows_read.value == 2 * len(FACTS)


def test_month_end_partition_size_is_bounded(many_keys):
    lookback, n_keys = many_keys
    sizes = get_partition_sizes(lookback.at_month_ends())
    assert sum(sizes) == 6 * n_keys
    assert max(sizes) <= 6 * 1.5 * PARTITION_ROWS


def test_active_day_partition_size_is_bounded(many_keys):
    lookback, n_keys = many_keys
    sizes = get_partition_sizes(lookback.on_active_days().where("mean6 = 1"))
    assert sum(sizes) == n_keys
    assert max(sizes) <= 1.5 * PARTITION_ROWS


def test_daily_aggregate_file_size_is_bounded(many_keys):
    lookback, n_keys = many_keys
    rows_per_file_df = lookback.stored_by_key().facts.groupBy(input_file_name()).count()
    sizes = [size for _, size in rows_per_file_df.collect()]
    assert sum(sizes) == n_keys
    assert max(sizes) <= 1.5 * PARTITION_ROWS


def test_salting_handles_any_number_of_hot_keys(spark):
    n_keys, day = CONSTANT_ROWS + 5, date(1998, 1, 1)
    facts_df = make_df(
        spark, FACT_DDL, [(key, day, x) for key in range(n_keys) for x in range(5)]
    )
    lookback = Lookback(facts_df, min_max_mean(col("x")), "key", horizons=[1])
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = lookback.on_active_days()
    assert "_salt" in get_physical_plan(result_df)
    assert_same_rows(
        result_df.collect(), [(key, day, 0.0, 4.0, 2.0) for key in range(n_keys)]
    )


def test_trailing_window_join_matches_reference(spark, history):
    anchors_df = make_df(spark, ANCHOR_DDL, ANCHORS)
    joined_df = trailing_window_join(
        anchors_df, history.facts, "key", "day", "date", max_days=20
    )
    expected = [
        (n, fact_date, x, (anchor_date - fact_date).days)
        for n, key, anchor_date in ANCHORS
        for _, fact_date, x in window(key, anchor_date, 20)
    ]
    assert_same_rows(
        joined_df.select("id", "date", "x", "days_before").collect(), expected
    )


def test_decimal_means_preserve_sub_cent_ties_and_avoid_overflow(spark):
    day = date(1998, 1, 1)
    amounts = {
        1: [0.0001, 0.0002],
        2: [0.00015],
        3: [1000.00016, -999.99986],
        4: [1e30, 3e30],
    }
    facts_df = make_df(
        spark, FACT_DDL, [(key, day, x) for key in amounts for x in amounts[key]]
    )
    anchors_df = make_df(spark, ANCHOR_DDL, [(key, key, day) for key in amounts])
    lookback = Lookback(facts_df, min_max_decimal_mean(col("x")), "key", horizons=[1])
    means = {
        row.key: row.mean1 for row in lookback.append_to(anchors_df, "day").collect()
    }
    assert means == {1: 0.00015, 2: 0.00015, 3: 0.00015, 4: pytest.approx(2e30)}


@pytest.mark.parametrize("summary", [min_max_mean, min_max_decimal_mean])
def test_mean_is_finite_near_max_double(spark, summary):
    facts_df = make_df(
        spark, FACT_DDL, [(1, date(1998, 1, 1), x) for x in (1e307, 1.7e308) * 2]
    )
    (row,) = Lookback(facts_df, summary(col("x")), "key").on_active_days().collect()
    assert row.mean1 == pytest.approx(9e307)


def test_decimal_mean_ordering_matches_exact_fractions(spark):
    rng, day = random.Random(3), date(1998, 1, 1)
    step = Fraction(1, 1_000)
    base = Fraction("123456.789")
    amounts = [
        [base + rng.randrange(9) * step for _ in range(1 + key % 6)]
        for key in range(300)
    ]
    facts = [(key, day, float(x)) for key, values in enumerate(amounts) for x in values]
    lookback = Lookback(
        make_df(spark, FACT_DDL, facts), min_max_decimal_mean(col("x")), "key"
    )
    exact_means = [sum(values) / len(values) for values in amounts]
    pairs = sorted(
        {
            (exact_means[row.key], row.mean6)
            for row in lookback.on_active_days().collect()
        }
    )
    assert len(pairs) == len(set(exact_means)) < len(exact_means)
    assert all(low < high for (_, low), (_, high) in pairwise(pairs))


@pytest.mark.parametrize("horizons", [[], [0], [2, 1], [1, 1]])
def test_horizons_must_be_positive_and_strictly_increasing(hand_worked, horizons):
    with pytest.raises(ValueError, match="horizons"):
        Lookback(hand_worked.facts, hand_worked.summary, "key", horizons=horizons)
