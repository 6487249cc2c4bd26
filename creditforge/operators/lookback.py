"""Trailing-window statistics as of an anchor date, computed for several horizons in one pass.

The fact table is by far the largest input. Apart from a profiling pass, it is scanned once and
shuffled at most once: small anchor sets avoid the shuffle, and otherwise most facts outside every
window are filtered out first. Facts with a hot key are salted and pre-aggregated by day, and
anchors are deduplicated to (key, day) pairs. The work per task is then bounded by the number of
days, even for an account with a third of all transactions or loans.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from creditforge.operators.joins import (
    HotKeys,
    find_frequent_keys,
    find_hot_keys,
    likely_matches,
    many_to_many_join,
    salted_join,
    with_ids_of,
    with_salt_bucket_count,
)
from creditforge.operators.reshape import stack_records
from creditforge.operators.sizing import (
    estimate_num_partitions,
    rows_per_task,
    materialise_lookup,
)
from creditforge.operators.summaries import Summary
from creditforge.sources.workspace import materialize_scratch_table

SIX_HORIZONS = (1, 2, 3, 4, 5, 6)
PERIOD_DAYS = 30
MIN_MAX_MEAN = ("min", "max", "mean")

# Up to this many anchors per key, facts can be joined to anchors without pre-aggregation.
_FEW_ANCHORS_PER_KEY = 32
_WINDOWS_PER_BLOCK = 3
_SHORTEST_MONTH_DAYS = 28

# Takes daily totals and their current or intended partition columns.
_DailyAggregator = Callable[[DataFrame, Sequence[str]], DataFrame]


class _FactStats(NamedTuple):
    """Fact table statistics needed before shuffling by key."""

    hot: HotKeys
    n_partitions: int
    last_day: datetime.date | None


@dataclass(frozen=True)
class Lookback:
    """Trailing-window aggregates over dated facts that can be queried as of any date.

    Horizon M covers a key's facts dated 0 to ``M * period_days`` days before the anchor, inclusive.
    Facts with a null key or date are excluded from all windows.
    """

    facts: DataFrame
    summary: Summary
    key: str
    date: str = "date"
    horizons: Sequence[int] = SIX_HORIZONS
    period_days: int = PERIOD_DAYS

    def __post_init__(self) -> None:
        is_increasing = all(
            shorter < longer for shorter, longer in pairwise((0, *self.horizons))
        )
        if not self.horizons or not is_increasing or self.period_days < 1:
            raise ValueError(
                "horizons must be positive and rising, and period_days positive"
            )

    @property
    def max_days(self) -> int:
        """The maximum age, in days, of a fact in the longest horizon."""
        return self.horizons[-1] * self.period_days

    def append_to(
        self, df: DataFrame, anchor_col: str, statistics: Sequence[str] = MIN_MAX_MEAN
    ) -> DataFrame:
        """Add a column per horizon and statistic, such as ``min1``, preserving the input rows.

        ``anchor_col`` names the as-of date column; timestamps are truncated to dates.
        """
        return self._with_totals(df, anchor_col).select(
            *df.columns, *self._wide(statistics)
        )

    def per_horizon(
        self,
        df: DataFrame,
        anchor_col: str,
        statistics: Mapping[str, str],
        exact_time: bool = False,
    ) -> DataFrame:
        """Return one row per input row and ``horizon``, with a column for each statistic.

        ``statistics`` maps column names to statistics. With ``exact_time``, the anchor is a
        timestamp and facts are treated as occurring at midnight, so an anchor after midnight
        excludes the oldest day of each window.
        """
        records = (
            [
                horizon,
                *(
                    self.summary.statistic(name, horizon)
                    for name in statistics.values()
                ),
            ]
            for horizon in self.horizons
        )
        with_totals = self._with_totals(df, anchor_col, exact_time)
        return with_totals.select(
            *df.columns, stack_records(["horizon", *statistics], records)
        )

    def on_active_days(
        self, statistics: Sequence[str] = MIN_MAX_MEAN, active: Column | None = None
    ) -> DataFrame:
        """Compute each key's statistics as of every day on which it has a fact.

        ``active`` is an optional filter on the daily totals. With an anchor on every day, sliding
        windows over one sort are faster than a join. Spark rescans the window frame for each row,
        so each frame covers only the days that its horizon adds to the previous one.
        """
        age_bounds = (-1, *(horizon * self.period_days for horizon in self.horizons))

        def compute_rolling_totals(
            daily_totals: DataFrame, partition_cols: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy("_day")
            frames = [
                window.rangeBetween(-max_age, -prev_max_age - 1)
                for prev_max_age, max_age in pairwise(age_bounds)
            ]
            incremental, cumulative = {}, {}
            for name, total in self.summary.totals.items():
                columns = [f"{name}{horizon}" for horizon in self.horizons]
                incremental.update(
                    zip(columns, map(total.merge.rows(col(name)).over, frames))
                )
                cumulative.update(
                    zip(columns, accumulate(map(col, columns), total.merge.pair))
                )
            daily_totals = (
                daily_totals if active is None else daily_totals.where(active)
            )
            with_epoch_day = daily_totals.withColumn("_day", unix_date(self.date))
            return with_epoch_day.withColumns(incremental).withColumns(cumulative)

        totals = self._key_by_key(self._probe())(compute_rolling_totals)
        return totals.select(self.key, self.date, *self._wide(statistics))

    def at_month_ends(
        self,
        statistics: Sequence[str] = MIN_MAX_MEAN,
        until_last: Column | None = None,
        until_last_fact: Column | None = None,
    ) -> DataFrame:
        """Compute each key's statistics as of every ``month_end`` whose longest window has a fact.

        Output ends with the last month in which any key's daily totals satisfy ``until_last``.
        Finding that cutoff recomputes all daily totals. If the condition can be evaluated on single
        facts, pass it as ``until_last_fact`` instead, which is checked in the profiling pass.
        """
        months_ahead = sequence(lit(0), lit(self.max_days // _SHORTEST_MONTH_DAYS))
        month_end = F.last_day(add_months(self.date, col("_months_ahead")))

        def aggregate_by_month_end(
            daily_totals: DataFrame, partition_cols: Sequence[str]
        ) -> DataFrame:
            exploded_df = (
                daily_totals.withColumn("_months_ahead", explode(months_ahead))
                .withColumn("month_end", month_end)
                .withColumn("_age", datediff("month_end", self.date))
            )
            return self._merge_by_age(exploded_df, [*partition_cols, "month_end"])

        fact_stats = self._probe(until_last_fact)
        apply_to_daily_totals = self._key_by_key(fact_stats)
        totals = apply_to_daily_totals(aggregate_by_month_end)
        if until_last_fact is not None:
            totals = totals.where(
                col("month_end") <= F.last_day(lit(fact_stats.last_day))
            )
        if until_last is not None:
            matching_days = apply_to_daily_totals(
                lambda daily_totals, _: daily_totals.where(until_last)
            )
            last_month_end = matching_days.agg(F.last_day(F.max(self.date))).scalar()
            totals = totals.where(col("month_end") <= last_month_end)
        return totals.select(self.key, "month_end", *self._wide(statistics))

    def stored_by_key(self) -> Lookback:
        """Return a reusable copy backed by materialized daily totals, sorted by an integer key."""
        fact_stats = self._probe()
        daily_totals = self._key_by_key(fact_stats)(lambda df, _: df)
        partitioned_df = daily_totals.repartitionByRange(
            fact_stats.n_partitions, self.key
        )
        sorted_df = partitioned_df.sortWithinPartitions(self.key, self.date)
        facts = materialize_scratch_table(sorted_df, "daily-totals")
        return replace(self, facts=facts, summary=self.summary.of_stored_totals())

    def of_keys(self, df: DataFrame) -> Lookback:
        """Filter to the keys in ``df``. After :meth:`stored_by_key`, scans skip most other data."""
        return replace(self, facts=with_ids_of(self.facts, df, self.key))

    def _with_totals(
        self, df: DataFrame, anchor_col: str, exact_time: bool = False
    ) -> DataFrame:
        anchor_date = col(anchor_col).cast("date")
        days_before = datediff("_anchor", self.date)
        anchor_exprs = {"_anchor": anchor_date}
        age = days_before
        if exact_time:
            anchor_exprs["_started_days"] = (col(anchor_col) > anchor_date).cast("int")
            age += col("_started_days")
        anchored_df = df.withColumns(anchor_exprs)
        anchor_key = [self.key, *anchor_exprs]
        candidates = self._candidates(anchored_df.select(anchor_key).dropna()).where(
            days_before >= 0
        )
        totals = self._merge_by_age(candidates.withColumn("_age", age), anchor_key)
        return salted_join(
            anchored_df,
            totals,
            anchor_key,
            "left",
            left_hot=find_hot_keys(df, self.key),
        )

    def _candidates(self, anchors: DataFrame) -> DataFrame:
        """Join each distinct anchor to its key's dated totals that may fall within its windows.

        Per-fact totals are computed after the join, which keeps shuffled rows narrow and avoids
        computing totals for facts outside every window.
        """
        counts = anchors.groupBy(self.key).count().agg(F.sum("count"), F.max("count"))
        n_anchors, max_per_key = counts.fillna(0).first()
        capacity = rows_per_task(anchors.sparkSession)
        is_broadcastable = n_anchors <= capacity
        is_low_fanout = max_per_key <= _FEW_ANCHORS_PER_KEY
        if is_broadcastable and is_low_fanout:
            joined = self.facts.join(broadcast(anchors.distinct()), self.key)
            return self._as_totals(joined, anchors.columns)

        # With an anchor on every day, join fan-out overloads a task with far fewer facts.
        hot_key_threshold = (
            None if is_low_fanout else max(1, capacity // (self.max_days + 1))
        )
        hot_keys = find_hot_keys(self.facts, self.key, hot_key_threshold)
        join_keys = [self.key, "_block"]
        facts = _with_time_block(self._dated(self.facts), self.date, self.max_days)
        anchor_blocks = _explode_time_blocks(
            anchors.distinct(), "_anchor", self.max_days
        )
        if is_broadcastable and hot_keys is None:
            return self._as_totals(
                facts.join(broadcast(anchor_blocks), join_keys), anchors.columns
            )

        facts = likely_matches(facts, anchor_blocks.select(join_keys), n_anchors)
        if hot_keys is not None:
            facts = self._salted(facts, hot_keys).drop("_shares")
            join_keys = [*join_keys, "_salt"]
            all_salts = explode(sequence(lit(0), col("_shares") - 1))
            anchor_blocks = with_salt_bucket_count(
                anchor_blocks, self.key, hot_keys, "_shares"
            )
            anchor_blocks = anchor_blocks.withColumn("_salt", all_salts)
        if hot_keys is None or is_low_fanout:
            return self._as_totals(
                facts.join(anchor_blocks, join_keys), anchors.columns
            )
        daily_totals = (
            facts.repartition(*join_keys)
            .groupBy(*join_keys, self.date)
            .agg(*self.summary.over_rows())
        )
        return daily_totals.join(anchor_blocks, join_keys)

    def _probe(self, condition: Column | None = None) -> _FactStats:
        """Profile the facts in one pass: hot keys, count, and last date matching ``condition``."""
        is_match = lit(False) if condition is None else isnotnull(self.key) & condition
        last_day = F.max(when(is_match, col(self.date)))
        global_aggs = [count("*").alias("_n_facts"), last_day.alias("_last_day")]
        capacity = rows_per_task(self.facts.sparkSession)
        stats_df = materialise_lookup(
            find_frequent_keys(self.facts, self.key, capacity, global_aggs), "hot-keys"
        )
        if stats_df is None:
            return _FactStats(None, estimate_num_partitions(self.facts, 0), None)
        global_stats = stats_df.where(isnull("n_rows")).first()
        hot_keys = find_hot_keys(
            self.facts, self.key, frequent=stats_df.where(isnotnull("n_rows"))
        )
        return _FactStats(
            hot_keys,
            estimate_num_partitions(self.facts, global_stats["_n_facts"]),
            global_stats["_last_day"],
        )

    def _key_by_key(
        self, fact_stats: _FactStats
    ) -> Callable[[_DailyAggregator], DataFrame]:
        """Return a function that applies aggregators to per-key daily totals, reusing one shuffle.

        A task holds the totals of all its keys in memory, so the partition count scales with the
        fact count. Only the daily totals of hot keys are reshuffled, to merge their salt buckets.
        """
        hot_keys = fact_stats.hot
        agg_exprs = self.summary.over_rows()
        if hot_keys is None:
            partitioned_df = self._dated(self.facts).repartition(
                fact_stats.n_partitions, self.key
            )
            daily_totals = partitioned_df.groupBy(self.key, self.date).agg(*agg_exprs)
            return lambda aggregator: aggregator(daily_totals, [self.key])

        salted_keys = [self.key, "_salt"]
        # Spark reuses the shuffle only if no branch pushes its own filter below it. So branches
        # filter on an aggregate, and the null checks that some would infer are applied up front.
        salted_df = self._dated(self._salted(self.facts, hot_keys))
        partitioned_df = salted_df.repartition(fact_stats.n_partitions, *salted_keys)
        is_hot = (F.max("_shares") > 1).alias("_is_hot")
        partial_totals = partitioned_df.groupBy(*salted_keys, self.date).agg(
            *agg_exprs, is_hot
        )
        non_hot_totals = partial_totals.where(~col("_is_hot")).drop("_is_hot")
        hot_totals = (
            partial_totals.where("_is_hot")
            .groupBy(self.key, self.date)
            .agg(*self.summary.over_totals())
        )
        hot_totals = hot_totals.repartition(self.key)
        return (
            lambda aggregator: aggregator(non_hot_totals, salted_keys)
            .drop("_salt")
            .union(aggregator(hot_totals, [self.key]))
        )

    def _dated(self, facts: DataFrame) -> DataFrame:
        return facts.where(isnotnull(self.key) & isnotnull(self.date))

    def _salted(self, facts: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Add ``_salt``, 0 unless the key is hot. Hashing the partition ID spreads duplicates."""
        salt_hash = xxhash64(spark_partition_id(), self.date)
        with_bucket_count = with_salt_bucket_count(facts, self.key, hot_keys, "_shares")
        return with_bucket_count.withColumn("_salt", pmod(salt_hash, col("_shares")))

    def _as_totals(
        self, facts: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        return facts.select(*passthrough_cols, self.date, *self.summary.of_row())

    def _merge_by_age(self, totals: DataFrame, anchor_key: Sequence[str]) -> DataFrame:
        age = col("_age")
        agg_exprs = [
            column
            for horizon in self.horizons
            for column in self.summary.over_totals(
                age <= horizon * self.period_days, horizon
            )
        ]
        return totals.where(age <= self.max_days).groupBy(*anchor_key).agg(*agg_exprs)

    def _wide(self, statistics: Sequence[str]) -> list[Column | str]:
        """Return the wide-format output columns; only derived statistics need an alias."""
        columns = []
        for horizon, name in product(self.horizons, statistics):
            column = f"{name}{horizon}"
            if name in self.summary.derived:
                column = self.summary.statistic(name, horizon).alias(column)
            columns.append(column)
        return columns


def trailing_window_join(
    anchors: DataFrame,
    facts: DataFrame,
    key: str,
    anchor_date: str,
    fact_date: str,
    max_days: int,
) -> DataFrame:
    """Join each anchor to the facts with the same key dated 0 to ``max_days`` days before it.

    Adds the date difference as ``days_before``. Facts cannot be pre-aggregated here, so keys with
    many matches are salted instead.
    """
    candidates = many_to_many_join(
        _explode_time_blocks(anchors, anchor_date, max_days),
        _with_time_block(facts, fact_date, max_days),
        [key, "_block"],
    )
    with_days_before = candidates.withColumn(
        "days_before", datediff(anchor_date, fact_date)
    )
    return with_days_before.where(col("days_before").between(0, max_days)).drop(
        "_block"
    )


def _block(date_col: Column | str, max_days: int) -> Column:
    """Bin dates into blocks a few windows long, so a window overlaps at most two blocks.

    Joining on the block turns the range join into an equi-join, so the work per key grows linearly
    rather than quadratically with the length of its history.
    """
    return floor(unix_date(date_col) / (_WINDOWS_PER_BLOCK * (max_days + 1)))


def _with_time_block(facts: DataFrame, date_col: str, max_days: int) -> DataFrame:
    return facts.withColumn("_block", _block(date_col, max_days))


def _explode_time_blocks(anchors: DataFrame, date_col: str, max_days: int) -> DataFrame:
    first_block = _block(date_sub(date_col, max_days), max_days)
    last_block = _block(date_col, max_days)
    return anchors.withColumn("_block", explode(sequence(first_block, last_block)))
