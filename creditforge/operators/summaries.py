"""Summary statistics built from mergeable partial aggregates.

Minimum, maximum and sum give the same result over raw rows as over partial aggregates. Defining a
statistic in those terms lets one definition serve plain aggregations, rollups of daily aggregates
into a window, sliding window frames and streaming state.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from creditforge.functions.numbers import (
    CENT_SCALE,
    indicator,
    mean_from_cents,
    to_cents,
    cents_to_units,
)

_BILLION = 10**9

# Resolves an aggregate's name to its column.
AggregateLookup = Callable[[str], Column]


class Combiner(NamedTuple):
    """Merge functions that ignore nulls: ``rows`` aggregates a column, ``pair`` combines two."""

    rows: Callable[[Column], Column]
    pair: Callable[[Column, Column], Column]


MIN = Combiner(F.min, least)
MAX = Combiner(F.max, greatest)
SUM = Combiner(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))


class PartialAggregate(NamedTuple):
    """A per-row expression and the combiner that merges its values or partial results."""

    merge: Combiner
    value: Column


@dataclass(frozen=True)
class Summary:
    """Mergeable partial aggregates and the final statistics derived from them."""

    totals: Mapping[str, PartialAggregate]
    derived: Mapping[str, Callable[[AggregateLookup], Column]]

    def __add__(self, other: Summary) -> Summary:
        return Summary(
            {**self.totals, **other.totals}, {**self.derived, **other.derived}
        )

    def of_stored_totals(self) -> Summary:
        """Return an equivalent summary that reads pre-aggregated rows."""
        totals = {
            name: PartialAggregate(agg.merge, col(name))
            for name, agg in self.totals.items()
        }
        return Summary(totals, self.derived)

    def of_row(self) -> list[Column]:
        """Return the partial aggregate values for a single row."""
        return [agg.value.alias(name) for name, agg in self.totals.items()]

    def over_rows(self) -> list[Column]:
        """Return expressions that compute the partial aggregates from raw rows."""
        return [
            agg.merge.rows(agg.value).alias(name) for name, agg in self.totals.items()
        ]

    def over_totals(
        self, condition: Column | None = None, suffix: str | int = ""
    ) -> list[Column]:
        """Return expressions to merge partial aggregates, optionally filtered by ``condition``."""
        merged = []
        for name, agg in self.totals.items():
            value = col(name) if condition is None else when(condition, col(name))
            merged.append(agg.merge.rows(value).alias(f"{name}{suffix}"))
        return merged

    def statistic(self, name: str, suffix: str | int = "") -> Column:
        """Return the named final statistic, computed from the aggregated columns."""

        def get_total(total_name: str) -> Column:
            return col(f"{total_name}{suffix}")

        return (
            self.derived[name](get_total) if name in self.derived else get_total(name)
        )

    def finished(self, statistics: Mapping[str, str]) -> list[Column]:
        """Return one column per entry of ``statistics``, which maps column names to statistics."""
        return [
            self.statistic(name).alias(column) for column, name in statistics.items()
        ]


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    summary: Summary,
    statistics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame to one row per key.

    ``statistics`` maps column names to statistics; by default the derived ones keep their names.
    """
    statistics = statistics or {name: name for name in summary.derived}
    totals = df.groupBy(*keys).agg(*summary.over_rows())
    return totals.select(*keys, *summary.finished(statistics))


def count_where(name: str, condition: Column) -> Summary:
    """Build a summary that counts the rows matching ``condition``; the count is never null."""
    return Summary(
        {name: PartialAggregate(SUM, indicator(condition))},
        {name: lambda get_total: zeroifnull(get_total(name))},
    )


def money_sum(name: str, amount: Column) -> Summary:
    """Build a summary that sums the non-null amounts, returning 0 if there are none."""
    cents_column = f"{name}_cents"
    return Summary(
        {cents_column: PartialAggregate(SUM, to_cents(amount))},
        {name: lambda get_total: cents_to_units(get_total(cents_column))},
    )


def min_max_mean(amount: Column) -> Summary:
    """Build a summary with the ``min``, ``max``, ``mean`` and count ``n`` of non-null amounts."""
    return count_where("n", amount.isNotNull()) + Summary(
        {
            "min": PartialAggregate(MIN, amount),
            "max": PartialAggregate(MAX, amount),
            "cents": PartialAggregate(SUM, to_cents(amount)),
        },
        {"mean": lambda get_total: mean_from_cents(get_total("cents"), get_total("n"))},
    )


def min_max_decimal_mean(amount: Column) -> Summary:
    """Like :func:`min_max_mean`, for callers that compare means at sub-cent precision.

    Whole cents and the remainder, in billionths of a cent, are summed separately so that both sums
    are exact. Slow decimal arithmetic is needed only for the few amounts with a remainder and for
    the final division. Sums that overflow the decimal type fall back to doubles.
    """
    cents = rint(amount * 100)
    exceeds_precision = F.abs(cents) > 2.0**53
    remainder = amount.try_cast("decimal(33,18)") * 100 - cents.try_cast(
        "decimal(18,0)"
    )
    billionths = (remainder.try_cast("decimal(19,18)") * _BILLION).cast("double")

    def compute_mean(get_total: AggregateLookup) -> Column:
        fraction = (
            zeroifnull(get_total("billionths")).try_cast("decimal(26,6)") / _BILLION
        )
        exact_cents = (get_total("cents") / CENT_SCALE).try_cast(
            "decimal(20,0)"
        ) + fraction
        exact_mean = try_divide(exact_cents, get_total("n") * 100).cast("double")
        return coalesce(exact_mean, mean_from_cents(get_total("cents"), get_total("n")))

    sums = {
        "cents": PartialAggregate(
            SUM, when(exceeds_precision, to_cents(amount)).otherwise(cents * CENT_SCALE)
        ),
        "billionths": PartialAggregate(SUM, when(cents / 100 != amount, billionths)),
    }
    return min_max_mean(amount) + Summary(sums, {"mean": compute_mean})
