"""Column expressions for missing values, binary flags, ratios and monetary aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, rint, try_divide, when

CENTS_PER_UNIT = 100.0
# Scaling by a power of two preserves precision; this factor keeps sums of finite amounts from
# overflowing.
CENT_SCALE = 2.0**-64
_SCALED_UNIT = CENTS_PER_UNIT * CENT_SCALE


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it instead of ranking it above every number."""
    return nanvl(value, lit(None))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def encode_binary(
    value: Column, positive_values: Sequence, negative_values: Sequence
) -> Column:
    """Encode ``positive_values`` as 1, ``negative_values`` as 0 and anything else as null."""
    return when(value.isin(*positive_values), 1).when(value.isin(*negative_values), 0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, integer-valued where possible, scaled by :data:`CENT_SCALE`.

    Integer-valued doubles sum exactly up to 2**53, so totals are independent of row order and
    partitioning at no extra cost over a regular double sum. Amounts with more than two decimal
    places keep their fractional cents.
    """
    rounded_cents = rint(amount * CENTS_PER_UNIT)
    is_exact = rounded_cents / CENTS_PER_UNIT == amount
    return when(is_exact, rounded_cents * CENT_SCALE).otherwise(amount * _SCALED_UNIT)


def cents_to_units(cents: Column) -> Column:
    """Convert a sum of :func:`to_cents` values to currency units; a null sum becomes 0."""
    return coalesce(cents / _SCALED_UNIT, lit(0.0))


def mean_from_cents(cents: Column, count: Column) -> Column:
    """Return the mean in currency units, dividing once so equal means yield identical doubles."""
    return try_divide(cents, count * _SCALED_UNIT)
