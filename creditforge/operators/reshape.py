"""Helpers to unpivot, project, cast, union and deduplicate DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, stack, struct


def stack_records(column_names: Sequence[str], records: Iterable[Sequence]) -> Column:
    """Build a ``stack`` expression that emits one row per record of columns or literals.

    Inside ``agg``, this computes many aggregates in a single pass and unpivots them into rows.
    Every record produces a row, even if the input is empty.
    """
    records = list(records)
    values = map(lit, chain.from_iterable(records))
    return stack(lit(len(records)), *values).alias(*column_names)


def constant_rows(
    spark: SparkSession, column_names: Sequence[str], records: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literal rows without starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        stack_records(column_names, records)
    )


def project(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Select the given columns or expressions in order, aliased to their keyword names."""
    return rows.select(*columns.values()).toDF(*columns)


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types; values that cannot be cast become null."""
    return rows.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name; all must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``sequence_column`` value.

    Uses an aggregate rather than a window, so partial aggregation reduces rows before the shuffle.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), sequence_column).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(rows.columns)
