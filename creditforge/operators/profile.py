"""Data profiling: table shape, missing values, value counts and class distribution."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
)

from creditforge.functions.numbers import nan_to_null
from creditforge.operators.ranking import with_position
from creditforge.operators.reshape import stack_records


def shape(df: DataFrame, **distinct_columns: str) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_columns`` and ``column_names``.

    Each ``alias=column`` keyword argument adds that column's exact distinct count as ``alias``.
    """
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        lit(",".join(df.columns)).alias("column_names"),
        *_distinct_counts(distinct_columns),
    )


def any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null or NaN."""
    return _any(_missing_conditions(df, columns).values())


def null_audit(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the null or NaN values in each column in one pass.

    Returns ``column_name``, ``n_rows``, ``n_missing`` and ``n_complete_rows``, the number of rows
    in which none of the columns is missing.
    """
    missing = _missing_conditions(df, columns or df.columns)
    n_rows = count("*")
    n_complete = count_if(~_any(missing.values()))
    records = (
        (name, n_rows, count_if(cond), n_complete) for name, cond in missing.items()
    )
    return df.agg(
        stack_records(
            ["column_name", "n_rows", "n_missing", "n_complete_rows"], records
        )
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to ``column_name`` and a string ``value``, retaining the ``keep`` columns."""
    records = ((name, col(name).cast("string")) for name in columns)
    return df.select(*keep, stack_records(["column_name", "value"], records))


def value_counts(
    df: DataFrame, columns: Sequence[str], drop_nulls: bool = False
) -> DataFrame:
    """Count each value in each column, returning ``column_name``, ``value`` and ``n_rows``.

    ``position`` ranks a column's values by descending count, breaking ties by value, nulls last.
    """
    values = unpivot_columns(df, columns)
    if drop_nulls:
        values = values.where(isnotnull("value"))
    counts = values.groupBy("column_name", "value").agg(count("*").alias("n_rows"))
    return with_position(
        counts, [desc("n_rows"), asc_nulls_last("value")], ["column_name"]
    )


def class_distribution(df: DataFrame, label: str, **distinct_columns: str) -> DataFrame:
    """Return ``n_rows`` and the ``share`` of all rows for each class, including null.

    Each ``alias=column`` keyword argument adds that column's exact distinct count as ``alias``.
    """
    counts = df.groupBy(label).agg(
        count("*").alias("n_rows"), *_distinct_counts(distinct_columns)
    )
    # An unpartitioned window is safe here: there is only one row per class.
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    return counts.withColumn("share", col("n_rows") / total_rows)


def _distinct_counts(columns: Mapping[str, str]) -> list[Column]:
    return [count_distinct(column).alias(name) for name, column in columns.items()]


def _missing_conditions(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build a null-or-NaN condition for each column.

    Only floating-point columns are checked for NaN; on strings the check would be an invalid cast.
    """
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return {
        name: isnull(nan_to_null(col(name)) if name in float_cols else name)
        for name in columns
    }


def _any(conditions: Iterable[Column]) -> Column:
    return greatest(lit(False), *conditions)
