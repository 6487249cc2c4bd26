"""Distributed running totals and ranking for data that may be too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from creditforge.sources.workspace import checkpoint


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum ``<name>`` and a group total ``<name>_all`` for each value.

    An ordered window would process a whole group in one task. Instead, the data is
    range-partitioned; each range computes a local cumulative sum and adds the totals of the
    preceding ranges (one per partition) as an offset. ``order_by`` must be unique within a group.
    """
    # Range bounds are resampled on every evaluation; checkpoint so both uses see the same bounds.
    range_id = struct(
        struct(*groups).alias("group"), spark_partition_id().alias("number")
    )
    partitioned = checkpoint(
        df.repartitionByRange(*groups, *order_by).withColumn("_range", range_id)
    )

    group_window = Window.partitionBy("_range.group")
    offset_window = group_window.orderBy("_range.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_sums = []
    offset_columns = []
    running_sums = {}
    for name, value in values.items():
        range_sums.append(F.sum(value).alias(name))
        offset_columns.append(F.sum(name).over(offset_window).alias(name))
        offset_columns.append(F.sum(name).over(group_window).alias(f"{name}_all"))
        running_sums[name] = zeroifnull(name) + zeroifnull(
            F.sum(value).over(local_window)
        )

    offsets = (
        partitioned.groupBy("_range").agg(*range_sums).select("_range", *offset_columns)
    )
    return partitioned.join(offsets, "_range").withColumns(running_sums).drop("_range")


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, which numbers the rows of each group from 1 to ``n_positions``."""
    numbered = running_totals(df, order_by, {"position": lit(1)}, groups)
    position = col("position").cast("int")
    n_positions = col("position_all")
    return numbered.select(*df.columns, position, n_positions.alias("n_positions"))


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``k`` rows with their ``position``; each partition emits at most ``k``."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")
