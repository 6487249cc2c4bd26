"""Size checks that decide whether to repartition, broadcast or inline data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from creditforge.sources.workspace import materialize_scratch_table

ROWS_PER_TASK_SETTING = "spark.creditforge.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000
ROWS_PER_PARTITION_SETTING = "spark.creditforge.rowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 500_000
STORED_BYTES_PER_ROW = 16
# Maximum number of rows to inline in a query plan.
CONSTANT_ROWS = 1_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should process for one key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def rows_per_partition(spark: SparkSession) -> int:
    """Return the target number of rows per partition, regardless of key."""
    return int(
        spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
    )


def estimate_num_partitions(df: DataFrame, n_rows: int | None = None) -> int:
    """Return enough partitions for :func:`rows_per_partition`, as a multiple of the core count.

    Runs a count unless ``n_rows`` is given. Spark's own sizing uses compressed bytes, which greatly
    understate the memory needed to group or sort, and it never exceeds the session's configured
    partition count.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = df.count() if n_rows is None else n_rows
    return n_cores * max(1, math.ceil(n_rows / (n_cores * rows_per_partition(spark))))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the total size of the input files is within the single-task limit.

    Uses file sizes from the plan statistics, without running a job. Returns False if the size is
    unknown.
    """
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    return input_bytes <= rows_per_task(df.sparkSession) * STORED_BYTES_PER_ROW


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the rows, cast to strings, are within the single-task byte limit.

    Scans the data, because a small file can decompress to any size. Materialise expensive inputs
    first.
    """
    max_bytes = rows_per_task(df.sparkSession) * STORED_BYTES_PER_ROW
    row_bytes = octet_length(struct("*").cast("string")) + STORED_BYTES_PER_ROW
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def row_count_fits_one_task(df: DataFrame) -> bool:
    """Return whether the row count, after all filters, is within the single-task limit."""
    return df.count() <= rows_per_task(df.sparkSession)


def materialise_lookup(df: DataFrame, purpose: str) -> DataFrame | None:
    """Materialise a narrow lookup table so every use sees the same rows; return None if empty.

    Up to ``CONSTANT_ROWS`` rows are inlined and broadcast, at the cost of one job. Larger lookups
    are written to a scratch table.
    """
    collected = df.limit(CONSTANT_ROWS + 1).toArrow()
    if collected.num_rows > CONSTANT_ROWS:
        scratch_df = materialize_scratch_table(df, purpose)
        return broadcast(scratch_df) if can_broadcast(scratch_df) else scratch_df
    return (
        broadcast(df.sparkSession.createDataFrame(collected, df.schema))
        if collected
        else None
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows; raise ValueError rather than truncate if there are more."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
