"""Test helpers for writing small banking datasets and comparing results row by row."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from threading import Event
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from creditforge.operators.sizing import ROWS_PER_TASK_SETTING
from creditforge.sources.layouts import ALL_TABLES, Layout
from creditforge.sources.versions import VersionedFolder

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Force large-data code paths on small inputs: no broadcasts, salted keys, many range partitions.
LARGE_DATA_SETTINGS = {
    ROWS_PER_TASK_SETTING: "4",
    **NO_BROADCASTS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
FAILURE_INTERVAL_SECONDS = 0.2

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.utf8(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema such as ``"id bigint, name string"``."""
    columns = (column.split() for column in ddl.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame via Arrow so that it needs no Python worker."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def append_parquet_file(
    folder: Path | str, layout: Layout, rows: Iterable[Sequence]
) -> Path:
    """Append the rows to a raw table as a single Parquet file."""
    table_dir = Path(folder, f"{layout.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a name Spark ignores, then rename, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(layout.ddl, rows), table_dir / "_arriving")
    return (table_dir / "_arriving").rename(
        table_dir / f"part-{part_number:03d}.parquet"
    )


def write_bank(folder: Path, tables: Mapping[Layout, Iterable[Sequence]]) -> str:
    """Write all raw tables, leaving any that are missing from ``tables`` empty."""
    for layout in ALL_TABLES:
        append_parquet_file(folder, layout, tables.get(layout, ()))
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping(table_name: str, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the table is published (after, if ``published``)."""
    original_publish = VersionedFolder.publish

    def publish_with_failure(folder: VersionedFolder, metadata: dict) -> None:
        is_target = Path(folder.path).name == table_name
        if published or not is_target:
            original_publish(folder, metadata)
        if is_target:
            raise SimulatedFailure("stopped on purpose")

    with (
        patch.object(VersionedFolder, "publish", publish_with_failure),
        pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="stopped on purpose"
        ),
    ):
        yield


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping shuffle output and cached RDDs at increasing intervals."""
    jsc, stop_event = spark.sparkContext._jsc, Event()
    spark_env = jsc.sc().env()

    def simulate_executor_loss() -> None:
        interval = FAILURE_INTERVAL_SECONDS
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            interval *= 1.3

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_executed_plan_nodes(df: DataFrame) -> list[str]:
    """Run the query and describe each executed plan node, counting a reused shuffle once."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    descriptions = []
    while stack:
        node = stack.pop()
        descriptions.append(node.simpleString(100))
        for subplans in (node.children(), node.subqueries()):
            stack += [subplans.apply(index) for index in range(subplans.size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
    return descriptions


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def run_concurrently(actions: Mapping[str, Callable]) -> dict[str, Future]:
    """Run independent actions concurrently, since query planning dominates small jobs."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def run_sql(folder: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the raw tables and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as conn:
        for layout in ALL_TABLES:
            path = Path(folder, f"{layout.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(layout.name)
        result = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    expected_dtypes, expected_rows = run_sql(folder, query)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def pairwise_auc(predictions: Iterable[tuple[float, int]]) -> float | None:
    """Compute ROC AUC from (score, label) pairs by comparing every positive with every negative."""
    predictions = list(predictions)
    positives = [score for score, label in predictions if label == 1]
    negatives = [score for score, label in predictions if label == 0]
    if not positives or not negatives:
        return None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return False
