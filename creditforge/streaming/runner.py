"""Helpers for writing a stream to a stored table with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditforge.sources.bank import Source, open_bank
from creditforge.sources.layouts import Layout
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import temporary_scratch

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Writes the micro-batch with the given ID. Must be idempotent, as a restart can replay a batch.
BatchWriter = Callable[[StoredTable, DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options for a stream.

    Without an ``interval``, the job processes the available files and exits. With one, such as
    ``"5 minutes"``, it polls for new files until the query is stopped.
    """

    files_per_batch: int = 2_000
    interval: str | None = None


def read_stream(
    spark: SparkSession, source: Source, layout: Layout, options: StreamOptions
) -> DataFrame:
    """Read a raw table as a stream using its declared schema."""
    reader_options = {
        "maxFilesPerTrigger": options.files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return open_bank(spark, source).read_stream(layout, **reader_options)


def run_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    target: str,
    options: StreamOptions,
    table_ddl: str | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Call ``write_batch`` on each micro-batch and return the resulting table.

    The table schema defaults to the stream's schema. Scratch tables are deleted after each batch
    so they do not accumulate while the stream runs.
    """
    spark = stream_df.sparkSession
    table_path = f"{target}/table"
    schema = StructType.fromDDL(table_ddl) if table_ddl else stream_df.schema
    table = StoredTable(spark, table_path).create_if_missing(schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            write_batch(
                StoredTable(batch_df.sparkSession, table_path), batch_df, batch_id
            )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.option("checkpointLocation", f"{target}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def upsert_stream_aggregate(
    agg_df: DataFrame, key_cols: Sequence[str], target: str, options: StreamOptions
) -> DataFrame:
    """Upsert a streaming aggregate into a table.

    Each batch contains the full new value of every updated group, so writes are idempotent.
    """

    def write_batch(table: StoredTable, updates_df: DataFrame, _batch_id: int) -> None:
        table.upsert(updates_df, key_cols)

    return run_stream(agg_df, write_batch, target, options, output_mode="update")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, as per-account state outgrows the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
