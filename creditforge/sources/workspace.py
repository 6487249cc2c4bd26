"""Checkpoints and scratch tables, written to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch folders created in the innermost temporary_scratch block, or None outside any block.
_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="creditforge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitioning and order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet scratch table.

    Unlike a checkpoint, the result supports column pruning, and the optimizer sees its actual size
    instead of an estimate propagated from upstream joins. The table is deleted when the enclosing
    :func:`temporary_scratch` block exits, or kept indefinitely if there is none.
    """
    return _write_and_read_back(df, _allocate_scratch_folder(df.sparkSession, prefix))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, including on error.

    Results that depend on them must be written or collected within the block. Stored tables and
    scratch tables from other blocks, threads and runs are unaffected.
    """
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize ``build_df()`` as a scratch table and delete its intermediate scratch tables.

    See :func:`materialize_scratch_table` for the lifetime of the result.
    """
    folder = _allocate_scratch_folder(spark, prefix)
    with temporary_scratch(spark):
        return _write_and_read_back(build_df(), folder)


def _allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    folder = make_unique_path(spark, prefix)
    if (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
