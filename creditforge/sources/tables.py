"""Versioned Parquet result tables with atomic overwrite, append and merge operations."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, count, crc32, lit
from pyspark.sql.types import StructType

from creditforge.operators.joins import null_safe_join, with_ids_of
from creditforge.operators.reshape import latest_per_key, union_all
from creditforge.operators.sizing import rows_per_task
from creditforge.sources.versions import SUBFOLDER_PREFIX, VersionedFolder

# Number of pending merge-on-read upserts that triggers compaction.
MAX_PENDING_UPSERTS = 16
# When a table spans more folders than this, the smaller half are compacted into one.
MAX_FOLDERS = 16
# Column identifying a row's data file by a checksum of the file name, which is much cheaper to
# shuffle and sort than a path. A checksum collision only causes a merge to rewrite both files.
FILE_TAG = "_file_tag"


@dataclass(frozen=True)
class _Version:
    """A version manifest: base ``folders`` or files, plus pending upserts in ``changes``.

    Upserts are applied by ``key``, in order.
    """

    schema: dict | None = None
    folders: Sequence[str] = ()
    changes: Sequence[str] = ()
    key: Sequence[str] = ()
    batch: int | None = None


class StoredTable:
    """A table whose current version is a published manifest of Parquet folders.

    Each write creates a new folder and publishes it along with the existing folders still in use.
    An interrupted job therefore leaves the table unchanged, and a table can be overwritten by a
    query that reads from it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._version().schema is not None

    def is_blank(self) -> bool:
        """Return whether the current version has no data folders, without running a Spark job."""
        return not self._version().folders

    def last_batch(self) -> int | None:
        """Return the batch ID published with the latest change, if any."""
        return self._version().batch

    def read(self) -> DataFrame:
        """Read a snapshot of the current version; later writes do not affect the result."""
        version = self._version()
        if version.schema is None:
            raise FileNotFoundError(
                f"no table has been stored under {self._folder.path}"
            )
        schema = StructType.fromJson(version.schema)
        base_df = self._scan(schema, version.folders)
        if not version.changes:
            return base_df
        changes_df = self._scan(schema, version.changes)
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*version.key), version.key, "anti"
        )
        if len(version.changes) > 1:
            sequenced_df = union_all(
                self._scan(schema, [folder]).withColumn("_upsert", lit(sequence_number))
                for sequence_number, folder in enumerate(version.changes)
            )
            changes_df = latest_per_key(sequenced_df, version.key, "_upsert").drop(
                "_upsert"
            )
        return changes_df.unionByName(unchanged_df)

    def located(self) -> DataFrame:
        """Compact any pending upserts, then read the table with a :data:`FILE_TAG` column."""
        self._settled()
        return self.read().withColumn(FILE_TAG, crc32("_metadata.file_name"))

    def create_if_missing(self, schema: StructType) -> StoredTable:
        """Create an empty table if it does not already exist."""
        return self if self.exists() else self._publish(schema)

    def replace(self, rows: DataFrame, batch: int | None = None) -> StoredTable:
        """Overwrite the table with ``rows``."""
        return self._publish(rows.schema, folders=[self._write(rows)], batch=batch)

    def clear(self) -> StoredTable:
        """Truncate the table, keeping its schema."""
        if not self.is_blank():
            self._folder.publish(asdict(_Version(self._version().schema)))
        return self

    def append(self, rows: DataFrame, batch: int | None = None) -> StoredTable:
        """Append ``rows`` to the table."""
        new_folder = self._write(rows)
        if self.exists() and self._scan(rows.schema, [new_folder]).isEmpty():
            return self._note_batch(batch)
        folders = self._bounded(rows.schema, [*self._settled().folders, new_folder])
        return self._publish(rows.schema, folders=folders, batch=batch)

    def merge(self, rows: DataFrame, id_column: str) -> StoredTable:
        """Upsert materialised ``rows``, which must be unique by integer ID, using copy-on-write.

        Only files containing a matching ID are rewritten, and reads need no join. This suits large,
        read-heavy tables; use :meth:`upsert` for frequent writes.

        The table is scanned to find those files unless ``rows`` has a :data:`FILE_TAG` column. That
        column must hold each ID's current tag from :meth:`located`, or null for a new ID.
        """
        tags_expr = collect_set(FILE_TAG) if FILE_TAG in rows.columns else lit(None)
        n_rows, tags = rows.agg(count("*"), tags_expr).first()
        if not n_rows:
            return self
        target_df = self.located()
        version = self._version()
        schema = StructType.fromJson(version.schema)
        if tags is None:
            (tags,) = (
                with_ids_of(target_df, rows, id_column)
                .agg(collect_set(FILE_TAG))
                .first()
            )
        files = set(map(_to_relative_path, target_df.inputFiles()))
        touched_files = _filter_files_by_tags(files, set(tags))

        ids = rows.select(id_column)
        ids = broadcast(ids) if n_rows <= rows_per_task(self.spark) else ids
        unchanged_df = self._scan(schema, sorted(touched_files)).join(
            ids, id_column, "anti"
        )
        new_folder = self._write(
            rows.select(schema.names).to(schema).unionByName(unchanged_df)
        )

        touched_folders = set(map(_top_level_folder, touched_files))
        retained_paths = [
            path
            for path in version.folders
            if _top_level_folder(path) not in touched_folders
        ]
        retained_files = sorted(
            file
            for file in files - touched_files
            if _top_level_folder(file) in touched_folders
        )
        folders = [*retained_paths, *retained_files, new_folder]
        return self._publish(
            schema, folders=self._bounded(schema, folders), batch=version.batch
        )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch: int | None = None
    ) -> StoredTable:
        """Upsert ``rows``, which must be unique by ``key``, using merge-on-read.

        Only the incoming rows are written, so the write cost is independent of table size. They
        override older rows at read time until enough upserts accumulate to trigger :meth:`compact`.
        """
        version = self._version()
        if not version.folders:
            return self.replace(rows, batch)
        if version.changes and list(key) != list(version.key):
            raise ValueError(f"the table's key is {', '.join(version.key)}")
        schema = StructType.fromJson(version.schema)
        changes = [*version.changes, self._write(rows.select(schema.names).to(schema))]
        if self._scan(schema, changes[-1:]).isEmpty():
            return self._note_batch(batch)
        self._publish(
            schema, folders=version.folders, changes=changes, key=key, batch=batch
        )
        return self.compact() if len(changes) >= MAX_PENDING_UPSERTS else self

    def compact(self) -> StoredTable:
        """Rewrite the table into a single folder so that reads need no join."""
        return self.replace(self.read(), self.last_batch())

    def replace_partitions(
        self,
        rows: DataFrame,
        name: str,
        partition_expr: Column,
        only: Collection[str] | None = None,
    ) -> StoredTable:
        """Overwrite the table with ``rows``, partitioned into ``<name>=<value>`` subfolders.

        If ``only`` is given, overwrite just those partitions, clearing any with no incoming rows.
        Partition values must be strings that need no escaping in a path, such as ``1997-03``.
        """
        partitioned_df = rows.withColumn(name, partition_expr)
        retained_folders = []
        if only is not None:
            version = self._version()
            if version.changes or any(
                f"/{name}=" not in folder for folder in version.folders
            ):
                raise ValueError(f"the table is not stored by {name}")
            partitioned_df = partitioned_df.where(col(name).isin(*only))
            retained_folders = [
                folder
                for folder in version.folders
                if folder.rpartition("=")[2] not in only
            ]
        subfolder = self._folder.new_subfolder()
        # Rebalance to coalesce each small partition into one file and split large ones across tasks.
        writer = partitioned_df.hint("rebalance", name).write.partitionBy(name)
        writer.parquet(f"{self._folder.path}/{subfolder}")
        new_folders = self._folder.find(f"{subfolder}/{name}=*")
        return self._publish(rows.schema, folders=retained_folders + new_folders)

    def superseded_folders(self) -> list[str]:
        """List subfolders not referenced by the current version, for a retention job to delete."""
        version = self._version()
        referenced_folders = set(
            map(_top_level_folder, (*version.folders, *version.changes))
        )
        return sorted(set(self._folder.subfolders()) - referenced_folders)

    def _version(self) -> _Version:
        return _Version(**(self._folder.current() or {}))

    def _settled(self) -> _Version:
        """Compact any pending upserts and return the current version."""
        version = self._version()
        return self.compact()._version() if version.changes else version

    def _note_batch(self, batch: int | None) -> StoredTable:
        if batch is not None:
            self._folder.publish(asdict(replace(self._version(), batch=batch)))
        return self

    def _bounded(self, schema: StructType, paths: Sequence[str]) -> list[str]:
        """Compact small folders to stay within :data:`MAX_FOLDERS` and return the resulting paths.

        Large folders are rarely rewritten.
        """
        subfolders = set(map(_top_level_folder, paths))
        if len(subfolders) <= MAX_FOLDERS:
            return list(paths)
        largest = sorted(subfolders, key=self._folder.size)[-(MAX_FOLDERS // 2) :]
        compacted_df = self._scan(
            schema, [path for path in paths if _top_level_folder(path) not in largest]
        )
        return [
            *(path for path in paths if _top_level_folder(path) in largest),
            self._write(compacted_df),
        ]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        paths = (f"{self._folder.path}/{folder}" for folder in folders)
        # Disable partition discovery, which rejects partitions under different root paths.
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(self, rows: DataFrame) -> str:
        subfolder = self._folder.new_subfolder()
        rows.write.parquet(f"{self._folder.path}/{subfolder}")
        return subfolder

    def _publish(self, schema: StructType, **version_fields) -> StoredTable:
        self._folder.publish(
            asdict(_Version(schema.toNullable().jsonValue(), **version_fields))
        )
        return self


def _top_level_folder(path: str) -> str:
    return path.partition("/")[0]


def _filter_files_by_tags(files: Collection[str], tags: Collection[int]) -> set[str]:
    return {
        file for file in files if zlib.crc32(file.rpartition("/")[2].encode()) in tags
    }


def _to_relative_path(file_address: str) -> str:
    return file_address[file_address.rindex(f"/{SUBFOLDER_PREFIX}") + 1 :]
