"""Atomic, manifest-based commits on any Hadoop-compatible file system.

A run writes to a new subfolder and then commits a numbered JSON manifest that describes the
current version. Readers use the latest manifest, so they never see partial output from a failed
run. Nothing is overwritten or deleted. Concurrent writers to one folder are not supported.
"""

from __future__ import annotations

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

SUBFOLDER_PREFIX = "data-"


class VersionedFolder:
    """A folder whose contents are versioned through atomic commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def new_subfolder(self) -> str:
        """Generate a unique data subfolder name."""
        return f"{SUBFOLDER_PREFIX}{uuid.uuid4().hex}"

    def subfolders(self) -> list[str]:
        """List all data subfolders, including uncommitted ones."""
        return self.find(f"{SUBFOLDER_PREFIX}*")

    def size(self, subfolder: str) -> int:
        """Return the size of a subfolder in bytes."""
        return self._files.getContentSummary(self._inside(subfolder)).getLength()

    def current(self) -> dict | None:
        """Return the latest manifest, or None if nothing has been committed."""
        version = self._newest_number()
        if version == 0:
            return None
        with closing(self._files.open(self._inside(_manifest_path(version)))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def publish(self, manifest: dict) -> None:
        """Commit the manifest as the next version with a single rename."""
        temp_path = self._inside(f"_versions/draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(json.dumps(manifest).encode()))
        if not self._files.rename(
            temp_path, self._inside(_manifest_path(self._newest_number() + 1))
        ):
            raise OSError(f"could not publish a new version of {self.path}")

    def find(self, pattern: str) -> list[str]:
        """List paths matching a glob pattern. Pattern and results are relative to the folder."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._inside(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def _newest_number(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so a few existence checks replace a directory listing.
        """
        version, step = 0, 1
        while step:
            if self._files.exists(self._inside(_manifest_path(version + step))):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _inside(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")


def _manifest_path(version: int) -> str:
    return f"_versions/{version:010d}.json"
