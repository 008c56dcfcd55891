"""Folder-level operations on the lake's underlying file system."""

from __future__ import annotations

import glob
import os
import re
import uuid
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from siltworks.session import map_concurrently
from siltworks.sources.inline import inline_frame

# Number of salt buckets per batch write; adaptive query execution splits large ones further.
_BATCH_SALTS = 8

# Hadoop writes a hidden checksum file next to each file on a locally mounted file system.
_CHECKSUM_NAME = re.compile(r"\..*\.crc")


class FolderUsage(NamedTuple):
    """The total size in bytes and the number of data files in a folder."""

    size: int
    files: int


def overwrite_partitioned(df: DataFrame, folder: str, partition_col: str) -> None:
    """Overwrite all partitions of ``folder``, ignoring the session's partition overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_col).parquet(folder)


def to_local_path(path: str) -> str | None:
    """Convert a ``file:`` URI to a local path, or return None for any other file system."""
    match = re.fullmatch(r"file:(?://)?(/(?!/).*)", path, re.DOTALL)
    return match[1] if match else None


class Storage:
    """A wrapper around the Hadoop file system for ``root``, using the session's credentials.

    Locally mounted folders are listed, created and renamed directly: Hadoop needs several JVM
    calls per operation and, without its native library, spawns a process for each new folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        if re.search(r"[\\*?\[\]{}]", root):
            raise ValueError(
                f"Spark would read {root} as a pattern; choose a plainer folder"
            )
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_folders: set[str] = set()
        self.spark = spark
        self.root = self._files.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        if local_path := to_local_path(path):
            return os.path.exists(local_path)
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        if (local_path := to_local_path(folder)) and os.path.isdir(local_path):
            return [
                name
                for name in os.listdir(local_path)
                if not _CHECKSUM_NAME.fullmatch(name)
            ]
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        ]

    def descendants(self, folder: str, depth: int) -> list[str]:
        """Return the paths exactly ``depth`` levels below a folder."""
        return self.matching(folder + "/*" * depth)

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        if local_pattern := to_local_path(pattern):
            return [f"file:{path}" for path in sorted(glob.glob(local_pattern))]
        entries = self._files.globStatus(self._path(pattern))
        return [entry.getPath().toString() for entry in entries or []]

    def usage(self, folder: str) -> FolderUsage:
        """Return the total bytes and number of data files in a folder, excluding marker files."""
        entries = self._files.listStatus(self._path(folder))
        sizes = [
            e.getLen()
            for e in entries
            if not e.getPath().getName().startswith(("_", "."))
        ]
        return FolderUsage(sum(sizes), len(sizes))

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        if local_path := to_local_path(folder):
            os.makedirs(local_path, exist_ok=True)
        else:
            self._files.mkdirs(self._path(folder))

    def new_folder(self, prefix: str) -> str:
        """Generate a unique path starting with ``prefix`` and mark it as owned by this instance."""
        folder = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._own_folders.add(folder)
        return folder

    def made(self, folder: str) -> bool:
        """Return whether this instance generated the path with ``new_folder``."""
        return folder in self._own_folders

    def tail(self, path: str, num_bytes: int) -> bytes:
        """Read only the last ``num_bytes`` bytes of a file."""
        size = self._files.getFileStatus(self._path(path)).getLen()
        file = self._files.open(self._path(path))
        try:
            file.seek(max(size - num_bytes, 0))
            return bytes(file.readNBytes(num_bytes))
        finally:
            file.close()

    def discard(self, folder: str) -> None:
        """Delete a folder, raising if its path did not come from this instance's ``new_folder``."""
        if not self.made(folder):
            raise ValueError(f"{folder} was not created by this run")
        self._own_folders.remove(folder)
        self._files.delete(self._path(folder), True)

    def move(self, path: str, target: str) -> None:
        """Rename a file or folder to ``target``, whose parent folder must exist."""
        if (
            (src := to_local_path(path))
            and (dst := to_local_path(target))
            and not os.path.lexists(dst)
        ):
            os.rename(src, dst)
            if os.path.exists(_checksum_path(src)):
                os.rename(_checksum_path(src), _checksum_path(dst))
        elif not self._files.rename(self._path(path), self._path(target)):
            raise OSError(f"could not move {path} to {target}")

    def publish(self, staging_folder: str, folder: str) -> None:
        """Overwrite ``folder`` with staged Parquet data, using a rename if ``folder`` is new."""
        if self.exists(folder):
            self.spark.read.parquet(staging_folder).write.mode("overwrite").parquet(
                folder
            )
        else:
            self.make_folder(folder.rpartition("/")[0])
            self.move(staging_folder, folder)

    def read(self, folders: list[str], template_df: DataFrame) -> DataFrame:
        """Read zero or more Parquet folders using the schema of ``template_df``."""
        if not folders:
            return inline_frame(self.spark, [], template_df.schema)
        return self.spark.read.schema(template_df.schema).parquet(*folders)

    def write_by_batch(
        self, df: DataFrame, get_folder: Callable[[datetime], str], append: bool = False
    ) -> list[str]:
        """Write the rows of each ``batch_ts`` to a separate folder and return the folders.

        One job stages all batches, splitting large ones across tasks, and its output is then
        renamed into place. Existing folders are overwritten unless ``append`` is set.
        """
        staging_folder = self.new_folder(f"{self.root}/_incoming")
        salted_df = df.selectExpr(
            "*",
            "CAST(batch_ts AS string) AS batch",
            f"pmod(xxhash64(*), {_BATCH_SALTS}) AS _salt",
        )
        rebalanced_df = salted_df.hint("rebalance", "batch", "_salt").drop("_salt")
        rebalanced_df.write.partitionBy("batch").parquet(staging_folder)

        partitions_by_folder: dict[str, list[str]] = {}
        for name in self.names(staging_folder):
            if name.startswith("batch="):
                batch_ts = datetime.fromisoformat(unquote(name.removeprefix("batch=")))
                partitions_by_folder.setdefault(get_folder(batch_ts), []).append(
                    f"{staging_folder}/{name}"
                )

        def publish_partitions(folder: str) -> None:
            partitions = partitions_by_folder[folder]
            if len(partitions) == 1 and not self.exists(folder):
                self.make_folder(folder.rpartition("/")[0])
                self.move(partitions[0], folder)
            elif append:
                self.make_folder(folder)
                for partition in partitions:
                    for name in self.names(partition):
                        self.move(
                            f"{partition}/{name}",
                            f"{folder}/{uuid.uuid4().hex[:8]}-{name}",
                        )
            else:
                self.read(partitions, df).write.mode("overwrite").parquet(folder)

        map_concurrently(self.spark, publish_partitions, partitions_by_folder)
        self.discard(staging_folder)
        return sorted(partitions_by_folder)


def _checksum_path(path: str) -> str:
    folder, name = os.path.split(path)
    return os.path.join(folder, f".{name}.crc")
