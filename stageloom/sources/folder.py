"""File utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import errno
import os
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class TableFingerprint(NamedTuple):
    """A table's file count and a checksum over each file's path, size and modification time."""

    file_count: int
    checksum: str


class Folder:
    """A directory on a local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(location))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString().rstrip("/")

    def path(self, rel_path: str) -> str:
        """Return the fully qualified URI of a path, for use with Spark readers and writers."""
        return f"{self.uri}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._entry(rel_path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob pattern."""
        statuses = self._files.globStatus(self._entry(pattern)) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def signature(self, rel_path: str) -> TableFingerprint:
        """Return a fingerprint of the path that changes when a file is added, removed or rewritten.

        A directory can hold millions of files, so Spark lists them and aggregates their metadata. No content is read.
        """
        status = self._files.getFileStatus(self._entry(rel_path))
        if status.isFile():
            return TableFingerprint(
                1,
                f"{self.path(rel_path)} {status.getLen()} {status.getModificationTime()}",
            )
        files_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(rel_path))
        )
        checksum_expr = (
            "string(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        )
        return TableFingerprint(*files_df.selectExpr("count(*)", checksum_expr).first())

    def is_file(self, rel_path: str) -> bool:
        """Return whether an existing path is a file rather than a directory."""
        return self._files.getFileStatus(self._entry(rel_path)).isFile()

    def read_text(self, rel_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. If writers race, only one succeeds."""
        tmp_path = self._entry(f"{rel_path}.{uuid.uuid4().hex}.draft")
        target = self._entry(rel_path)
        stream = self._files.create(tmp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.uri.startswith("file:") and _try_hard_link(
            tmp_path.toUri().getPath(), target.toUri().getPath()
        ):
            self._files.delete(tmp_path, False)
        elif self.exists(rel_path) or not self._files.rename(tmp_path, target):
            raise FileExistsError(self.path(rel_path))

    def _entry(self, rel_path: str):
        return self._path_class(self.path(rel_path))


def _try_hard_link(src: str, dst: str) -> bool:
    """Create a hard link, or return False if unsupported. Unlike a local rename, this raises if ``dst`` exists."""
    try:
        os.link(src, dst)
    except OSError as error:
        if error.errno == errno.EEXIST:
            raise
        return False
    return True
