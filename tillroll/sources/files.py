"""File and folder utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, relative to ``folder``."""
    fs, glob = _resolve(spark, child(escape_glob(folder), pattern))
    depth = pattern.count("/") + 1
    matches = [status.getPath().toString() for status in fs.globStatus(glob) or []]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _resolve(spark, source)
    if not fs.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}")


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(location)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, such as an SQL script, into a string."""
    row = spark.read.text(escape_glob(location), wholetext=True).first()
    return row.value if row else ""


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, including scheme and host, so it resolves the same way on every node."""
    fs, path = _resolve(spark, str(location))
    return fs.makeQualified(path).toUri().toASCIIString()


class NewFolder:
    """A newly created folder. It must not already exist, so all of its contents belong to this run."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._system, self._path = _resolve(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(location)
        self._system.mkdirs(self._path)

    def make_empty(self, subfolder: str) -> None:
        """Create an empty subfolder, deleting any existing contents."""
        path = self._path.suffix(f"/{subfolder}")
        self._system.delete(path, True)
        self._system.mkdirs(path)


class TemporaryFolder(NewFolder):
    """A randomly named folder that is deleted on application exit, or earlier by calling ``remove``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, child(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
