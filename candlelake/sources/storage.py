"""Directory listings and small marker files on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession

from candlelake.sources.folders import escape_glob

Result = TypeVar("Result")

MAX_THREADS = 32
PATHS_PER_THREAD = 16


class Storage:
    """Wrapper around the Hadoop file system for ``uri``: a local mount, HDFS, ``s3a://``, etc."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(uri).getFileSystem(spark._jsc.hadoopConfiguration())
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray

    def qualify(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def has_child(self, directory: str, prefix: str) -> bool:
        """Check if a name in ``directory`` starts with ``prefix``, stopping at the first match."""
        if not self.exists(directory):
            return False
        statuses = self._files.listStatusIterator(self._path(directory))
        while statuses.hasNext():
            if statuses.next().getPath().getName().startswith(prefix):
                return True
        return False

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, fetched as one string to avoid a JVM call per path."""
        statuses = self._files.globStatus(self._path(pattern))
        if statuses is None:
            return []
        joined_paths = self._as_sequence(self._paths_of(statuses)).mkString("\0")
        return joined_paths.split("\0") if joined_paths else []

    def children(self, directory: str) -> list[str]:
        """Return the entry names in ``directory``, or an empty list if it does not exist."""
        return [
            path.rpartition("/")[2] for path in self.glob(f"{escape_glob(directory)}/*")
        ]

    def children_of_all(self, directories: Sequence[str]) -> list[list[str]]:
        """List directories in parallel, since remote storage has high latency."""
        return _map_in_parallel(self.children, directories)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        stream = self._files.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_atomically(self, path: str, text: str) -> None:
        """Create a file by renaming a temporary one, so readers never see a partial write."""
        self.write_text(f"{path}-draft", text)
        self.move(f"{path}-draft", path)

    def move(self, source: str, target: str) -> None:
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Move files in parallel, since object stores implement a rename as a copy."""
        _map_in_parallel(
            lambda source: self.move(source, targets[source]), list(targets)
        )

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary directory path, deleted on success and kept on failure."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        yield temp_dir
        self._files.delete(self._path(temp_dir), True)


def _map_in_parallel(
    func: Callable[[str], Result], paths: Sequence[str]
) -> list[Result]:
    num_threads = min(len(paths) // PATHS_PER_THREAD, MAX_THREADS)
    if num_threads < 2:
        return list(map(func, paths))
    with ThreadPoolExecutor(num_threads) as pool:
        return list(pool.map(func, paths))
