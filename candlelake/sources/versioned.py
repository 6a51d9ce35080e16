"""A Parquet table with one directory per version, so that every earlier version stays readable.

A version is committed by its marker file, which is written last. Assumes a single writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlelake.schema import INT, build_schema
from candlelake.sources.datasets import create_literal_df
from candlelake.sources.storage import Storage


class VersionedTable:
    """A table whose versions store only the rows they add. Readers decide how to merge them."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._storage = Storage(spark, path)
        self._labels: list[str] = []

    def newest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none.

        Versions are contiguous from 0, so only markers that are not yet cached are checked.
        """
        while self._storage.exists(marker_path := self._marker(len(self._labels))):
            self._labels.append(self._storage.read_text(marker_path))
        return len(self._labels) - 1

    def commit(self, df: DataFrame, label: str) -> int:
        """Commit ``df`` as the next version and return its number. Idempotent per ``label``."""
        version = self.newest_version() + 1
        if label in self._labels:
            return self._labels.index(label)
        df.select(*self.schema.names).write.parquet(
            self._folder(version), mode="overwrite"
        )
        self._storage.write_atomically(self._marker(version), label)
        return version

    def read(self, version: int | None = None, since: int = 0) -> DataFrame:
        """Read versions ``since`` through ``version``, tagging each row with its version."""
        if version is None:
            version = self.newest_version()
        if not self._storage.exists(self._marker(version)):
            raise LookupError(f"{self.path} has no version {version}")
        schema = build_schema(*self.schema, version=INT)
        if since > version:
            return create_literal_df(self.spark, schema)
        version_dirs = map(self._folder, range(since, version + 1))
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*version_dirs)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/_label"
