"""Partitioned tables in plain directories, with writes that are safe to retry after a failure.

Tables use Spark's standard partition layout, so any other engine can read them. Writers that
overwrite different partitions may run concurrently; appends and merges require a single writer.

A *period* is a partition's ``date`` together with its ``hour`` or its symbol ``bucket``.
Periods are the only data ever collected to the driver, so the result is bounded by the date range
regardless of the number of symbols and rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, unix_millis
from pyspark.sql.types import BinaryType, StructType

from candlelake.functions.barriers import allow_skew_join
from candlelake.functions.clock import date_hour_partitions
from candlelake.schema import PARTITION_COLUMNS, LONG, STRING, TIMESTAMP, build_schema
from candlelake.session import (
    rate_limit_options,
    cached,
    few_listing_tasks,
    materialize,
)
from candlelake.sources.datasets import create_literal_df
from candlelake.sources.folders import folder_name, folder_values, escape_glob
from candlelake.sources.parquet_files import append_files
from candlelake.sources.storage import Storage

PartitionValues = Sequence[str]

# Default bucket count for tables partitioned by ``bucket``. A ``buckets`` marker overrides it.
SYMBOL_BUCKETS = 8

# Sentinel partition value under which ``amend`` stages the rows to be updated.
_WRITE_IN_PROGRESS_MARKER = "changing"

# Up to this many dates are looked up directly instead of listing every date partition.
_FEW_DAYS_THRESHOLD = 8

# Skip the checksum files Hadoop writes on mounted file systems; Parquet has its own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_READ_OPTIONS = {"lineSep": "\n", "parquet.page.verify-checksum.enabled": "true"}

_FILE_STATUS_SCHEMA = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)


@dataclass(frozen=True)
class Table:
    """A partitioned, file-based table.

    ``schema`` defines the columns returned to readers. If it lacks ``date`` and ``hour``, they are
    derived on write from the time column named by ``clock``. ``key`` lists the primary key columns,
    for tables with unique rows; files are sorted by them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    clock: str | None = None
    key: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def qualified_path(self) -> str:
        """The path as a full URI, resolved against the cluster's default file system."""
        return self._storage.qualify(self.path)

    def is_written(self) -> bool:
        return self._storage.has_child(self.path, f"{self.partition_by[0]}=")

    def read(
        self,
        periods: Sequence[PartitionValues] | None = None,
        symbols: Sequence[str] = (),
        with_file_name: bool = False,
    ) -> DataFrame:
        """Read the table, optionally pruned by period and symbol. Pruned periods are not listed.

        A date without an hour selects the whole day. The result is empty before the first write.
        """
        return self._load(self._paths(periods, symbols), with_file_name)

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partition paths, as returned by ``Table.partitions``."""
        return self._load(self._patterns(partitions))

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the rows of an append-only table as new files arrive."""
        if not self.is_written():
            raise FileNotFoundError(
                f"{self.path} needs a first file to tell its partitions by"
            )
        reader = self.spark.readStream.format(self.file_format).schema(
            self._stored_schema
        )
        rate_limit = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else rate_limit_options(self.spark)
        )
        return reader.load(self.path, **_READ_OPTIONS, **rate_limit).select(
            *self.schema.names
        )

    def files(self, periods: Sequence[PartitionValues] | None = None) -> DataFrame:
        """Return each data file's partition values and ``file_size`` without opening it."""
        partition_types = dict.fromkeys(self.partition_by, STRING)
        paths = self._paths(periods)
        if not paths:
            return create_literal_df(
                self.spark, build_schema(**partition_types, file_size=LONG)
            )
        file_size = col("length").alias("file_size")
        reader = self.spark.read.format("binaryFile").schema(
            build_schema(*_FILE_STATUS_SCHEMA, **partition_types)
        )
        with few_listing_tasks(self.spark):
            return reader.load(paths, basePath=self.path).select(
                *partition_types, file_size
            )

    def periods_of(self, df: DataFrame) -> list[PartitionValues]:
        """Collect the distinct periods in ``df``."""
        periods_df = self._with_period(df).select(*self._period_columns).distinct()
        return [tuple(period) for period in periods_df.collect()]

    def symbols(self) -> list[str]:
        """List the symbols that have a partition directory."""
        names = self._storage.children(self.path)
        return [folder_values(name)[0] for name in names if name.startswith("symbol=")]

    def partitions(
        self,
        periods: Sequence[PartitionValues] | None = None,
        symbols: Sequence[str] = (),
    ) -> list[str]:
        """List existing partitions as relative paths, optionally filtered by period and symbol."""
        requested = {
            self._names(period) for period in ([()] if periods is None else periods)
        }
        ancestors = {
            parts[:length] for parts in requested for length in range(len(parts))
        }
        date_dirs = sorted({parts[0] for parts in requested if parts})
        period_offset = self.partition_by[0] == "symbol"

        def matches_periods(parts: tuple[str, ...]) -> bool:
            return parts in ancestors or any(
                parts[:n] in requested for n in range(len(parts) + 1)
            )

        matches = [
            (folder_name("symbol", symbol),) for symbol in dict.fromkeys(symbols)
        ] or [()]
        for column in self.partition_by[len(matches[0]) :]:
            if (
                column == "date" != self.partition_by[-1]
                and 0 < len(date_dirs) <= _FEW_DAYS_THRESHOLD
            ):
                listings = [date_dirs] * len(matches)
            else:
                listings = self._storage.children_of_all(
                    ["/".join([self.path, *parts]) for parts in matches]
                )
            children = (
                (*parts, name)
                for parts, names in zip(matches, listings)
                for name in names
            )
            partition_dirs = (
                parts for parts in children if parts[-1].startswith(f"{column}=")
            )
            matches = [
                parts
                for parts in partition_dirs
                if matches_periods(parts[period_offset:])
            ]
        return ["/".join(parts) for parts in matches]

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append ``df`` as new files. Retrying with the same ``batch_name`` is idempotent.

        File names are prefixed with the batch name, so a retry can find the rows already written
        and append only the rest.
        """
        self.recover()
        prefix = f"{batch_name}.part" if batch_name else "part"
        if batch_name and self._has_marker("started", batch_name):
            existing_df = self.read(self.periods_of(df), with_file_name=True)
            written_df = existing_df.where(col("file_name").startswith(prefix)).drop(
                "file_name"
            )
            df = df.select(*self.schema.names).exceptAll(written_df)
        elif batch_name:
            self.set_marker("started", batch_name)
        if self._has_small_mounted_files:
            root = self.qualified_path.removeprefix("file:")
            with self._storage.scratch_folder(
                f"{root}/_progress/drafted"
            ) as staging_dir:
                sorted_df = self._arranged(self._with_period(df), self.partition_by)
                append_files(sorted_df, root, staging_dir, self.partition_by, prefix)
            return
        # A unique attempt ID makes the commit ignore task output left behind by a crashed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        self._writer(df, prefix).save(self.path, mode="append", **attempt_options)

    def replace_partitions(
        self,
        df: DataFrame,
        covering: Sequence[PartitionValues] = (),
        file_prefix: str = "part",
        rebalance: bool = True,
        observation: Observation | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched.

        Periods in ``covering`` are truncated if ``df`` has no rows for them. Disable ``rebalance``
        if ``df`` is already partitioned to match the desired files. If given, ``observation``
        records the row count.
        """
        if covering and self.partition_by != self._period_columns:
            raise ValueError(f"A period of {self.path} is more than one partition")
        self.recover()
        covered_partitions = ["/".join(self._names(period)) for period in covering]
        self._replace(
            self._writer(df, file_prefix, rebalance, observation), covered_partitions
        )

    def replace_rows(self, df: DataFrame) -> None:
        """Upsert ``df`` by key, replacing matching rows and keeping all others."""

        def replace_by_key(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.join(new_df, list(self.key), "left_anti").unionByName(
                new_df
            )

        self.recover()
        if self.is_written():
            self.merge(materialize(df.select(*self.schema.names)), replace_by_key)
        else:
            self._replace(self._writer(df))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_name: str | None = None,
    ) -> list[PartitionValues]:
        """Rewrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        A merge with a ``batch_name`` is applied only once, which matters when ``merge_fn`` sums
        counts. ``changes_df`` is evaluated twice, so cache it if it is expensive. Returns the
        affected periods.
        """
        self.recover()
        periods = self.periods_of(changes_df)
        if not periods or (batch_name and self._has_marker("merged", batch_name)):
            return periods
        existing_partitions = self.partitions(periods)
        existing_df = self.read_partitions(existing_partitions)
        covering = existing_partitions
        if self.partition_by != self._period_columns:
            affected_df = allow_skew_join(
                self._with_period(changes_df).select(*self.partition_by).distinct()
            )
            existing_df = self._with_period(existing_df).join(
                affected_df, affected_df.columns, "left_semi"
            )
            covering = []
        merged_df = merge_fn(existing_df.select(*self.schema.names), changes_df)
        if existing_partitions or batch_name:
            # Opening every symbol's files is expensive, and ``merge_fn`` may scan them repeatedly.
            cache_context = (
                cached(existing_df) if "symbol" in self.partition_by else nullcontext()
            )
            self._replace_through_stage(merged_df, covering, batch_name, cache_context)
        else:
            self._replace(self._writer(merged_df))
        return periods

    def amend(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[PartitionValues]:
        """Merge sparse changes, passing ``merge_fn`` only the existing rows with matching keys.

        Unmatched rows in the affected partitions are read and written once. They are staged in
        their final layout and moved in after the merged rows overwrite the partitions. If the call
        fails before that, the next writer restores the original rows, so it must be retried.
        """
        self.recover()
        periods = self.periods_of(changes_df)
        existing_partitions = self.partitions(periods)
        keys_df = allow_skew_join(
            changes_df.select(
                *self.key, lit(_WRITE_IN_PROGRESS_MARKER).alias("aside")
            ).distinct()
        )
        existing_df = self._with_period(self.read_partitions(existing_partitions)).join(
            keys_df, list(self.key), "left"
        )
        staged_df = existing_df.withColumns(
            {name: coalesce("aside", name) for name in self.partition_by}
        )
        with self._storage.scratch_folder(
            f"{self.path}/_progress/staged"
        ) as staging_dir:
            self._placed_writer(staged_df).save(staging_dir)
            sentinel_partition = "/".join(
                folder_name(name, _WRITE_IN_PROGRESS_MARKER)
                for name in self.partition_by
            )
            self._plan(
                staging_dir, covering=existing_partitions, aside=sentinel_partition
            )
            self._publish(
                staging_dir, lambda matched_df: merge_fn(matched_df, changes_df)
            )
        return periods

    def upsert(
        self,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch_name: str | None = None,
    ) -> list[PartitionValues]:
        """Upsert rows that match the table schema; ``reduce_fn`` must return one row per key."""
        df = df.select(*self.schema.names)
        return self.merge(
            df,
            lambda existing_df, new_df: reduce_fn(existing_df.unionByName(new_df)),
            batch_name,
        )

    def recover(self) -> None:
        """Complete any staged merge that failed before all its partitions were published."""
        for manifest_path in self._storage.glob(
            f"{self.path}/_progress/staged/*/_pending"
        ):
            self._publish(manifest_path.removesuffix("/_pending"))

    def markers(self, kind: str) -> list[str]:
        """List the names of the table's marker files of the given ``kind``."""
        return self._storage.children(f"{self.path}/_progress/{kind}")

    def set_marker(self, kind: str, name: str) -> None:
        self._storage.write_text(f"{self.path}/_progress/{kind}/{name}")

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)

    @cached_property
    def _has_small_mounted_files(self) -> bool:
        """Whether this is a Parquet table partitioned by symbol and hour on a local mount."""
        is_mounted = self.qualified_path.startswith("file:")
        return (
            is_mounted
            and self.partition_by == PARTITION_COLUMNS
            and self.file_format == "parquet"
        )

    @property
    def _period_columns(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.partition_by if name in ("date", "hour", "bucket")
        )

    @property
    def _stored_schema(self) -> StructType:
        derived_fields = {
            name: STRING for name in self.partition_by if name not in self.schema.names
        }
        return build_schema(*self.schema, **derived_fields)

    @cached_property
    def _period_values(self) -> dict[str, Column]:
        is_timestamp = self.schema[self.clock].dataType == TIMESTAMP
        exprs = date_hour_partitions(
            unix_millis(self.clock) if is_timestamp else self.clock
        )
        if "bucket" in self.partition_by:
            num_buckets = max(map(int, self.markers("buckets")), default=SYMBOL_BUCKETS)
            exprs["bucket"] = pmod(F.hash("symbol"), lit(num_buckets)).cast(STRING)
        return {name: exprs[name] for name in self._period_columns}

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._period_values) if self.clock else df

    def _names(self, period: PartitionValues) -> tuple[str, ...]:
        return tuple(map(folder_name, self._period_columns, period))

    def _patterns(self, partitions: Sequence[str]) -> list[str]:
        return [escape_glob(f"{self.path}/{partition}") for partition in partitions]

    def _paths(
        self, periods: Sequence[PartitionValues] | None, symbols: Sequence[str] = ()
    ) -> list[str]:
        if periods is None and not symbols:
            return [self.path] if self.is_written() else []
        return self._patterns(self.partitions(periods, symbols))

    def _load(self, paths: list[str], with_file_name: bool = False) -> DataFrame:
        if not paths:
            schema = (
                build_schema(*self.schema, file_name=STRING)
                if with_file_name
                else self.schema
            )
            return create_literal_df(self.spark, schema)
        reader = self.spark.read.format(self.file_format).schema(self._stored_schema)
        with few_listing_tasks(self.spark):
            df = reader.load(paths, basePath=self.path, **_READ_OPTIONS)
        return df.select(
            *self.schema.names, *(["_metadata.file_name"] if with_file_name else [])
        )

    def _writer(self, df: DataFrame, *options: object) -> DataFrameWriter:
        return self._placed_writer(self._with_period(df), *options)

    def _placed_writer(
        self, df: DataFrame, file_prefix: str = "part", *options: object
    ) -> DataFrameWriter:
        if self._has_small_mounted_files:
            # Each task creates its own parent directories, so send a symbol's day to a single task.
            writer = self._arranged(df, PARTITION_COLUMNS[:-1], *options).write.options(
                **_NO_CHECKSUM_OPTIONS
            )
        else:
            writer = self._arranged(df, self.partition_by, *options).write
        writer = writer.format(self.file_format).partitionBy(*self.partition_by)
        return writer.option("mapreduce.output.basename", file_prefix)

    def _arranged(
        self,
        df: DataFrame,
        rebalance_cols: Sequence[str],
        rebalance: bool = True,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Sort for writing. Rebalancing gives small partitions one file and splits large ones."""
        df = df.select(*self._stored_schema.names)
        if rebalance:
            df = df.hint("rebalance", *rebalance_cols)
        if observation:
            df = df.observe(observation, count("*").alias("rows"))
        return df.sortWithinPartitions(*self.partition_by, *self.key)

    def _replace(self, writer: DataFrameWriter, covering: Sequence[str] = ()) -> None:
        partition_dirs = [f"{self.path}/{partition}" for partition in covering]
        old_listings = self._storage.children_of_all(partition_dirs)
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions that received no rows, so truncate those explicitly.
        for partition_dir, names in zip(partition_dirs, old_listings):
            old_file = next((name for name in names if name[0] not in "._"), None)
            if old_file and self._storage.exists(f"{partition_dir}/{old_file}"):
                empty_df = create_literal_df(self.spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.save(partition_dir, self.file_format, mode="overwrite")

    def _replace_through_stage(
        self,
        df: DataFrame,
        covering: Sequence[str],
        batch_name: str | None,
        cache_context: AbstractContextManager,
    ) -> None:
        """Overwrite partitions via a staging directory, so the next writer can recover a failure.

        Overwriting a directory is not atomic, and a merge has no other copy of the existing rows.
        """
        with self._storage.scratch_folder(
            f"{self.path}/_progress/staged"
        ) as staging_dir:
            with cache_context:
                df.select(*self.schema.names).write.parquet(staging_dir)
            self._plan(staging_dir, covering=covering, name=batch_name)
            self._publish(staging_dir)

    def _plan(self, staging_dir: str, **manifest: object) -> None:
        self._storage.write_atomically(f"{staging_dir}/_pending", json.dumps(manifest))

    def _publish(
        self,
        staging_dir: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite partitions with the staged rows.

        If the manifest names an ``aside`` partition, only its rows are rewritten; the remaining
        staged files are moved into place.
        """
        storage = self._storage
        manifest = json.loads(storage.read_text(f"{staging_dir}/_pending"))
        if not storage.exists(f"{staging_dir}/_replaced"):
            source_path = f"{staging_dir}/{manifest.get('aside', '')}"
            df = self.spark.read.schema(self.schema).parquet(
                *filter(storage.exists, [source_path])
            )
            self._replace(
                self._writer(transform(df) if transform else df), manifest["covering"]
            )
            storage.write_text(f"{staging_dir}/_replaced")
        if "aside" in manifest:
            partitions = manifest["covering"]
            listings = storage.children_of_all(
                [f"{staging_dir}/{partition}" for partition in partitions]
            )
            files = (
                f"{partition}/{name}"
                for partition, names in zip(partitions, listings)
                for name in names
            )
            storage.move_all(
                {f"{staging_dir}/{file}": f"{self.path}/{file}" for file in files}
            )
        if manifest.get("name"):
            self.set_marker("merged", manifest["name"])
        storage.move(f"{staging_dir}/_pending", f"{staging_dir}/_done")

    def _has_marker(self, kind: str, name: str) -> bool:
        return self._storage.exists(f"{self.path}/_progress/{kind}/{name}")
