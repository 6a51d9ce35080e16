"""Append to a Parquet table with many small partitions on a mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for each directory, file and checksum
it creates there, which takes far longer than writing one symbol-hour partition. To avoid this,
Spark shuffles and sorts the rows, and its tasks write them through Arrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame

from candlelake.sources.folders import folder_name, escape_glob

# Maximum number of Arrow batches that a task buffers when writing a large partition.
BATCHES_PER_ROW_GROUP = 8

_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4"}


def append_files(
    df: DataFrame,
    root: str,
    staging_dir: str,
    partition_by: Sequence[str],
    file_prefix: str,
) -> None:
    """Append ``df`` to the table at ``root``, one file per group of consecutive rows in a partition.

    Files are written to the new directory ``staging_dir``, and Spark commits a manifest of them.
    Only files in the manifest are moved into the table, so failed or duplicate task attempts add
    no data.
    """
    spark = df.sparkSession
    manifest_path = f"file:{staging_dir}/drafts"
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType").upper()
    options = {
        "compression": _ARROW_CODECS.get(codec, codec),
        "use_deprecated_int96_timestamps": timestamp_type == "INT96",
        "use_dictionary": [name for name, dtype in df.dtypes if dtype == "string"],
        "write_page_checksum": True,
        "store_schema": False,
    }

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = uuid.uuid4().hex
        Path(staging_dir, attempt_id).mkdir(parents=True)
        partition_groups = groupby(
            _split_by_partition(batches, partition_by), key=itemgetter(0)
        )
        for file_index, (partition_dir, chunks) in enumerate(partition_groups):
            name = f"{file_prefix}-{file_index:05}-{attempt_id}.parquet"
            source = f"{staging_dir}/{attempt_id}/{name}"
            target = f"{root}/{partition_dir}/{name}"
            _write_parquet_file(source, map(itemgetter(1), chunks), options)
            yield pa.RecordBatch.from_pydict({"source": [source], "target": [target]})

    df.mapInArrow(stage_files, "source string, target string").write.parquet(
        manifest_path
    )
    manifest_df = spark.read.schema("source string, target string").parquet(
        escape_glob(manifest_path)
    )
    manifest_df.mapInArrow(_commit_staged_files, "unused int").write.format(
        "noop"
    ).mode("append").save()


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], partition_by: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries, yielding (partition path, non-partition columns)."""
    for batch in filter(len, batches):
        keys = [batch[name].fill_null("") for name in partition_by]
        data_batch = batch.select(
            [name for name in batch.schema.names if name not in partition_by]
        )
        boundaries = (
            np.flatnonzero(
                np.any([pc.not_equal(key[1:], key[:-1]) for key in keys], axis=0)
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            partition_values = (key[start].as_py() for key in keys)
            yield "/".join(
                map(folder_name, partition_by, partition_values)
            ), data_batch[start:end]


def _write_parquet_file(
    path: str, batches: Iterator[pa.RecordBatch], options: dict[str, object]
) -> None:
    first_batch = next(batches)
    batches = chain([first_batch], batches)
    with pq.ParquetWriter(
        path, first_batch.schema, filesystem=LocalFileSystem(), **options
    ) as writer:
        while row_group := list(islice(batches, BATCHES_PER_ROW_GROUP)):
            writer.write_table(pa.Table.from_batches(row_group))


def _commit_staged_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for staged_file in batch.to_pylist():
            target = Path(staged_file["target"])
            if not target.exists():
                target.parent.mkdir(parents=True, exist_ok=True)
                Path(staged_file["source"]).rename(target)
    return iter(())
