"""Write lines to raw files with explicit file names, which Spark's built-in writers cannot do.

Tasks write through Arrow's file systems, which support shared mounts, HDFS and common object
stores. A file becomes visible only once complete, and writes are idempotent, so task retries and
batch replays create no duplicates.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from candlelake.schema import PARTITION_COLUMNS
from candlelake.sources.folders import folder_name
from candlelake.sources.table import Table

_FILE_KEY = (*PARTITION_COLUMNS, "file_name")


def write_files(lines: DataFrame, raw: Table) -> None:
    """Write each ``line`` to ``file_name`` in its partition directory, ordered by ``line_no``."""
    uri = arrow_uri(raw.qualified_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _write_batches(*FileSystem.from_uri(uri), batches)
        return iter(())

    sorted_df = lines.repartition(*_FILE_KEY).sortWithinPartitions(
        *_FILE_KEY, "line_no"
    )
    write_df = sorted_df.select(*_FILE_KEY, "line").mapInArrow(
        write_partition, "unused int"
    )
    write_df.write.format("noop").mode("append").save()


def arrow_uri(hadoop_path: str) -> str:
    """Convert a qualified Hadoop path to an Arrow file system URI."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", hadoop_path
    ).groups("")
    return f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}{quote(path)}"


def _split_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[str], str]]:
    """Split batches at file boundaries, yielding (file key, text)."""
    for batch in filter(len, batches):
        keys = [batch[name].fill_null("") for name in _FILE_KEY]
        boundaries = (
            np.flatnonzero(
                np.any([pc.not_equal(key[1:], key[:-1]) for key in keys], axis=0)
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            text = "\n".join(batch["line"][start:end].to_numpy(zero_copy_only=False))
            yield [key[start].as_py() for key in keys], text + "\n"


def _write_batches(
    fs: FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> None:
    for (*partition_values, file_name), chunks in groupby(
        _split_by_file(batches), key=itemgetter(0)
    ):
        if not re.fullmatch(r"[^./_][^/]*", file_name):
            raise ValueError(f"Spark would not read a file named {file_name!r}")
        partition_dir = "/".join(
            [root, *map(folder_name, PARTITION_COLUMNS, partition_values)]
        )
        temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
        fs.create_dir(partition_dir)
        with fs.open_output_stream(temp_path) as file:
            for _, text in chunks:
                file.write(text.encode())
        fs.move(temp_path, f"{partition_dir}/{file_name}")
