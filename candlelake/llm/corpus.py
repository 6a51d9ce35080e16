"""A corpus is a folder of Parquet tables: ``documents``, ``labels``, ``pages``, ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

# By default Spark sends Python batches of up to 64 MiB, and each task holds several off-heap copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return a join key for matching results back to their source rows.

    The key sorts by document id. Unlike the id alone, it is null-safe and distinguishes different
    texts with the same id. Exact duplicate rows share a key.
    """
    return struct("doc_id", xxhash64("text").alias("version"))
